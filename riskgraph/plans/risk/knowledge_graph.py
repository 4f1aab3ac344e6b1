"""Extract public offices and eligible office holders from a knowledge graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.clock import DEFAULT_AS_OF, subtract_years
from riskgraph.functions.lists import sorted_union, collect_sorted, contains_any, texts
from riskgraph.functions.lookups import Lookups
from riskgraph.ontology import MAX_AGE_YEARS
from riskgraph.operators.reachability import spread
from riskgraph.plans.risk.places import item_countries
from riskgraph.plans.workspace import Workspace
from riskgraph.session import apply_defaults
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import run_concurrently

HUMAN = "class:human"
FICTIONAL = "class:fictional"
POSITION = "class:position"
IGNORED = "class:ignored"
FORMER_STATE = "land:old"

# Positions abolished before this date belong to a past political order and count as historical.
HISTORICAL_CUTOFF_DATE = "1990-12-26"
ADULT_YEARS = 18

# Applied in order: if the first topic of a pair is present, the second is removed.
TOPIC_OVERRIDES = (
    ("gov.state", "gov.muni"),
    ("gov.national", "gov.state"),
    ("gov.igo", "gov.national"),
    ("gov.muni", "gov.head"),
)


def inherited_labels(claims: DataFrame, type_labels: Column) -> DataFrame:
    """Return the `labels` that each item_id inherits from its types.

    `type_labels` is an array of labels for the type in the `node` column. Only these few labels
    are propagated down the class hierarchy, which avoids building its much larger transitive closure.
    """
    prop = F.col("prop")
    claim_value = F.col("claim_value")
    type_claims = claims.where(
        prop.isin("instance_of", "subclass_of") & claim_value.isNotNull()
    )
    seeds = type_claims.select(claim_value.alias("node")).distinct()
    seeds = seeds.select(
        "node", F.explode(type_labels).alias("label"), F.lit(0).alias("cost")
    )
    subclass_edges = type_claims.where(prop == "subclass_of").select(
        claim_value.alias("source"),
        F.col("item_id").alias("target"),
        F.lit(0).alias("step"),
    )
    instances = type_claims.where(prop == "instance_of").select(
        "item_id", claim_value.alias("node")
    )
    labelled = instances.join(spread(seeds, subclass_edges), "node")
    return labelled.groupBy("item_id").agg(collect_sorted("label").alias("labels"))


def _node_label_if_in(*classes: str) -> Column:
    return F.array_intersect(F.array("node"), texts(classes))


def _claim_value(prop: str) -> Column:
    return F.when(F.col("prop") == prop, F.col("claim_value"))


def _references_former_state(*props: str) -> Column:
    is_former = F.col("prop").isin(*props) & F.col("claim_value").startswith(
        FORMER_STATE
    )
    return F.count_if(is_former) > 0


def public_offices(claims: DataFrame, lookups: Lookups) -> DataFrame:
    """Return non-historical positions that have a country, with topics derived from their types."""
    type_labels = sorted_union(
        _node_label_if_in(POSITION, IGNORED),
        lookups.results("position.topics", "node", None),
    )
    item_labels, countries = run_concurrently(
        claims.sparkSession,
        lambda: inherited_labels(claims, type_labels),
        lambda: item_countries(claims, lookups),
    )
    attributes = claims.groupBy("item_id").agg(
        F.min(_claim_value("label")).alias("name"),
        _references_former_state("country", "citizenship", "jurisdiction").alias(
            "is_former"
        ),
        (F.max(_claim_value("abolished")) < HISTORICAL_CUTOFF_DATE).alias(
            "is_historic"
        ),
    )
    offices = (
        item_labels.where(
            contains_any("labels", [POSITION]) & ~contains_any("labels", [IGNORED])
        )
        .join(
            attributes.where(
                ~F.col("is_former") & ~F.col("is_historic").eqNullSafe(True)
            ),
            "item_id",
        )
        .join(
            countries.groupBy("item_id").agg(
                collect_sorted("country").alias("countries")
            ),
            "item_id",
        )
        .withColumn("topics", F.array_except("labels", texts([POSITION, "role.pep"])))
    )
    for preferred, overridden in TOPIC_OVERRIDES:
        resolved_topics = F.when(
            F.array_contains("topics", preferred), F.array_remove("topics", overridden)
        ).otherwise(F.col("topics"))
        offices = offices.withColumn("topics", resolved_topics)
    is_pep = contains_any("labels", ["role.pep"]).alias("is_pep")
    return offices.select("item_id", "name", "countries", "topics", is_pep)


def real_persons(claims: DataFrame, as_of: str) -> DataFrame:
    """Return non-fictional people younger than `MAX_AGE_YEARS`, or with no birth date.

    `passes_strict` is false for minors, the deceased, and undated citizens of former states.
    """
    item_labels = inherited_labels(
        claims, _node_label_if_in(HUMAN, FICTIONAL, POSITION)
    )
    humans = item_labels.where(F.col("labels") == texts([HUMAN]))
    birth_date = _claim_value("birth_date")
    is_minor = F.count_if(birth_date > subtract_years(as_of, ADULT_YEARS)) > 0
    is_historical = (F.count(birth_date) == 0) & _references_former_state("citizenship")
    is_deceased = F.count(_claim_value("death_date")) > 0
    persons = claims.groupBy("item_id").agg(
        F.min(_claim_value("label")).alias("name"),
        collect_sorted(birth_date).alias("birth_dates"),
        (~(is_minor | is_deceased | is_historical)).alias("passes_strict"),
        F.count_if(birth_date <= subtract_years(as_of, MAX_AGE_YEARS)).alias(
            "ancient_births"
        ),
    )
    under_max_age = persons.where(F.col("ancient_births") == 0).drop("ancient_births")
    return under_max_age.join(humans, "item_id", "left_semi")


def classify_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the public offices in the knowledge graph with their level of government.

    Excludes positions that have no country, belong to a former state, or were abolished before
    `HISTORICAL_CUTOFF_DATE`.
    """
    ws = Workspace(spark, data_dir)
    graph_claims = spark.read.schema(SCHEMAS["graph_claims"]).parquet(
        f"{data_dir}/graph_claims.parquet"
    )
    return public_offices(graph_claims, ws.lookups)


def eligible_persons(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """List the non-fictional people in the knowledge graph who could be alive or in office.

    `passes_strict` is false for minors, the deceased, and citizens of former states who have no
    birth date.
    """
    apply_defaults(spark)
    graph_claims = spark.read.schema(SCHEMAS["graph_claims"]).parquet(
        f"{data_dir}/graph_claims.parquet"
    )
    return real_persons(graph_claims, as_of)
