"""Build training data and train a match model from analyst decisions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.functions.core import nested_literal
from riskgraph.functions.facts import facts_as_props, stated_fact
from riskgraph.functions.lists import sorted_union, collect_sorted
from riskgraph.functions.schemata import common_schema
from riskgraph.operators.entities import (
    aggregate_entities,
    value_for_type,
    without_clashes,
)
from riskgraph.operators.joins import skew_aware_join, semi_join
from riskgraph.operators.judgements import PAIR_COLUMNS, live, ordered_pair
from riskgraph.operators.merge_history import members_before_decisions
from riskgraph.operators.ordering import with_row_number
from riskgraph.operators.scoring import Scorer, evidence, with_profiles
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from riskgraph.storage.tables import Table

DECIDED_VERDICTS = ("positive", "negative", "unsure")

FOLDS = 5
REGULARIZATION = 0.01
TOLERANCE = 1e-4

MODEL_TABLE = "match_model"


class MatchModel(NamedTuple):
    """Logistic regression over pair features. Predicts 0.5 with no weights and a zero intercept."""

    intercept: float
    weights: dict[str, float]

    def probability(self, features: dict[str, Column]) -> Column:
        values = F.array(F.lit(1.0), *(features[name] for name in self.weights))
        coefficients = nested_literal(
            [self.intercept, *self.weights.values()], "array<double>"
        )
        terms = F.zip_with(
            values, coefficients, lambda value, coefficient: value * coefficient
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )

    def score(self, left: Column, right: Column) -> Column:
        return self.probability(evidence(left, right))


def load_scorer(spark: SparkSession, output_dir: str) -> Scorer:
    """Load the model saved by `train_match_scorer` as a scorer for the matching jobs."""
    model_row = Table(spark, f"{output_dir}/{MODEL_TABLE}", "json").read().first()
    return MatchModel(model_row["intercept"], model_row["weights"]).score


def judged_pairs(judgements: DataFrame, statements: DataFrame) -> DataFrame:
    """Return each decision with its `left` and `right` merged entities as of just before it."""
    decisions = live(judgements, *DECIDED_VERDICTS)
    members = materialize(
        aggregate_entities(statements).where(F.col("schema_name") != "Address")
    )
    side_members = materialize(members_before_decisions(decisions, members))
    side_coverage = side_members.groupBy("judgement_id").agg(
        (F.min("side") != F.max("side")).alias("has_both")
    )
    member_attributes = aggregate_entities(
        semi_join(statements, side_members, "entity_id"),
        names=collect_sorted(value_for_type("name")),
        facts=collect_sorted(stated_fact()),
    )
    side_members = side_members.join(
        side_coverage.where(F.col("has_both")), "judgement_id", "left_semi"
    )
    entities = (
        skew_aware_join(side_members, member_attributes, ["entity_id"])
        .repartition("judgement_id")
        .groupBy("judgement_id", "side")
        .agg(
            collect_sorted("entity_id").alias("members"),
            collect_sorted("schema_name").alias("declared"),
            *(
                sorted_union(F.flatten(F.collect_list(name))).alias(name)
                for name in ("names", "facts")
            ),
        )
    )
    entity = F.struct(
        common_schema("declared").alias("schema"),
        "members",
        "names",
        F.map_from_entries(facts_as_props("facts")).alias("properties"),
    )
    pairs = (
        entities.withColumn("entity", entity)
        .groupBy("judgement_id")
        .agg(
            F.min_by("entity", "side").alias("left"),
            F.max_by("entity", "side").alias("right"),
        )
    )
    labels = decisions.select(
        "judgement_id", (F.col("verdict") == "positive").alias("is_match")
    )
    return labels.join(pairs, "judgement_id")


def fit(examples: DataFrame, feature_cols: list[str]) -> MatchModel:
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    estimator = LogisticRegression(regParam=REGULARIZATION, tol=TOLERANCE)
    model = estimator.fit(
        vectors.select("features", F.col("is_match").cast("double").alias("label"))
    )
    return MatchModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def cross_validate(
    judgements: DataFrame, statements: DataFrame
) -> tuple[DataFrame, MatchModel]:
    """Return out-of-fold predictions (folds grouped by pair) and a model fit on all decisions."""
    features = evidence(F.col("left"), F.col("right"))
    decisions = live(judgements, *DECIDED_VERDICTS).where(
        F.col("left_id") != F.col("right_id")
    )
    decisions = decisions.select(
        *ordered_pair(),
        "judgement_id",
        (F.col("verdict") == "positive").alias("is_match"),
    )
    pairs = with_profiles(
        decisions.select(*PAIR_COLUMNS).distinct(), without_clashes(statements)
    )
    pairs = materialize(pairs.withColumns(features).drop("left", "right"))
    # Order pairs by hash and assign them round-robin so the folds are evenly sized.
    pairs = with_row_number(
        pairs, [], [F.xxhash64(*PAIR_COLUMNS), *PAIR_COLUMNS], "place"
    )
    examples, label_counts = materialize_with_metrics(
        skew_aware_join(decisions, pairs, PAIR_COLUMNS).withColumn(
            "fold", (F.col("place") % FOLDS).cast("int")
        ),
        **{
            f"{label}_{fold}": F.count_if(
                (F.col("fold") == fold) & (F.col("is_match") == label)
            )
            for fold in range(FOLDS)
            for label in (True, False)
        },
    )

    def fit_excluding_fold(held_out_fold: int | None) -> MatchModel:
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        if not all(
            any(label_counts[f"{label}_{fold}"] for fold in train_folds)
            for label in (True, False)
        ):
            return MatchModel(0.0, {})
        return fit(examples.where(F.col("fold").isin(train_folds)), list(features))

    *fold_models, final_model = run_concurrently(
        examples.sparkSession,
        *(partial(fit_excluding_fold, fold) for fold in (*range(FOLDS), None)),
    )
    stored_features = {name: F.col(name) for name in features}
    probability = F.coalesce(
        *(
            F.when(F.col("fold") == k, model.probability(stored_features))
            for k, model in enumerate(fold_models)
        )
    )
    predictions = examples.select(
        "judgement_id", "is_match", "fold", probability.alias("probability")
    )
    return predictions, final_model


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with precision and recall at a 0.5 threshold, and the ROC AUC."""
    probability = F.col("probability")
    evaluator_input = predictions.select(
        probability.alias("rawPrediction"),
        F.col("is_match").cast("double").alias("label"),
    )
    roc_auc = BinaryClassificationEvaluator().evaluate(evaluator_input)
    true_positives = F.count_if(F.col("is_match") & (probability > 0.5))
    return predictions.agg(
        F.count("*").alias("examples"),
        F.try_divide(true_positives, F.count_if(probability > 0.5)).alias("precision"),
        F.try_divide(true_positives, F.count_if("is_match")).alias("recall"),
        F.when(F.min("is_match") != F.max("is_match"), roc_auc).alias("roc_area"),
    )


def replay_judged_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    noisy_datasets: Sequence[str] = defaults.NOISY_DATASETS,
) -> DataFrame:
    """Export labelled pairs as of decision time, to prevent data leakage from later merges."""
    ws = Workspace(spark, data_dir, output_dir)
    statements = ws.statements(external=True).where(
        ~F.col("dataset").isin(list(noisy_datasets))
    )
    judgements = spark.read.schema(SCHEMAS["judgements"]).parquet(
        f"{data_dir}/judgements.parquet"
    )
    pairs = ws.export("judged_pairs", "json").write(
        judged_pairs(judgements, statements)
    )
    return pairs.select(
        "judgement_id",
        "is_match",
        F.col("left.members").alias("left_members"),
        F.col("right.members").alias("right_members"),
        F.col("left.names").alias("left_names"),
        F.col("right.names").alias("right_names"),
    )


def train_match_scorer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a match scorer on analyst decisions, save it, and evaluate it by cross-validation.

    Returns each decision with its `fold` and the `probability` from a model fitted on the other
    folds. Use `load_scorer` to load the saved model as a scorer for the matching jobs.
    """
    ws = Workspace(spark, data_dir, output_dir)
    judgements = spark.read.schema(SCHEMAS["judgements"]).parquet(
        f"{data_dir}/judgements.parquet"
    )
    predictions, model = cross_validate(judgements, ws.statements())
    weights = nested_literal(model.weights, "map<string, double>")
    model_params = spark.range(1).select(
        F.lit(model.intercept).alias("intercept"), weights.alias("weights")
    )
    run_concurrently(
        spark,
        lambda: ws.table(MODEL_TABLE, "json").write(model_params),
        lambda: ws.table("match_accuracy", "json").write(
            classification_metrics(predictions)
        ),
    )
    return predictions
