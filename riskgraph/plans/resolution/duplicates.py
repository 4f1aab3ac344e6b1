"""Detect likely duplicate entities across the whole graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.lists import collect_sorted
from riskgraph.functions.schemata import compatible, is_a
from riskgraph.functions.text import max_similarity, name_key, words
from riskgraph.operators.blocking import (
    build_index,
    entity_tokens,
    build_postings,
    within_clusters,
)
from riskgraph.operators.entities import (
    aggregate_entities,
    value_for_props,
    value_for_type,
)
from riskgraph.operators.joins import semi_join, over_all_tasks
from riskgraph.operators.judgements import (
    PAIR_COLUMNS,
    judged_clusters,
    live,
    ordered_pair,
    with_canonical_ends,
)
from riskgraph.operators.ordering import mark_most_frequent
from riskgraph.operators.scoring import Scorer, by_rules, profiles, with_profiles
from riskgraph.operators.tiling import TILE_ROWS, matching_pairs
from riskgraph.operators.token_join import best_pairs, count_pairs
from riskgraph.plans.workspace import Workspace, compute_fingerprint
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, run_concurrently

MAX_SUGGESTIONS = 10_000

POSTINGS_TABLE = "index/postings"

SIDES = ("left", "right")

# Fixed stop words, and the share of the remaining vocabulary that is too frequent to block on.
STOP_WORDS = (
    "of",
    "and",
    "for",
    "in",
    "the",
    "a",
    "an",
    "at",
    "on",
    "by",
    "with",
    "from",
)
COMMON_WORDS_PER_MILLE = 10

MIN_PERSON_SCORE = 0.6


def _compatibility_score(left: Column, right: Column) -> Column:
    return F.when(compatible(left, right), 1.0)


def measure_recall(
    index: DataFrame, entities: DataFrame, clusters: DataFrame, limit: int
) -> DataFrame:
    """Compute recall of known duplicates for an index's `top` pairs and for `all` its pairs.

    Pairs in the `all` scope are counted without being enumerated. Intra-cluster pairs are counted
    the same way, using tokens scoped to each cluster.
    """
    cluster_postings = within_clusters(index, clusters).drop("field")
    has_candidate = F.exists(
        "kinds",
        lambda other: compatible("kind", other["kind"])
        & ((other["kind"] != F.col("kind")) | (other["count"] > 1)),
    )
    top_pairs, candidate_pair_count, found_pair_count = run_concurrently(
        index.sparkSession,
        lambda: materialize(
            with_canonical_ends(
                best_pairs(index, limit, _compatibility_score), clusters
            )
        ),
        lambda: count_pairs(index, compatible).first()["pairs"],
        lambda: count_pairs(cluster_postings, compatible).first()["pairs"],
    )
    endpoints = top_pairs.select(
        (F.col("left_canonical") == F.col("right_canonical")).alias("is_true"),
        F.explode(F.array("left_id", "right_id")).alias("id"),
    )
    counts_by_scope = endpoints.select(
        F.lit("top").alias("scope"),
        F.call_function("div", F.count("*"), F.lit(2)).alias("proposed_pairs"),
        F.call_function("div", F.count_if("is_true"), F.lit(2)).alias("found_pairs"),
        F.count_distinct(F.when(F.col("is_true"), F.col("id"))).alias("found_entities"),
    ).unionByName(
        cluster_postings.where(has_candidate).select(
            F.lit("all").alias("scope"),
            F.lit(candidate_pair_count).cast("bigint").alias("proposed_pairs"),
            F.lit(found_pair_count).cast("bigint").alias("found_pairs"),
            F.count_distinct("entity_id").alias("found_entities"),
        )
    )
    cluster_sizes = (
        entities.join(clusters, "entity_id", "left").groupBy("canonical_id").count()
    )
    pairs_per_group = F.call_function(
        "div", F.col("count") * (F.col("count") - 1), F.lit(2)
    )
    pairs_per_cluster = F.when(F.col("canonical_id").isNotNull(), pairs_per_group)
    totals = cluster_sizes.agg(
        F.sum("count").alias("entities"), F.sum(pairs_per_cluster).alias("true_pairs")
    )
    entity_count, true_pair_count = totals.fillna(0).first()
    return counts_by_scope.select(
        "scope",
        F.lit(entity_count).cast("bigint").alias("entities"),
        F.lit(true_pair_count).cast("bigint").alias("true_pairs"),
        "proposed_pairs",
        "found_pairs",
        "found_entities",
        F.try_divide("found_entities", F.lit(entity_count)).alias("entity_recall"),
        F.try_divide("found_pairs", F.lit(true_pair_count)).alias("pair_recall"),
    )


def suggest_duplicates(
    statements: DataFrame,
    excluded_pairs: DataFrame,
    *,
    limit: int = MAX_SUGGESTIONS,
    schema: str | None = None,
    focus_dataset: str | None = None,
    same_dataset_discount: float = 1.0,
    scorer: Scorer = by_rules,
    phrases: DataFrame | None = None,
) -> DataFrame:
    """Return the top candidate pairs not in `excluded_pairs`, with block_score and match_score."""
    if not 0 < same_dataset_discount <= 1:
        raise ValueError("The discount must lie above 0 and at most at 1.")
    index = build_postings(statements, phrases=phrases)
    if schema:
        index = index.where(is_a(schema, schema="kind"))

    score_factor = _compatibility_score
    if focus_dataset or same_dataset_discount < 1:
        entity_datasets = statements.groupBy("entity_id").agg(
            collect_sorted("dataset").alias("datasets")
        )
        kind = F.struct(F.col("kind").alias("schema"), "datasets")
        index = (
            index.join(entity_datasets, "entity_id")
            .withColumn("kind", kind)
            .drop("datasets")
        )

        def score_factor(left: Column, right: Column) -> Column:
            datasets = left["datasets"], right["datasets"]
            is_eligible = compatible(left["schema"], right["schema"])
            if focus_dataset:
                is_eligible &= F.array_contains(F.concat(*datasets), focus_dataset)
            discount = F.when(
                F.arrays_overlap(*datasets), same_dataset_discount
            ).otherwise(1.0)
            return F.when(is_eligible, discount)

    pairs = materialize(best_pairs(index, limit, score_factor, excluded_pairs))
    return with_profiles(pairs, statements).select(
        *PAIR_COLUMNS,
        F.col("score").alias("block_score"),
        scorer(F.col("left"), F.col("right")).alias("match_score"),
    )


def likely_matches(
    statements: DataFrame, subjects: DataFrame, threshold: float, scorer: Scorer
) -> DataFrame:
    """Return all pairs that include a subject, share a token and score at least `threshold`.

    Postings of high-frequency tokens are split into tiles to limit skew. Each pair is scored once,
    under its first shared token, and the threshold is applied within the same task.
    """
    index = (
        build_postings(statements).where(F.col("holders") > 1).drop("field", "weight")
    )
    subject_postings = materialize(semi_join(index, subjects, "entity_id"))
    candidate_postings = materialize(semi_join(index, subject_postings, "token"))
    token_hashes = candidate_postings.groupBy("entity_id").agg(
        F.collect_list(F.xxhash64("token")).alias("tokens")
    )
    subject_flags = subjects.select(
        "entity_id", F.lit(True).alias("is_subject")
    ).distinct()
    entity_profiles = materialize(
        profiles(statements, candidate_postings.select("entity_id"))
        .join(token_hashes, "entity_id")
        .join(subject_flags, "entity_id", "left")
    )

    def build_join_side(postings: DataFrame, side: str, tile: Column) -> DataFrame:
        entity = F.struct("entity_id", "kind", "profile", "tokens", "is_subject").alias(
            side
        )
        return postings.join(entity_profiles, "entity_id").select(
            "token", entity, tile.alias("tile")
        )

    num_tiles = F.ceil(F.col("holders") / TILE_ROWS)
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    subject_side = over_all_tasks(
        build_join_side(subject_postings, "a", all_tiles), "token", "tile"
    )
    candidate_side = build_join_side(
        candidate_postings, "b", F.pmod(F.xxhash64("entity_id"), num_tiles)
    )
    score = scorer(F.col("a.profile"), F.col("b.profile"))
    return (
        subject_side.join(candidate_side.hint("merge"), ["token", "tile"])
        .where(
            F.col("b.is_subject").isNull()
            | (F.col("a.entity_id") > F.col("b.entity_id"))
        )
        .where(compatible("a.kind", "b.kind"))
        .where(
            F.xxhash64("token")
            == F.array_min(F.array_intersect("a.tokens", "b.tokens"))
        )
        # The explode blocks predicate pushdown, so the filter does not recompute the score.
        .select(*ordered_pair("a.entity_id", "b.entity_id"), F.explode(F.array(score)))
        .toDF(*PAIR_COLUMNS, "match_score")
        .where(F.col("match_score") >= threshold)
    )


def contested_entities(suggestions: DataFrame, negative_pairs: DataFrame) -> DataFrame:
    """Return each entity_id that is a suggested match for both sides of a known non-match."""
    matches = suggestions.select(
        F.stack(F.lit(2), "left_id", "right_id", "right_id", "left_id").alias(
            "entity_id", "match_id"
        ),
        "match_score",
    )
    left, right = (
        matches.toDF("entity_id", f"{side}_id", f"{side}_score") for side in SIDES
    )
    # Join from the negative pairs to avoid a quadratic self-join on the matches of a common name.
    negative_pairs = semi_join(
        negative_pairs.where(F.col("left_id") != F.col("right_id")), right, "right_id"
    )
    conflicts = negative_pairs.join(left, "left_id").join(
        right, ["entity_id", "right_id"]
    )
    return conflicts.select("entity_id", *PAIR_COLUMNS, "left_score", "right_score")


def name_matches_by_country(statements: DataFrame) -> DataFrame:
    """Match pairs of persons or of positions, blocking on country and a distinctive name word."""
    schema_name = F.col("schema_name")
    entities = materialize(
        aggregate_entities(statements, caption=F.min(value_for_props("name"))).where(
            schema_name.isin("Person", "Position")
        )
    )
    entity_attributes = materialize(
        statements.where((F.col("prop_type") == "name") | (F.col("prop") == "country"))
        .drop("schema_name")
        .join(entities, "entity_id")
        .groupBy(*entities.columns)
        .agg(
            collect_sorted(name_key(value_for_type("name"))).alias("keys"),
            collect_sorted(value_for_props("country")).alias("countries"),
        )
    )
    name_words = F.array_distinct(words(F.array_join("keys", " ")))
    postings = entity_attributes.withColumn("word", F.explode(name_words)).where(
        ~F.col("word").isin(*STOP_WORDS)
    )
    word_counts = postings.groupBy("schema_name", "word").agg(
        F.count("*").alias("holders")
    )
    vocabulary = mark_most_frequent(
        word_counts, "schema_name", "word", F.lit(COMMON_WORDS_PER_MILLE)
    )
    blocking_words = vocabulary.where(~F.col("is_stop") & (F.col("holders") > 1))

    words_by_entity = (
        postings.join(blocking_words, ["schema_name", "word"], "left_semi")
        .groupBy("entity_id")
        .agg(F.collect_list("word").alias("words"))
    )
    labels = F.when(schema_name == "Person", F.col("keys")).otherwise(
        F.array(F.lower(F.coalesce("caption", "schema_name")))
    )
    blocks = (
        entity_attributes.join(words_by_entity, "entity_id")
        .select(
            "schema_name", "entity_id", "words", "countries", labels.alias("labels")
        )
        .withColumn("word", F.explode("words"))
        .withColumn("country", F.explode("countries"))
    )
    in_first_shared_block = (
        (F.col("a.entity_id") > F.col("b.entity_id"))
        & (F.col("word") == F.array_min(F.array_intersect("a.words", "b.words")))
        & (
            F.col("country")
            == F.array_min(F.array_intersect("a.countries", "b.countries"))
        )
    )
    pairs = matching_pairs(
        blocks, ["schema_name", "word", "country"], in_first_shared_block
    ).select(
        F.col("a.entity_id").alias("left_id"),
        F.col("b.entity_id").alias("right_id"),
        "schema_name",
        F.when(schema_name == "Position", max_similarity("a.labels", "b.labels"))
        .otherwise(max_similarity("a.labels", "b.labels", MIN_PERSON_SCORE))
        .alias("score"),
    )
    return pairs.where(
        (schema_name == "Position") | (F.col("score") > MIN_PERSON_SCORE)
    )


def _load_or_build_index(ws: Workspace, statements: DataFrame) -> DataFrame:
    """Load the stored index if its fingerprint matches the statements, otherwise build one."""
    index_table = ws.table(POSTINGS_TABLE)
    is_current = (
        index_table.exists()
        and index_table.fingerprint() == compute_fingerprint(statements)
    )
    return index_table.read() if is_current else build_postings(statements)


def blocking_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the blocking tokens used to find duplicates of each source entity."""
    return entity_tokens(Workspace(spark, data_dir).statements()).drop("kind")


def blocking_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the weighted token index, excluding high-frequency stop tokens.

    Each field has a fixed weight per entity that is split across its tokens, so an entity with many
    names does not outscore one with few. Later jobs with the same output directory reuse the index
    as long as the statements are unchanged.
    """
    ws = Workspace(spark, data_dir, output_dir)
    statements = ws.statements()
    index, fingerprint = run_concurrently(
        spark,
        lambda: build_index(entity_tokens(statements)),
        lambda: compute_fingerprint(statements),
    )
    postings, _ = run_concurrently(
        spark,
        lambda: ws.table(POSTINGS_TABLE).write(index.postings, fingerprint),
        lambda: ws.table("index/stop_tokens").write(index.stop_tokens),
    )
    return postings.select("entity_id", "token", "field", "weight")


def candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = MAX_SUGGESTIONS,
) -> DataFrame:
    """Return the top candidate pairs of source entities, ranked by blocking score.

    A pair must have compatible schemata. Its `score` is the sum of both sides' weights for their
    shared tokens.
    """
    ws = Workspace(spark, data_dir, output_dir)
    return best_pairs(
        _load_or_build_index(ws, ws.statements()), limit, _compatibility_score
    )


def blocking_recall(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = MAX_SUGGESTIONS,
) -> DataFrame:
    """Measure the recall of the token index against analyst-confirmed duplicates.

    Returns one row for the `top` pairs that would be suggested and one for `all` pairs that share a
    token. The difference is the recall that a higher limit could gain.
    """
    ws = Workspace(spark, data_dir, output_dir)
    statements = ws.statements()
    index, clusters = run_concurrently(
        spark, lambda: _load_or_build_index(ws, statements), lambda: ws.clusters
    )
    return measure_recall(
        index, aggregate_entities(statements).where(is_a("Thing")), clusters, limit
    )


def xref_suggest_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: int = MAX_SUGGESTIONS,
    schema: str | None = None,
    focus_dataset: str | None = None,
    same_dataset_discount: float = 1.0,
    merge_above: float | None = None,
    sounds: bool = False,
    scorer: Scorer = by_rules,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Find likely duplicates among the merged entities and store them as suggestions.

    If `focus_dataset` is set, at least one side of each pair must come from it. The block score of
    a pair that shares a dataset is multiplied by `same_dataset_discount`. Pairs whose match score
    exceeds `merge_above` are stored as merges instead. If `sounds` is set, blocking also uses
    phonetic and symbol tokens.
    """
    ws = Workspace(spark, data_dir, output_dir)
    judgements = spark.read.schema(SCHEMAS["judgements"]).parquet(
        f"{data_dir}/judgements.parquet"
    )
    statements = ws.canonical(external=True)
    pairs = materialize(
        suggest_duplicates(
            statements,
            materialize(judged_clusters(judgements, ws.clusters, "negative", "unsure")),
            limit=limit,
            schema=schema,
            focus_dataset=focus_dataset,
            same_dataset_discount=same_dataset_discount,
            scorer=scorer,
            phrases=ws.phrases() if sounds else None,
        )
    )
    should_merge = F.col("match_score") > F.lit(merge_above)
    decisions = pairs.select(
        *PAIR_COLUMNS,
        F.when(should_merge, "positive").otherwise("no_judgement").alias("verdict"),
        F.col("match_score").alias("score"),
    )
    ws.record_decisions(decisions, "xref", as_of)
    return pairs


def conflicting_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.7,
    scorer: Scorer = by_rules,
) -> DataFrame:
    """Find entities with conflicting likely matches, as a check before bulk merging.

    An entity has a conflict if it scores at least `threshold` against both sides of a negative
    judgement. Scores come from stored suggestions and from `scorer`, which evaluates every pair
    that shares a token and includes an entity with a negative judgement. The higher score is used.
    """
    ws = Workspace(spark, data_dir, output_dir)
    statements = ws.canonical(external=True)
    judgements = ws.revised_judgements()
    negative_pairs = judged_clusters(judgements, ws.clusters, "negative").where(
        F.col("left_id") != F.col("right_id")
    )
    negative_pairs = materialize(negative_pairs)
    subjects = negative_pairs.select(
        F.explode(F.array(*PAIR_COLUMNS)).alias("entity_id")
    )
    excluded_pairs = judged_clusters(judgements, ws.clusters, "negative", "unsure")
    scored_pairs = likely_matches(statements, subjects, threshold, scorer).join(
        excluded_pairs, PAIR_COLUMNS, "left_anti"
    )
    suggestions = live(judgements, "no_judgement").where(
        F.col("score").between(threshold, 1)
    )
    stored_pairs = with_canonical_ends(suggestions, ws.clusters).select(
        *ordered_pair("left_canonical", "right_canonical"),
        F.col("score").alias("match_score"),
    )
    matches = scored_pairs.unionByName(
        stored_pairs.where(F.col("left_id") != F.col("right_id"))
    ).groupBy(*PAIR_COLUMNS)
    matches = materialize(matches.agg(F.max("match_score").alias("match_score")))
    return contested_entities(matches, negative_pairs)


def match_within_country(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Suggest similarly named persons and positions in the same country as duplicates.

    Intended for lists of office holders, which provide little besides a name. Persons need a name
    similarity above 0.6; positions are suggested regardless of score.
    """
    ws = Workspace(spark, data_dir, output_dir)
    pairs = materialize(name_matches_by_country(ws.statements(external=True)))
    decisions = pairs.select(
        *PAIR_COLUMNS, F.lit("no_judgement").alias("verdict"), "score"
    )
    ws.record_decisions(decisions, "namesakes", as_of)
    return pairs
