"""Near-duplicate documents by a multi-index Hamming join on b-bit MinHash signatures.

A signature keeps 16 bits of each of some MinHash values, and the distance of two signatures is the
number of values in which they differ. Cut into m chunks, two signatures within distance
m(e + 1) - 1 have some chunk with at most e errors. So each chunk is indexed once for every choice
of e values to leave out, and all such pairs share a key. See Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (2012).

Equal sets are collapsed first. The Hamming join, which moves only signatures, then gathers the
rest into families. Only the texts of family members are shuffled, to confirm links on full sets.
A family too large for one task, as boilerplate makes them, is first split by its rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.llm.batches import (
    preaggregate_counts,
    byte_view,
    cut_bytes,
    lengths_to_offsets,
    slices,
    sorted_distinct,
    split_words,
    with_computed_columns,
)
from riskgraph.llm.corpus import broadcast_if_small, other_columns, sanitized_text
from riskgraph.llm.tiles import (
    block_load,
    link_components,
    components_within_groups,
    rough_components,
    star_links,
)
from riskgraph.operators.joins import skew_aware_join, relabel
from riskgraph.operators.ordering import top_per_group
from riskgraph.storage.scratch import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

MAX_CHUNKS = 128

# This many shingles are known to be common. The number affects the cost, never the result.
MAX_COMMON_SHINGLES = 500_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HammingIndex:
    """Signatures of `chunks` chunks with `width` values each, of which `errors` may differ."""

    chunks: int
    width: int = 5
    errors: int = 1

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-6) -> HammingIndex:
        """The most selective index whose radius a pair this similar exceeds only at `miss_rate`."""
        for width in range(cls.width, cls.errors, -1):
            for chunks in range(1, MAX_CHUNKS + 1):
                if (index := cls(chunks, width)).miss_rate(similarity) <= miss_rate:
                    return index
        raise ValueError(f"A similarity of {similarity} is too low to index.")

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """All pairs of signatures up to this distance are found."""
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """How often the signatures of two sets this similar lie further apart than the radius."""
        return sum(
            math.comb(self.length, far) * (1 - similarity) ** far * similarity**near
            for near, far in enumerate(range(self.length, self.radius, -1))
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """For each signature, a hash for every chunk and choice of errors in it."""
        in_chunk = np.array(
            list(combinations(range(self.width), self.width - self.errors))
        )
        compared = np.concatenate(
            [in_chunk + start for start in range(0, self.length, self.width)]
        )
        keys = _mix_hash(np.arange(1, len(compared) + 1, dtype=np.uint64))
        for places in compared.T:
            keys = _mix_hash(keys + signatures[:, places])
        return keys.view(np.int64)

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return byte_view(signatures)[0].view(np.uint16).reshape(-1, self.length)

    def within_radius(
        self, rows: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        signatures = self.unpack(rows["signature"].combine_chunks())
        return (
            lambda a, b: np.count_nonzero(signatures[a] != signatures[b], axis=1)
            <= self.radius
        )


def find_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    index: HammingIndex | None = None,
) -> DataFrame:
    """For each row: `doc_id`, `n_shingles`, its group's smallest id as `component_id`, and `kept`.

    A text's set holds its runs of `shingle_words` words, with A to Z in lower case, as 64-bit
    hashes; a shorter text is one shingle. Texts are linked if the Jaccard similarity of their sets
    is at least `similarity`. By default a link just at that limit is missed once in a million.

    A text that is null or has no words links with nothing, nor does a row with a null id; both are
    kept. Rows that share an id are one document, which links through any of its texts. A text of
    any length is read whole, and an empty table gives no rows.
    """
    index = index or HammingIndex.for_similarity(similarity)
    least = Fraction(str(similarity))
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"), sanitized_text().alias("text")
    )

    def sketch(part: pa.Array) -> tuple:
        sets = shingle_sets(part, shingle_words)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return list(map(len, sets)), fingerprints, _signatures(sets, index.length)

    schema = "n_shingles bigint, fingerprint binary, signature binary"
    sketches = materialize(
        with_computed_columns(texts, F.col("text"), sketch, schema).drop("text")
    )
    node = F.col("node")
    linkable = sketches.where((F.col("n_shingles") > 0) & node.isNotNull())
    distinct = materialize(
        linkable.groupBy("fingerprint", "signature").agg(F.min("node").alias("node"))
    )
    firsts = distinct.select("fingerprint", node.alias("first"))
    copies = skew_aware_join(linkable, firsts, ["fingerprint"]).where(
        node != F.col("first")
    )

    signatures = distinct.select("node", "signature")
    copies, families = run_concurrently(
        docs.sparkSession,
        lambda: materialize(copies.select("node", "first")),
        lambda: rough_components(
            _postings(signatures, index), signatures, index.within_radius
        ),
    )
    families = broadcast_if_small(families.toDF("node", "group"), families.count())
    members = texts.join(families, "node").distinct()
    members = materialize(
        members.withColumn("load", block_load(F.octet_length("text")))
    )

    def confirm(rows: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        parts = slices(rows["text"].combine_chunks())
        sets = [
            shingles for part in parts for shingles in shingle_sets(part, shingle_words)
        ]
        are_near = index.within_radius(
            pa.table({"signature": _signatures(sets, index.length)})
        )

        def are_linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            found = are_near(a, b)
            pairs = zip(a[found], b[found])
            found[found] = [
                _meets_jaccard_threshold(sets[i], sets[j], least) for i, j in pairs
            ]
            return found

        return are_linked

    families = _split_large_families(members, least, shingle_words)
    groups = components_within_groups(
        families, members.select("node", "text"), confirm, copies
    )
    return relabel(sketches, groups, "node", into="component_id").select(
        node.alias("doc_id"),
        "n_shingles",
        "component_id",
        node.eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row of each group that `find_near_duplicates` finds with the given options.

    Of several rows with the group's smallest id, that with the first text stays.
    """
    verdicts = find_near_duplicates(docs, **options).groupBy("doc_id", "kept").count()
    exceptions, found = materialize_with_metrics(
        verdicts.where(~F.col("kept") | (F.col("count") > 1)),
        rows=F.count("*"),
        repeated=F.count_if("kept"),
    )
    rows = docs.select("doc_id", "text", F.struct(*other_columns(docs)).alias("row"))
    kept = rows.join(
        broadcast_if_small(exceptions, found["rows"]), "doc_id", "left_anti"
    )
    if found["repeated"]:
        ids = broadcast_if_small(exceptions.where(F.col("kept")), found["repeated"])
        repeated = rows.join(ids, "doc_id", "left_semi")
        kept = kept.union(
            top_per_group(repeated, ["doc_id"], ["text"], 1, "rank").drop("rank")
        )
    return kept.select("row.*")


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text."""
    words, rows = split_words(pc.ascii_lower(texts))
    spellings = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    by_spelling = np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)
    # Blanks after each text fill up the one shingle of a short text.
    padded = np.zeros(len(words) + size * len(texts), np.uint64)
    padded[np.arange(len(words)) + size * rows] = by_spelling[words.indices.to_numpy()]
    shingles = np.zeros(len(padded) - size, np.uint64)
    for place in range(size):
        shingles = _mix_hash(shingles + padded[place : place - size])
    counts = np.bincount(rows, minlength=len(texts))
    starts = lengths_to_offsets(counts + size)[:-1]
    ends = starts + np.maximum(counts - size + 1, counts > 0)
    return [sorted_distinct(shingles[start:end]) for start, end in zip(starts, ends)]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _signatures(sets: list[np.ndarray], length: int) -> pa.Array:
    """The low 16 bits of each set's minimum under `length` permutations; zeros for an empty set."""
    sizes = np.array(list(map(len, sets)))
    shingles = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(sets), length), np.uint16)
    for place in range(length):
        factor = np.uint32(xxhash.xxh32_intdigest(b"", seed=place) | 1)
        signatures[sizes > 0, place] = np.minimum.reduceat(shingles * factor, starts)
    bounds = np.arange(len(sets) + 1) * 2 * length
    return cut_bytes(signatures.reshape(-1).view(np.uint8), bounds).cast(pa.binary())


def _postings(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.keys(index.unpack(batch["signature"]))
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch([keys.reshape(-1), nodes], names=["group", "node"])

    postings = signatures.mapInArrow(keyed, "group long, node long")
    return postings.withColumn("load", block_load(F.lit(2 * index.length)))


def _split_large_families(members: DataFrame, least: Fraction, size: int) -> DataFrame:
    """The `group`, `node` and `load` of each member, with families of several blocks taken apart.

    Two linked texts meet under their first common shingle. A large family falls into the parts that
    such meetings connect, so texts that have only boilerplate in common go their own ways. A part
    that is still large is compared shingle by shingle, if that is cheaper. No link is cut.
    """
    loads = members.select("group", "node", "load")
    large = (
        loads.groupBy("group")
        .agg(F.sum("load").alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    large, found = materialize_with_metrics(large, families=F.count("*"))
    if not found["families"]:
        return loads
    meetings = _meetings(members.join(large, "group", "left_semi"), least, size)
    parts = link_components(star_links(meetings))
    whole = loads.join(parts, "node").withColumn("group", F.col("component"))
    costs, found = materialize_with_metrics(_worst_costs(whole), highest=F.max("cost"))
    if (found["highest"] or 0) > 1:
        apart = materialize(_distinct_groups(meetings).join(parts, "node"))
        compared = _worst_costs(apart).join(
            costs.toDF("component", "whole"), "component"
        )
        cheaper = materialize(compared.where(F.col("cost") < F.col("whole")))
        whole = whole.join(cheaper, "component", "left_anti").unionByName(
            apart.join(cheaper, "component", "left_semi")
        )
    return loads.join(large, "group", "left_anti").unionByName(whole.drop("component"))


def _meetings(crowds: DataFrame, least: Fraction, size: int) -> DataFrame:
    """A `group` per shingle, of the texts for which it can be the first that they share in a link.

    Shingles are ordered with the common ones last. What comes before the first shared one is no
    part of the overlap, so the later a shingle stands in a text, the smaller a partner must be:
    at most the text's `reach` there. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for
    Near Duplicate Detection" (2008).
    """
    common = crowds.sparkSession.sparkContext.broadcast(_common_shingles(crowds, size))

    def rarest(texts: pa.Array) -> tuple[list[int], list[np.ndarray]]:
        known, counts = common.value
        sets, prefixes = shingle_sets(texts, size), []
        for shingles in sets:
            places = known.searchsorted(shingles)
            order = np.argsort(
                counts[places] * (known[places] == shingles), kind="stable"
            )
            prefixes.append(
                shingles[order[: int(len(order) * (1 - least)) + 1]].view(np.int64)
            )
        return list(map(len, sets)), prefixes

    own, reach = F.col("size"), F.col("reach")
    overlap = (own - F.col("pos")) * (least.numerator + least.denominator)
    prefixes = materialize(
        with_computed_columns(
            crowds, F.col("text"), rarest, "size bigint, prefix array<bigint>"
        )
        .select("group", "node", "load", "size", F.posexplode("prefix"))
        .select(
            F.xxhash64("group", "col").alias("group"),
            "node",
            "load",
            "size",
            (F.call_function("div", overlap, F.lit(least.numerator)) - own).alias(
                "reach"
            ),
        )
    )
    # The smaller text of a link reaches its own size, which makes it a host for the larger one.
    is_host = reach >= own
    hosts = prefixes.where(is_host).groupBy("group")
    hosts = hosts.agg(
        F.min("size").alias("least_size"), F.max("reach").alias("best_reach")
    )
    may_link = (F.col("least_size") <= F.least(own, reach)) & (
        F.col("best_reach") >= own
    )
    meetings = skew_aware_join(prefixes, hosts, ["group"]).where(may_link)
    return materialize(meetings.select("group", "node", "load"))


def _distinct_groups(members: DataFrame) -> DataFrame:
    """Drop the groups of one node, and all but one of those that have the same nodes."""
    sums = [
        F.sum(F.xxhash64(F.lit(salt), "node").cast("decimal(38, 0)")).alias(salt)
        for salt in ("high", "low")
    ]
    groups = members.groupBy("group").agg(F.count("*").alias("nodes"), *sums)
    shared = groups.where(F.col("nodes") > 1).groupBy("high", "low")
    return skew_aware_join(
        members, shared.agg(F.min("group").alias("group")), ["group"], "left_semi"
    )


def _worst_costs(members: DataFrame) -> DataFrame:
    """How many blocks the tiles of each `component` hold if none of its members are linked."""
    groups = members.groupBy("component", "group").agg(F.sum("load").alias("load"))
    return groups.groupBy("component").agg(
        F.sum(F.col("load") * F.ceil("load")).alias("cost")
    )


def _common_shingles(crowds: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted `COMMON_SHINGLES` that most often recur within a slice of texts, and how often."""

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for texts in slices(batch["text"]):
                shingles = np.concatenate(shingle_sets(texts, size)).view(np.int64)
                distinct, counts = np.unique(shingles, return_counts=True)
                yield pa.table({"shingle": distinct, "count": counts}).filter(
                    counts > 1
                )

    partial = crowds.select("text").mapInArrow(
        lambda batches: preaggregate_counts(tables(batches), ["shingle"]),
        "shingle bigint, count bigint",
    )
    totals = partial.groupBy("shingle").agg(F.sum("count").alias("count"))
    top = (
        totals.orderBy(F.desc("count"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    # The greatest hash ends the table, so that every search lands on an entry.
    shingles = np.append(top["shingle"].to_numpy(), -1).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.append(top["count"].to_numpy(), 0)[order]


def _meets_jaccard_threshold(
    one: np.ndarray, other: np.ndarray, least: Fraction
) -> bool:
    if not len(one) or not len(other):
        return False
    shared = int(
        np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
    )
    return (
        shared * least.denominator >= (len(one) + len(other) - shared) * least.numerator
    )
