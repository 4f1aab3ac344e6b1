"""Small synthetic test corpora, with prose generated from random syllables."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgraph.llm.corpus import SCHEMAS

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti ing".split(),
    "de": "sch ung ein ich ver ge be au pf tz ä ö ü ß keit lich".split(),
    "ru": "ко на ст но ен ов ни ра во ли пр ть ый ся".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "12 34 !?",
    "a b c\x1cd\x00e",
    "İß😀 K",
]


def generate_prose(rng, num_words, lang="en"):
    """Generate sentences averaging eight words, with occasional line breaks."""
    parts = []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [27, 1, 3, 1])[0])
    return "".join(parts[:-1]) + "."


def generate_random_texts(seed, fragments, count, max_fragments):
    """Generate `count` texts by concatenating randomly chosen fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def to_arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    ).repartition(3)


def make_numbered_df(spark, texts):
    return make_df(spark, enumerate(texts))


def with_extras(df, *names):
    """Add columns that collide with the operator's column names, plus one that needs quoting."""
    return df.select("*", *(F.lit("extra").alias(name) for name in (*names, "a.b")))


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def as_documents(texts):
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}
