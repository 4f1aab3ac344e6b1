"""Input tables and their schemas. Each table is a file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.text import all_present, present
from riskgraph.storage.folders import Folder

_PERSON_STRUCT = "struct<id: string, name: string, countries: array<string>>"
_COMPANY_STRUCT = "struct<id: string, name: string>"

SCHEMAS = {
    "statements": """
        statement_id string, entity_id string, schema_name string, prop string, prop_type string,
        prop_value string, original_value string, lang string, origin string, is_external boolean,
        dataset string, run_at timestamp_ntz
    """,
    "judgements": """
        judgement_id bigint, left_id string, right_id string, verdict string, score double,
        decided_by string, created_at timestamp_ntz, deleted_at timestamp_ntz
    """,
    "entity_releases": """
        entity_id string, release_date date, schema_name string, caption string,
        props array<struct<prop: string, vals: array<string>>>, datasets array<string>,
        referents array<string>, first_seen timestamp_ntz, last_seen timestamp_ntz,
        last_change timestamp_ntz
    """,
    "register_records": f"""
        record_id bigint, company_id string, seen_date date, archive_name string,
        legal_entity struct<name: string, legal_form: string, inn_code: string, ogrn_code: string,
            incorporation_date: date, dissolution_date: date, addresses: array<string>>,
        ownerships array<struct<id: string, person: {_PERSON_STRUCT}, company: {_COMPANY_STRUCT},
            shares_count: string, percentage: string, start_date: date, end_date: date>>,
        directorships array<struct<id: string, person: {_PERSON_STRUCT}, role_name: string,
            start_date: date, end_date: date>>,
        successions array<struct<id: string, predecessor_id: string, successor_id: string,
            company: {_COMPANY_STRUCT}>>
    """,
    "source_files": """
        file_id bigint, dataset string, url string, fetched_at timestamp_ntz, body string,
        zip_bytes binary
    """,
    "list_rows": """
        row_id bigint, dataset string, file_name string, row_no int, reference string,
        entity_type string, full_name string, first_name string, middle_name string,
        last_name string, aliases string, parties string, birth_date string, country string,
        street string, city string, postal_code string, doc_type string, doc_number string,
        emails string, phones string, amount string, programme string, start_date string,
        end_date string, rel_type string, rel_other string, notes string, article_url string,
        article_date string, extra_cells array<struct<heading: string, cell: string>>,
        patronymic string, maiden_name string
    """,
    "office_terms": """
        term_id bigint, dataset string, person_key string, person_name string,
        declared_name string, birth_date string, death_date string, position_qid string,
        position_name string, country string, position_topics array<string>,
        position_dissolved string, start_date string, end_date string, period_no int,
        period_start string, period_end string, sitting_dates array<string>,
        no_end_means_current boolean
    """,
    "positions": """
        position_row bigint, entity_id string, caption string, countries array<string>,
        is_pep boolean, topics array<string>, dataset string, created_at timestamp_ntz,
        deleted_at timestamp_ntz
    """,
    "review_log": """
        log_id bigint, dataset string, key_text string, logged_at timestamp_ntz, log_kind string,
        crawler_version int, source_value string, extraction array<string>, actor string
    """,
    "graph_claims": """
        claim_id bigint, item_id string, prop string, claim_value string, ended_on string
    """,
    "datasets": """
        dataset string, title string, kind string, publisher string, publisher_country string,
        children array<string>, is_disabled boolean, coverage_end string, decimal_mark string,
        date_formats array<string>, lang string, boilerplate array<string>,
        assertions array<struct<bound: string, metric: string, subject: string, prop: string,
            threshold: bigint>>
    """,
    "lookup_rules": """
        rule_id bigint, dataset string, lookup_name string, match_kind string, match_text string,
        lowercase boolean, results array<string>, new_prop string
    """,
    "pages": "page_id bigint, url string, html string",
}

# String columns that record where a raw row came from. They are metadata, not source data.
PROVENANCE_COLUMNS = ("dataset", "file_name")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so use a glob for single-file tables.
    is_file = Folder(spark, data_dir).is_file(f"{name}.parquet")
    pattern = f"{{{name}.parquet}}" if is_file else f"{name}.parquet"
    # By default Spark skips files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(f"{data_dir}/{pattern}")


def tidy_cells(df: DataFrame) -> DataFrame:
    """Normalize whitespace in a table's raw text columns, converting blank values to null."""
    normalizers = {"string": present, "array<string>": all_present}
    return df.select(
        *(
            (
                normalizers[dtype](name).alias(name)
                if dtype in normalizers and name not in PROVENANCE_COLUMNS
                else F.col(name)
            )
            for name, dtype in df.dtypes
        )
    )
