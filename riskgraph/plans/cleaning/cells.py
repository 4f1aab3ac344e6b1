"""Jobs that each parse one type of raw watchlist cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.contacts import split_emails, split_phones
from riskgraph.functions.lookups import Lookups
from riskgraph.functions.names import is_doubtful_list, protect_suffixes
from riskgraph.functions.numbers import parse_amount
from riskgraph.functions.text import all_present, present
from riskgraph.functions.wallets import wallets_by_currency
from riskgraph.operators.issues import WARNING, build_issues
from riskgraph.plans.workspace import Workspace
from riskgraph.session import apply_defaults
from riskgraph.sources.config import Catalog, dataset_dates, date_format_issues
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize


def filled_cells(list_rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-blank cells of `column`, with whitespace normalized, as `text`."""
    origin = F.concat_ws(":", "file_name", "row_no").alias("origin")
    cells = list_rows.select("row_id", "dataset", origin, present(column).alias("text"))
    return cells.where(F.col("text").isNotNull()).distinct()


def with_amounts(cells: DataFrame, lookups: Lookups, catalog: Catalog) -> DataFrame:
    """Parse `text` into `number` and `unit` using each dataset's decimal separator."""
    unit = F.col("amount.unit")
    return (
        cells.withColumn(
            "amount", parse_amount("text", catalog.setting("decimal_mark"))
        )
        .withColumn("number", F.col("amount.number"))
        .withColumn(
            "unit",
            F.when(unit.isNotNull(), F.coalesce(lookups.first("unit", unit), unit)),
        )
        .drop("amount")
    )


def with_parties(cells: DataFrame, lookups: Lookups) -> DataFrame:
    """Split `text` into a `parties` array of names.

    Text whose commas may be part of a name is split only by the `comma_names` lookup. If no rule
    matches, it is left unsplit and flagged `is_unsure`.
    """
    needs_rule = F.col("is_doubtful") & (
        F.contains("names", F.lit(",")) | F.contains("names", F.lit(" and "))
    )
    party_names = F.when(
        F.col("is_doubtful"), F.coalesce("ruled", F.array("names"))
    ).otherwise(F.split("names", ","))
    return (
        cells.withColumn("names", protect_suffixes("text"))
        .withColumn("is_doubtful", is_doubtful_list("names"))
        .withColumn(
            "ruled", F.when(needs_rule, lookups.results("comma_names", "names"))
        )
        .withColumn("parties", all_present(party_names))
        .withColumn("is_unsure", needs_rule & F.col("ruled").isNull())
        .drop("names", "is_doubtful", "ruled")
    )


def _log_warnings(ws: Workspace, cells: DataFrame, code: str) -> None:
    ws.log(code, build_issues(cells, WARNING, code, value="text", origin="origin"))


def normalize_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse birth dates in various formats into ISO strings no more precise than the source.

    Text that matches no format falls back to the years it contains. If there are none, the result
    is an empty array and an issue is logged.
    """
    ws = Workspace(spark, data_dir, output_dir)
    list_rows = spark.read.schema(SCHEMAS["list_rows"]).parquet(
        f"{data_dir}/list_rows.parquet"
    )
    cells = filled_cells(list_rows, "birth_date")
    cells = materialize(
        cells.withColumn("dates", dataset_dates("text", ws.lookups, ws.catalog))
    )
    unparsed = cells.where(F.size("dates") == 0)
    issues = build_issues(
        unparsed, WARNING, "unreadable_date", value="text", origin="origin"
    )
    format_issues = date_format_issues(spark, ws.catalog.date_formats())
    ws.log("unreadable_date", issues.unionByName(format_issues))
    return cells.select("row_id", "dates")


def normalize_numbers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse amounts with locale-specific separators and units into canonical strings.

    `number` uses '.' as its decimal separator. If the text is not a valid amount, `number` is null
    and an issue is logged.
    """
    ws = Workspace(spark, data_dir, output_dir)
    list_rows = spark.read.schema(SCHEMAS["list_rows"]).parquet(
        f"{data_dir}/list_rows.parquet"
    )
    cells = filled_cells(list_rows, "amount")
    cells = materialize(with_amounts(cells, ws.lookups, ws.catalog))
    _log_warnings(ws, cells.where(F.col("number").isNull()), "unreadable_amount")
    return cells.select("row_id", "number", "unit")


def split_party_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split multi-party cells into one row per party, keeping 'Acme, Ltd' or 'Doe, Jo' intact.

    Ambiguous text with no matching rule is left unsplit and flagged `is_unsure` for manual review.
    """
    ws = Workspace(spark, data_dir, output_dir)
    list_rows = spark.read.schema(SCHEMAS["list_rows"]).parquet(
        f"{data_dir}/list_rows.parquet"
    )
    cells = materialize(with_parties(filled_cells(list_rows, "parties"), ws.lookups))
    _log_warnings(ws, cells.where(F.col("is_unsure")), "unsure_name_split")
    parties = cells.select(
        "row_id", F.posexplode("parties").alias("index", "party"), "is_unsure"
    )
    return parties.select(
        "row_id", (F.col("index") + 1).alias("party_no"), "party", "is_unsure"
    )


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode multi-value email and phone cells into one normalized contact per row."""
    contacts_by_kind = F.create_map(
        F.lit("email"), split_emails("emails"), F.lit("phone"), split_phones("phones")
    )
    apply_defaults(spark)
    list_rows = spark.read.schema(SCHEMAS["list_rows"]).parquet(
        f"{data_dir}/list_rows.parquet"
    )
    return (
        list_rows.select(
            "row_id", F.explode(contacts_by_kind).alias("kind", "contacts")
        )
        .select("row_id", "kind", F.explode("contacts").alias("contact"))
        .distinct()
    )


def extract_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cryptocurrency wallet addresses from the notes on listed parties.

    Addresses are matched by format only; checksums are not validated.
    """
    apply_defaults(spark)
    list_rows = spark.read.schema(SCHEMAS["list_rows"]).parquet(
        f"{data_dir}/list_rows.parquet"
    )
    return (
        list_rows.select(
            "row_id",
            F.explode(wallets_by_currency("notes")).alias("currency", "wallets"),
        )
        .select("row_id", F.explode("wallets").alias("wallet"), "currency")
        .distinct()
    )
