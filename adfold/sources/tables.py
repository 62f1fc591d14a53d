"""Declared schemas of the raw warehouse tables and a reader that enforces them.

Feeds are read with the schema declared here instead of whatever a file says, so
a connector that starts delivering a new column or a changed type is caught at
the scan. Parquet scans with a declared schema still get column pruning and
predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "web_sessions": _schema(
        ("row_id", _L), ("client", _S), ("report_date", _DATE), ("campaign", _S), ("adgroup", _S),
        ("source", _S), ("medium", _S), ("adcontent", _S), ("usertype", _S), ("device", _S),
        ("sessions", _I), ("bounces", _I), ("pageviews", _I), ("transactions", _I),
        ("transactionrevenue", _D), ("insert_date", _TS)),
    "market_campaigns": _schema(
        ("row_id", _L), ("client", _S), ("brand_name", _S), ("channel_id", _S), ("channel_type", _S),
        ("report_date", _DATE), ("campaign_name", _S), ("campaigntype", _S), ("targetingtype", _S),
        ("impressions", _L), ("clicks", _L), ("cost", _D), ("attributeddetailpageviewsclicks14d", _L),
        ("attributedconversions14d", _L), ("attributedsales14d", _D),
        ("attributedordersnewtobrand14d", _L), ("attributedsalesnewtobrand14d", _D),
        ("insert_date", _TS)),
    "search_ads": _schema(
        ("row_id", _L), ("client", _S), ("report_date", _DATE), ("campaign", _S), ("ad_group", _S),
        ("ad_id", _S), ("device", _S), ("impressions", _L), ("clicks", _L), ("conversions", _L),
        ("cost", _D), ("revenue", _D), ("insert_date", _TS)),
    "social_ads": _schema(
        ("row_id", _L), ("client", _S), ("report_date", _DATE), ("campaign", _S), ("ad_set", _S),
        ("ad", _S), ("device_platform", _S), ("impressions", _L), ("link_clicks", _L), ("cost", _D),
        ("insert_date", _TS)),
    "order_lines": _schema(
        ("line_id", _L), ("order_id", _L), ("brand_name", _S), ("category_name", _S),
        ("cart_source", _S), ("order_date", _TS), ("gross_total", _MONEY)),
    "shoppers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("department_id", _I), ("active", _I)),
    "purchases": _schema(
        ("order_id", _L), ("customer_id", _L), ("product_id", _L), ("order_date", _DATE),
        ("total_amount", _MONEY)),
    "refunds": _schema(
        ("refund_id", _L), ("customer_id", _L), ("product_id", _L), ("refund_date", _DATE),
        ("refund_amount", _MONEY)),
    "departments": _schema(("department_id", _I), ("department_name", _S)),
    "products": _schema(("product_id", _L), ("product_name", _S), ("list_price", _MONEY)),
    "config_items": _schema(("table_name", _S), ("item_key", _S), ("doc", _S)),
    "config_files": _schema(("path", _S), ("body", _S), ("committed_at", _TS)),
    "config_commits": _schema(("commit_id", _L), ("path", _S), ("body", _S), ("committed_at", _TS)),
    "import_files": _schema(("file_id", _L), ("file_name", _S), ("content", _S)),
}

# The four ad and analytics feeds, in the order reports list them.
FEED_TABLES = ("market_campaigns", "search_ads", "social_ads", "web_sessions")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def tables_in(spark: SparkSession, root: str) -> set[str]:
    """Names of the ``<name>.parquet`` tables directly under ``root`` (one listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    names = (st.getPath().getName() for st in fs.listStatus(path))
    return {n[: -len(".parquet")] for n in names if n.endswith(".parquet")}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Read the parquet files of table ``name`` in ``folder`` as a stream, with its declared schema.

    ``glob`` restricts the files (e.g. ``web_sessions*.parquet`` when several
    tables share a folder); files are taken oldest first.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)
