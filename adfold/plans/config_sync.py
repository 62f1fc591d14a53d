"""Keyed config tables kept in sync with committed config files.

The current state of four config tables (spreadsheet sources, data objects,
connectors and connector services) is a snapshot of ``(table_name, item_key,
doc)``. Incoming files restate items, change some and add others. The sync
finds the records that are new or differ from the snapshot (ignoring key order
and white space), writes a new snapshot with only those applied — never
deleting — and derives the follow-up action each change needs, as rows.

All of it is set-based: an anti join finds changes, a ``max_by`` per key picks
the last write, and the new snapshot is a union written to a fresh folder, so
the snapshot being read is never overwritten.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfold.functions.dates import wall_clock
from adfold.session import new_run_id
from adfold.sources import config_files as cf
from adfold.sources.snapshots import materialize, publish, tables_root
from adfold.sources.tables import read_table

log = logging.getLogger(__name__)

PUBLISH_SINCE = dt.datetime(2024, 10, 1)
KEY = ["table_name", "item_key"]


# ------------------------------------------------------------------- reading
def current_items(items: DataFrame) -> DataFrame:
    """The snapshot with each doc's canonical text (duplicate rows collapse)."""
    return items.select("table_name", "item_key", "doc").distinct().select(
        "*", cf.canonical_json(F.col("doc")).alias("canon"))


def changed(records: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct incoming records with no identical current doc in the same table.

    ``is_new`` is true when the table has no current item with the record's key.
    Current items missing from the incoming files are not reported.
    """
    cur = current_items(items)
    distinct = records.select("table_name", "item_key", "record").distinct()
    diff = distinct.join(cur.select("table_name", F.col("canon").alias("record")),
                         ["table_name", "record"], "left_anti")
    keys = cur.select("table_name", "item_key").distinct().withColumn("_known", F.lit(True))
    tagged = diff.join(keys, KEY, "left")
    return tagged.select("table_name", "item_key", "record",
                         F.col("_known").isNull().alias("is_new"))


def latest_per_key(updates: DataFrame) -> DataFrame:
    """The winning update per key: latest ``committed_at``, then highest position,
    then latest path. Records without a key are rejected."""
    order = F.struct("committed_at", "position", "path")
    return (updates.where(F.col("item_key").isNotNull())
            .groupBy(*KEY).agg(F.max_by("record", order).alias("doc")))


def apply_updates(items: DataFrame, winners: DataFrame) -> DataFrame:
    """Insert or wholly replace items by key; items without an update stay as they are."""
    keep = items.select("table_name", "item_key", "doc").dropDuplicates(KEY).join(winners.select(*KEY),
                                                                                  KEY, "left_anti")
    return keep.unionByName(winners.select("table_name", "item_key", "doc"))


def sync(records: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new snapshot, changes): the newest record of each key, applied if the key is new or its document differs.

    Older records never count, so applying the same files again changes nothing.
    """
    current = current_items(items).select(*KEY, "canon").dropDuplicates(KEY).withColumn("known", F.lit(True))
    newest = latest_per_key(records).join(current, KEY, "left").where(~F.col("doc").eqNullSafe(F.col("canon")))
    changes = newest.select(*KEY, F.col("doc").alias("record"), F.col("known").isNull().alias("is_new"))
    return apply_updates(items, newest.select(*KEY, "doc")), changes


# ---------------------------------------------------------------- actions
def _truthy(v) -> F.Column:
    """Python-style truthiness of a VARIANT value: false, 0, '', [], {} and null are false."""
    kind = F.schema_of_variant(v)
    as_str = F.try_variant_get(v, "$", "string")
    return (F.when(v.isNull() | (kind == "VOID"), F.lit(False))
            .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(kind == "STRING", F.length(as_str) > 0)
            .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .when(kind.startswith("OBJECT"), kind != "OBJECT<>")
            .otherwise(F.try_variant_get(v, "$", "double") != 0))


def actions(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Follow-up action per changed record, as rows; nothing is executed.

    * spreadsheet source with a truthy ``is_active``: ``ingest_sheet`` its link;
    * data object whose ``active`` is exactly the text ``True``: ``full_refresh``;
    * connector: ``update_connector`` if its id is a current connector, else
      ``create_connector``;
    * existing connector service: ``update_connector`` for every current
      connector of that service.
    """
    v = F.parse_json(F.col("record"))
    ch = changes.select("table_name", "item_key", v.alias("v"))
    cur = items.select("table_name", "item_key", F.try_parse_json("doc").alias("v")).dropDuplicates(KEY)

    sheets = ch.where((F.col("table_name") == cf.SHEET_TABLE)
                      & _truthy(F.try_variant_get("v", "$.is_active", "variant"))).select(
        "table_name", "item_key", F.lit("ingest_sheet").alias("action"),
        F.try_variant_get("v", "$.sheet_link", "string").alias("target"))

    active = F.try_variant_get("v", "$.active", "variant")
    objects = ch.where((F.col("table_name") == "data_objects")
                       & (F.schema_of_variant(active) == "STRING")
                       & (F.try_variant_get(active, "$", "string") == "True")).select(
        "table_name", "item_key", F.lit("full_refresh").alias("action"),
        F.try_variant_get("v", "$.id", "string").alias("target"))

    conn_id = F.try_variant_get("v", "$.id", "string")
    known = cur.where(F.col("table_name") == "connectors").select(F.col("item_key").alias("_cid"),
                                                                  F.lit(True).alias("_exists"))
    conns = (ch.where(F.col("table_name") == "connectors").select("table_name", "item_key", conn_id.alias("target"))
             .join(known, F.col("target") == F.col("_cid"), "left")
             .select("table_name", "item_key",
                     F.when(F.col("_exists"), "update_connector").otherwise("create_connector").alias("action"),
                     "target"))

    services = cur.where(F.col("table_name") == "connector_services").select(F.col("item_key").alias("_sid"))
    changed_services = (ch.where(F.col("table_name") == "connector_services")
                        .select("table_name", "item_key", conn_id.alias("_svc"))
                        .join(services, F.col("_svc") == F.col("_sid"), "left_semi"))
    children = cur.where(F.col("table_name") == "connectors").select(
        F.col("item_key").alias("target"), F.try_variant_get("v", "$.service", "string").alias("_service"))
    dependents = changed_services.join(children, F.col("_svc") == F.col("_service"), "inner").select(
        "table_name", "item_key", F.lit("update_connector").alias("action"), "target")

    # two changed versions of one key ask for the same action once
    return sheets.unionByName(objects).unionByName(conns).unionByName(dependents).distinct()


# --------------------------------------------------------------------- jobs
def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "config_files")


def read_json_records(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Records of the valid config files; invalid files are published to ``config_file_quarantine``."""
    files = _files(spark, root)
    publish(cf.invalid_files(files), "config_file_quarantine", out_root)
    return cf.read_records(files).select("path", "table_name", "position", "item_key", "record")


def write_ndjson(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rewrite every valid file as newline-delimited JSON in a new output folder; returns the lines."""
    files = _files(spark, root)
    publish(cf.invalid_files(files), "config_file_quarantine", out_root)
    return _write_lines(files, F.col("path"), "path", f"{tables_root(spark, out_root)}/config_ndjson")


def _write_lines(files: DataFrame, key: Column, name: str, folder: str) -> DataFrame:
    """Write the lines of each valid file under its key in a new folder of ``folder``; returns them, the key as ``name``."""
    rows = materialize(cf.ndjson_rows(files, key).withColumnRenamed("key", name), "config_lines")
    valid = files.join(cf.invalid_files(files).select("path"), "path", "left_anti").select(key.alias(name)).distinct()
    path = f"{folder}/{new_run_id()}"
    cf.write_ndjson_files(rows, name, valid.join(rows, name, "left_anti"), path)
    log.info("wrote newline-delimited config files under %s", path)
    return rows


def publish_changed(spark: SparkSession, root: str, since: dt.datetime = PUBLISH_SINCE,
                    out_root: str | None = None) -> DataFrame:
    """Publish files committed since ``since`` as ``v_internal_<table>/<file name>``; returns their lines."""
    files = _files(spark, root).where(
        (F.col("committed_at") >= wall_clock(since)) & F.col("path").contains("script/input"))
    key = F.concat(F.lit("v_internal_"), F.split_part(F.col("path"), F.lit("/"), F.lit(3)), F.lit("/"),
                   F.element_at(F.split(F.col("path"), "/"), -1))
    return _write_lines(files, key, "object_key", f"{tables_root(spark, out_root)}/config_published")


def changed_records(spark: SparkSession, root: str) -> DataFrame:
    recs = cf.read_records(_files(spark, root))
    return changed(recs, read_table(spark, root, "config_items"))


def sync_config(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write a new snapshot with new and changed records applied; return it.

    The run is also reported in table ``config_sync_runs`` as three
    ``(metric, value)`` rows: changed records, new keys among them, and invalid
    files skipped.
    """
    files = _files(spark, root)
    recs = materialize(cf.read_records(files), "config_records")
    snapshot, ch = sync(recs, read_table(spark, root, "config_items"))
    counts = ch.agg(F.count(F.lit(1)).alias("changed"), F.count(F.when(F.col("is_new"), 1)).alias("new"))
    summary = (counts.select(F.expr("stack(2, 'changed_records', changed, 'new_records', new) AS (metric, value)"))
               .unionByName(cf.invalid_files(files).agg(F.lit("invalid_files").alias("metric"),
                                                        F.count(F.lit(1)).alias("value"))))
    counts = {r.metric: r.value for r in publish(summary, "config_sync_runs", out_root).collect()}
    log.info("config sync: %d changed records (%d new), %d invalid files skipped",
             counts["changed_records"], counts["new_records"], counts["invalid_files"])
    return publish(snapshot, "config_items", out_root)


def upsert_by_key(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply every incoming record as an insert or whole replacement (last write wins)."""
    recs = cf.read_records(_files(spark, root))
    snapshot = apply_updates(read_table(spark, root, "config_items"), latest_per_key(recs))
    return publish(snapshot, "config_items_upserted", out_root)


def change_actions(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "config_items")
    return actions(changed(cf.read_records(_files(spark, root)), items), items)

