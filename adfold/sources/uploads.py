"""Files that people uploaded, each imported as a table of its own.

Uploads arrive as rows, their bytes in base64. One Spark job decodes all of them,
whatever their layout; a file that can't be read gives a reason and leaves the others
alone. Imported rows keep their cells in file order, so blank and repeated headers
and files that share a name can't overwrite each other.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfold.sources.files import UNREADABLE, column_names, first_sheet_rows
from adfold.sources.snapshots import publish
from adfold.sources.tables import read_table

ROWS = "file_id bigint, file_name string, row bigint, cells array<string>, status string, reason string"
ROWS_AT_ONCE = 10_000
LONGEST_FIELD = 2**31 - 1


def _csv_rows(content: bytes) -> list[list[str]]:
    csv.field_size_limit(LONGEST_FIELD)
    return [*csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True)]


READERS = {".csv": _csv_rows, ".xlsx": first_sheet_rows}


def decode(files: DataFrame) -> DataFrame:
    """The rows of every file of ``files`` (file_id, file_name, content in base64).

    Row 0 is the header. A file that isn't imported has one row without cells, whose
    ``status`` is ``skipped`` (neither a .csv nor an .xlsx file) or ``failed``, with the
    reason. A file is decoded whole by one task and has to fit its memory.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, name, content in batch.itertuples(index=False):
                reader = next((r for ending, r in READERS.items() if (name or "").lower().endswith(ending)), None)
                rows, status, reason = [], "failed", None
                if reader is None:
                    status, reason = "skipped", "neither a .csv nor an .xlsx file"
                elif content is None:
                    reason = "not valid base64"
                else:
                    try:
                        rows = reader(bytes(content))
                    except (*UNREADABLE, csv.Error) as e:
                        reason = f"not readable: {type(e).__name__}"
                    else:
                        reason = None if any(map(any, rows)) else "no row with a value"
                if reason:
                    yield pd.DataFrame([(file_id, name, None, None, status, reason)], columns=columns)
                    continue
                for at in range(0, len(rows), ROWS_AT_ONCE):
                    yield pd.DataFrame([(file_id, name, at + i, cells, "imported", None) for i, cells in enumerate(rows[at:at + ROWS_AT_ONCE])], columns=columns)

    columns = [field.split()[0] for field in ROWS.split(", ")]
    content = F.try_to_binary("content", F.lit("base64")).alias("content")
    # dealt evenly, since one task would otherwise decode all files of a Parquet row group
    return files.select("file_id", "file_name", content).repartition("file_id").mapInPandas(read, ROWS)


def column_report(rows: DataFrame) -> DataFrame:
    """What became of each file: a row for every column of an imported one, else one with nulls after the status.

    Columns go up to the last with a name or value; only empty text is no value.
    ``row_count`` counts rows below the header with a value, ``filled`` those with one in
    this column.
    """
    rows = rows.select("file_id", "status", F.col("row") > 0, F.regexp_replace("file_name", r"\.[^.]*$", "").alias("table_name"),
                       F.transform("cells", lambda c: F.nullif(c, F.lit(""))).alias("cells")).toDF("file_id", "status", "below", "table_name", "cells")
    has_value = F.exists("cells", lambda c: c.isNotNull())
    files = rows.groupBy("file_id", "status", "table_name").agg(F.count(F.when(F.col("below") & has_value, 1)).alias("row_count"))
    cells = rows.select("file_id", "below", F.posexplode("cells").alias("position", "value"))
    columns = cells.groupBy("file_id", "position").agg(F.max(F.when(~F.col("below"), F.col("value"))).alias("column_name"),
                                                       F.count(F.when(F.col("below"), F.col("value"))).alias("filled"))
    used = F.when(F.col("column_name").isNotNull() | (F.col("filled") > 0), F.col("position"))
    columns = columns.withColumn("last", F.max(used).over(Window.partitionBy("file_id"))).where("position <= last")
    imported = F.col("status") == "imported"
    return files.join(columns, "file_id", "left").select(
        "file_id", "status", F.when(imported, F.col("table_name")).alias("table_name"), "position", "column_name",
        F.when(imported, F.col("row_count")).alias("row_count"), "filled")


def imported_table(rows: DataFrame, file_id: int) -> DataFrame:
    """One imported file as a table of text columns, named by its header (``column_names``)."""
    rows = rows.where((F.col("file_id") == file_id) & F.col("cells").isNotNull())
    header = rows.where("row = 0").first()
    width = rows.agg(F.max(F.size("cells"))).first()[0] or 0
    names = column_names(header["cells"] if header else [], width)
    return rows.where("row > 0").select(*(F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(names)))


def import_uploads(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Import all uploaded files and report their columns and failures.

    Rows are published as ``uploads``, a folder for each file, with a row that gives the
    reason for every file that isn't imported.
    """
    rows = publish(decode(read_table(spark, root, "import_files")), "uploads", out_root, partition_by=["file_id"])
    return column_report(rows)
