"""Importing a folder of CSV files, spreadsheet workbooks and sheet exports.

* **CSV** (`read_csv`): headered files, types inferred or declared; a set of
  files with the same header is one table, each row tagged with its file.
* **Workbooks** (`read_workbooks`): the first sheet of each ``.xlsx`` file, first
  row as header. Files are read as binary rows and decoded on the executors
  (``mapInPandas`` with ``zipfile`` and ``xml``), so many workbooks decode in
  parallel and none passes through the driver.
* **Sheet exports** (`read_sheet_exports`): a headerless ``url,name`` manifest
  names spreadsheets; each one's export (CSV, stored under its sheet id) becomes
  the table ``name``.
* **Folders** (`ingest_folder`): dispatch on the file extension, name tables by
  file stem, register them as temporary views, and return every failure (bad
  file, unsupported type, name collision, missing export) as a row instead of
  printing it and moving on.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfold.sources.snapshots import materialize

MANIFEST_NAME = "gsheet_config.txt"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_ROWS_AT_ONCE = 10_000  # decoded rows handed to Spark at a time
_TABLES_AT_ONCE = 8  # tables of a folder that are set up side by side
_LONGEST_FIELD = 2**31 - 1
# what decoding a damaged workbook can raise
UNREADABLE = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, StopIteration, AttributeError, RuntimeError)
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


# ------------------------------------------------------------------- CSV
def _csv_reader(spark: SparkSession, header: bool, multi_line: bool) -> DataFrameReader:
    return spark.read.option("header", header).option("escape", '"').option("multiLine", multi_line)


def read_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Headered CSV files as one table, with ``_source_file`` naming each row's file.

    Types are inferred when no schema is given (an extra pass over the data;
    declare the schema for large inputs). Quoted fields may contain the
    delimiter and quotes (doubled), and line breaks if ``multi_line`` is set. A
    large file is then read by one task instead of many.
    """
    reader = _csv_reader(spark, True, multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(paths)
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


def csv_column_names(header: list[str]) -> list[str]:
    """Names as Spark gives them to CSV columns: ``_c<position>`` if blank, and the position added to repeated ones."""
    lower = [name.lower() for name in header]
    names = [f"_c{i}" if not name else f"{name}{i}" if lower.count(name.lower()) > 1 else name for i, name in enumerate(header)]
    return names if len({name.lower() for name in names}) == len(names) else column_names(names, len(names))


# the type of one value, as Spark infers it; the cheap patterns keep most values from casts that fail
_VALUE_TYPE = """case
    when value rlike '^[+-]?[0-9]+$' then case
        when try_cast(value as int) is not null then 'int' when try_cast(value as bigint) is not null then 'bigint'
        when length(value) <= 38 then 'decimal' else 'double' end
    when value rlike '[0-9][-:][0-9]' then case
        when value rlike '^-?[0-9]{4}-[0-9]{2}-[0-9]{2}$' and try_cast(value as date) is not null then 'date'
        when try_cast(value as timestamp) is not null then 'timestamp' else 'string' end
    when value rlike '^ *[+-]?[.]?[0-9]' or value in ('NaN', 'Inf', '-Inf', 'Infinity', '-Infinity')
        then if(try_cast(value as double) is not null, 'double', 'string')
    when lower(value) in ('true', 'false') then 'boolean'
    else 'string' end"""
_WIDENING = (("int", "bigint", "decimal", "double"), ("date", "timestamp"), ("boolean",))


def _column_type(found: dict[str, int]) -> str:
    """The narrowest type for all values of a column, given the types of its values and the most characters of each type."""
    for order in _WIDENING:
        if found and found.keys() <= set(order):
            widest = max(found, key=order.index)
            return f"decimal({max(found.values())},0)" if widest == "decimal" else widest
    return "string"


def csv_schemas(spark: SparkSession, folder: str, entries: list[str], multi_line: bool = False) -> dict[str, T.StructType]:
    """Column names and types of many headered CSV files (or folders of them) directly inside ``folder``.

    All files are read together for their headers, and those with equally many columns
    together for their types, so the number of jobs doesn't grow with the number of
    files. Files without a record have no columns.
    """
    depth = _qualified(spark, folder).toUri().getPath().rstrip("/").count("/") + 1
    entry = F.split(F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", ""), "/")[depth].alias("entry")
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")

    def paths(names):
        return [literal_path(f"{folder}/{name}") for name in names]

    def first(rows, record):  # one row a file, like the folder's listing
        found = rows.select(entry, record.alias("record"), place).groupBy("entry").agg(F.min_by("record", "place").alias("record"))
        return {unquote(r.entry): r.record for r in found.collect()}

    line = F.col("value") if multi_line else F.trim("value")
    heads = first(spark.read.text(paths(entries)).where(line != ""), F.col("value"))
    unclosed = [name for name, head in heads.items() if multi_line and head.count('"') % 2]
    if unclosed:  # headers with line breaks: a record of several fields doesn't fit one column, so Spark hands it over whole
        records = _csv_reader(spark, False, multi_line).schema("field string, record string").option("columnNameOfCorruptRecord", "record")
        quoted = F.concat(F.lit('"'), F.replace("field", F.lit('"'), F.lit('""')), F.lit('"'))
        heads |= first(records.csv(paths(unclosed)), F.coalesce("record", quoted, F.lit('""')))
    csv.field_size_limit(_LONGEST_FIELD)  # after a quote that is never closed, a header is as long as its file
    headers = {name: next(csv.reader(io.StringIO(head, newline=""))) for name, head in heads.items()}

    alike = defaultdict(list)
    for name, header in headers.items():
        alike[len(header)].append(name)
    types: dict[tuple[str, int], dict[str, int]] = defaultdict(dict)
    for width, names in alike.items():
        columns = [f"_c{i}" for i in range(width)]
        cells = _csv_reader(spark, True, multi_line).schema(", ".join(f"{c} string" for c in columns)).csv(paths(names))
        values = cells.select(entry, F.posexplode(F.array(*columns)).alias("position", "value")).where("value <> ''")
        found = values.select("entry", "position", F.expr(_VALUE_TYPE).alias("type"), F.length("value").alias("length"))
        for r in found.groupBy("entry", "position", "type").agg(F.max("length").alias("longest")).collect():
            types[unquote(r.entry), r.position][r.type] = r.longest
    return {name: T.StructType([T.StructField(column, T.DataType.fromDDL(_column_type(types[name, i])))
                                for i, column in enumerate(csv_column_names(headers.get(name, [])))]) for name in entries}


# -------------------------------------------------------------- workbooks
def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell text of the first worksheet of an ``.xlsx`` workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == first.get(_REL))
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        sheet = ET.fromstring(z.read(sheet_path))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            idx = _col_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            if kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                val = None if v is None else v.text
                if val is not None and kind == "s":
                    val = shared[int(val)]
                elif val is not None and kind == "b":
                    val = "TRUE" if val == "1" else "FALSE"
            cells[idx] = val
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def column_names(header: list[str | None], width: int) -> list[str]:
    """A name for each of ``width`` columns: ``_c<position>`` for a blank header, a number added to a repeated one."""
    names: list[str] = []
    taken: set[str] = set()
    for i in range(width):
        first = (header[i] if i < len(header) else None) or ""
        name = first = first if first.strip() else f"_c{i}"
        n = 1
        while name.lower() in taken:
            n += 1
            name = f"{first}_{n}"
        taken.add(name.lower())
        names.append(name)
    return names


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "names", "cells", "error"]
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                rows = first_sheet_rows(bytes(content))
            except UNREADABLE as e:
                yield pd.DataFrame([(path, None, None, f"not a readable workbook: {type(e).__name__}")], columns=columns)
                continue
            names = column_names(rows[0] if rows else [], max(map(len, rows), default=0))
            yield pd.DataFrame([(path, names, None, None)], columns=columns)
            for at in range(1, len(rows), _ROWS_AT_ONCE):
                cells = [(path, None, dict(zip(names, row)), None) for row in rows[at:at + _ROWS_AT_ONCE]]
                yield pd.DataFrame(cells, columns=columns)


def _decoded(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """All matching workbooks, decoded in one job: a row with the column names or the error of each, and one for each sheet row."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return materialize(files.mapInPandas(
        _decode, "path string, names array<string>, cells map<string,string>, error string"), "workbook_cells")


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx",
                   schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """First sheet of every matching workbook as one table (first row as header), and the workbooks that can't be read.

    Workbooks are decoded once into a materialised table. Columns are the union
    of the workbooks' headers in order of first appearance, workbooks by path; a
    column a workbook lacks is NULL. Columns with a blank or repeated header are
    kept under a name of their own (``column_names``). Values are text unless
    ``schema`` declares types. ``_source_file`` names each row's file. The second
    table, ``(path, reason)``, has a row for each unreadable workbook.
    """
    decoded = _decoded(spark, path, glob)
    found = decoded.select("path", F.posexplode("names").alias("position", "name")).groupBy("name").agg(
        F.min(F.struct("path", "position")).alias("first")).sort("first").collect()
    columns = [F.element_at("cells", F.lit(r["name"])).alias(r["name"]) for r in found]
    out = decoded.where(F.col("cells").isNotNull()).select(*columns, F.col("path").alias("_source_file"))
    if schema is not None:
        out = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "_source_file")
    return out, decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


# ----------------------------------------------------------- sheet exports
def sheet_id(url: Column) -> Column:
    """The spreadsheet id in a sheet URL (the path segment after ``/d/``)."""
    return F.nullif(F.regexp_extract(url, r"/d/([^/]+)", 1), F.lit(""))


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """``(line_number, url, name, sheet_id, error)`` for each non-blank manifest line."""
    lines = spark.read.text(manifest_path).select(F.trim("value").alias("line"))
    lines = lines.where(F.col("line") != "").withColumn("line_number", F.monotonically_increasing_id())
    parts = F.split("line", ",")
    ok = F.size(parts) == 2
    return lines.select(
        "line_number", F.when(ok, F.trim(parts[0])).alias("url"), F.when(ok, F.trim(parts[1])).alias("name"),
        F.when(ok, sheet_id(F.trim(parts[0]))).alias("sheet_id"),
        F.when(~ok, F.concat(F.lit("expected url,name: "), F.col("line"))).alias("error"))


def read_sheet_exports(spark: SparkSession, manifest_path: str, exports_dir: str
                       ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Tables named by the manifest, read from ``<exports_dir>/<sheet id>.csv``.

    Returns the tables and a failure table ``(path, reason)`` covering bad
    manifest lines and listed sheets without an export. The manifest is
    configuration (one line per sheet), so its rows are brought to the driver to
    name the tables.
    """
    manifest = read_manifest(spark, manifest_path).collect()
    tables: dict[str, DataFrame] = {}
    failures = []
    for m in manifest:
        if m.error or not m.sheet_id:
            failures.append((manifest_path, m.error or f"no sheet id in {m.url}"))
            continue
        path = f"{exports_dir.rstrip('/')}/{m.sheet_id}.csv"
        if not path_exists(spark, path):
            failures.append((path, f"no export for sheet {m.name}"))
            continue
        if m.name in tables:
            failures.append((path, f"table name {m.name} listed twice"))
            continue
        tables[m.name] = read_csv(spark, path, multi_line=True)
    return tables, spark.createDataFrame(failures, "path string, reason string")


# ----------------------------------------------------------------- folders
def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _qualified(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p)


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that would make it a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (not recursive)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


@dataclass
class Ingested:
    """Result of :func:`ingest_folder`: tables by name, and one row per entry."""

    tables: dict[str, DataFrame]
    report: DataFrame


def ingest_folder(spark: SparkSession, folder: str, exports_dir: str | None = None,
                  register_views: bool = True, multi_line: bool = True) -> Ingested:
    """Import every CSV file, workbook and manifest-listed sheet export in ``folder``.

    Tables are named by file stem (by manifest name for sheet exports) and
    registered as temporary views. The report has one row per folder entry and
    export: ``(name, path, kind, status, reason)``; nothing fails silently.
    A file that can't be set up as a table is reported and leaves the others alone.
    CSV fields may contain line breaks; without ``multi_line`` they may not, and
    large files are read by many tasks.
    Legacy ``.xls`` files are reported as unsupported (there is no decoder).
    """
    folder = folder.rstrip("/")
    found: dict[str, tuple] = {}
    report: list[tuple] = []

    def add(name, path, kind, table):
        if name in found:
            report.append((name, path, kind, "failed", f"table name {name} already imported"))
        else:
            found[name] = (path, kind, table)

    def csv_table(path, schema):
        return lambda: read_csv(spark, literal_path(path), schema, multi_line)

    def workbook_table(book):
        return lambda: decoded.where((F.col("path") == book.path) & F.col("cells").isNotNull()).select(
            *(F.element_at("cells", F.lit(n)).alias(n) for n in book.names), F.col("path").alias("_source_file"))

    entries = list_folder(spark, folder)
    csvs = [e for e in entries if posixpath.splitext(e)[1].lower() == ".csv"]
    schemas = csv_schemas(spark, folder, csvs, multi_line) if csvs else {}
    workbooks = {}
    if any(posixpath.splitext(e)[1].lower() == ".xlsx" for e in entries):
        decoded = _decoded(spark, folder, "*.[xX][lL][sS][xX]")
        heads = decoded.where(F.col("cells").isNull()).select("path", F.substring_index("path", "/", -1).alias("entry"), "names", "error")
        workbooks = {r.entry: r for r in heads.collect()}  # one row a file, like the folder's listing
    for entry in entries:
        path = f"{folder}/{entry}"
        stem, ext = posixpath.splitext(entry)
        ext = ext.lower()
        if ext == ".csv":
            add(stem, path, "csv", csv_table(path, schemas[entry]))
        elif ext == ".xlsx":
            book = workbooks[entry]
            if book.error:
                report.append((stem, path, "workbook", "failed", book.error))
            else:
                add(stem, path, "workbook", workbook_table(book))
        elif ext == ".xls":
            report.append((stem, path, "workbook", "failed", "legacy .xls workbooks are not supported"))
        elif entry == MANIFEST_NAME:
            exports, failed = read_sheet_exports(spark, path, exports_dir or f"{folder}/exports")
            for name, df in exports.items():
                add(name, path, "sheet_export", lambda df=df: df)
            for r in failed.collect():
                report.append((None, r.path, "sheet_export", "failed", r.reason))
        elif entry != posixpath.basename(exports_dir or f"{folder}/exports"):
            report.append((stem, path, None, "skipped", "unsupported file type"))

    def set_up(name):
        path, kind, table = found[name]
        try:
            df = table()
            if register_views:
                df.createOrReplaceTempView(f"`{name.replace('`', '``')}`")
        except PySparkException as e:
            return name, None, (name, path, kind, "failed", f"not a readable table: {e.getCondition() or type(e).__name__}")
        return name, df, (name, path, kind, "imported", None)

    with ThreadPoolExecutor(_TABLES_AT_ONCE) as pool:
        done = [*pool.map(set_up, found)]
    report += [row for _, _, row in done]
    schema = "name string, path string, kind string, status string, reason string"
    return Ingested({name: df for name, df, _ in done if df is not None}, spark.createDataFrame(report, schema))
