"""Config files: JSON arrays of records, one file per (table, batch).

Each committed file is a row ``(path, body, committed_at)`` whose ``body`` is a
JSON array of objects, under ``.../input/<table_name>/<file>.json``. One strict
parser serves every job. It rejects text after the array and gives each record a
canonical text: keys sorted at every depth, no white space, numbers by their exact
decimal value (``1e2`` is ``100``, ``1.50`` is ``1.5``). So records can be compared
as text.

Invalid files yield no records; :func:`invalid_files` lists them with a reason
so they can be quarantined rather than silently skipped.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHEET_TABLE = "sheet_sources"
DEEPEST = 500  # levels of nesting; Spark's own JSON functions stop at 1,000
RENAMES_AT_ONCE = 32


def _number(value: Decimal) -> str:
    """A decimal as JSON text, without an exponent unless that would take hundreds of digits."""
    sign, digits, exponent = value.as_tuple()
    text = "".join(map(str, digits)).lstrip("0")
    exponent += len(text) - len(text.rstrip("0"))
    text = text.rstrip("0")
    if not text:
        return "0"
    if 0 <= exponent <= 400:
        text += "0" * exponent
    elif -400 <= exponent < 0:
        text = text.rjust(1 - exponent, "0")
        text = f"{text[:exponent]}.{text[exponent:]}"
    else:
        text += f"e{exponent}"
    return "-" * sign + text


class Number(str):
    """A number as a file spells it."""


def _text(value, exact: bool, depth: int = 0) -> str:
    """A parsed value as JSON text: canonical if ``exact``, else in its own key order, in ASCII, fractions as doubles."""
    if depth > DEEPEST:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        keys = sorted(value) if exact else value
        return "{" + ",".join([f"{_text(k, exact)}:{_text(value[k], exact, depth + 1)}" for k in keys]) + "}"
    if isinstance(value, list):
        return "[" + ",".join([_text(x, exact, depth + 1) for x in value]) + "]"
    if isinstance(value, Number):
        return _number(Decimal(value)) if exact else _shortest(value)
    text = json.dumps(value, ensure_ascii=not exact)
    # half of a surrogate pair has no UTF-8 form and stays escaped
    return text if text.isascii() or not any("\ud800" <= c <= "\udfff" for c in text) else json.dumps(value)


def _shortest(number: Number) -> str:
    """Integers digit by digit, other numbers as their nearest double; one that no double can hold stays as written."""
    if number.lstrip("-").isdigit():
        return "0" if number == "-0" else str(number)
    value = float(number)
    return repr(value) if math.isfinite(value) else str(number)


def _load(text: str):
    def reject(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(text, parse_float=Number, parse_int=Number, parse_constant=reject)
    except RecursionError as e:
        raise ValueError("nested too deeply") from e
    except (TypeError, ValueError) as e:
        raise ValueError("not valid JSON") from e


def _key(value) -> str | None:
    return value if value is None or type(value) is str else _text(value, True)


def _reader(exact: bool):
    def read(body: str | None) -> tuple[str | None, list[tuple] | None]:
        try:
            records = _load(body)
            if not isinstance(records, list):
                return "not a JSON array", None
            if not all(isinstance(x, dict) for x in records):
                return "an element is not a JSON object", None
            return None, [(_text(x, exact), _key(x.get("id")), _key(x.get("sheet_link"))) for x in records]
        except ArithmeticError:
            return "a number is out of range", None
        except ValueError as e:
            return str(e), None

    def read_bodies(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read(b) for b in bodies], columns=["reason", "records"])

    return F.pandas_udf(read_bodies, "reason string, records array<struct<text:string,id:string,sheet_link:string>>")


def _parsed(files: DataFrame, exact: bool = True) -> DataFrame:
    """Add the reason why a file is invalid, or the text and the possible keys of each of its records."""
    return files.withColumn("_read", _reader(exact)("body")).select(
        *files.columns, F.col("_read.records").alias("_records"), F.col("_read.reason").alias("reason"))


def invalid_files(files: DataFrame) -> DataFrame:
    """``(path, committed_at, reason)`` of every file that is not a JSON array of objects."""
    return _parsed(files).where(F.col("reason").isNotNull()).select("path", "committed_at", "reason")


def table_of(path: Column) -> Column:
    """The path segment right after ``input``: the config table a file belongs to."""
    return F.nullif(F.regexp_extract(path, r"(?:^|/)input/([^/]+)", 1), F.lit(""))


def read_records(files: DataFrame, keep: tuple[str, ...] = ("path", "committed_at")) -> DataFrame:
    """One row per element of each valid file.

    Columns: those of ``files`` to ``keep``, ``table_name``, ``position`` (0-based),
    ``item_key`` (the ``sheet_link`` of spreadsheet sources, else the ``id``) and
    ``record`` (canonical JSON text).
    """
    ok = _parsed(files).where(F.col("reason").isNull())
    exploded = ok.select(*keep, table_of(F.col("path")).alias("table_name"), F.posexplode("_records").alias("position", "found"))
    return exploded.select(
        *keep, "table_name", F.col("position").cast("int").alias("position"),
        F.when(F.col("table_name") == SHEET_TABLE, F.col("found.sheet_link")).otherwise(F.col("found.id")).alias("item_key"), F.col("found.text").alias("record"))


def _canonical_docs(docs: pd.Series) -> pd.Series:
    def text(doc: str | None) -> str | None:
        try:
            return _text(_load(doc), True)
        except (ValueError, ArithmeticError):
            return None

    return docs.map(text)


def canonical_json(doc: Column) -> Column:
    """Canonical text of a JSON document, NULL if it isn't valid."""
    return F.pandas_udf(_canonical_docs, "string")(doc)


def ndjson_rows(files: DataFrame, key: Column) -> DataFrame:
    """``(key, line_number, line)`` for every element of every valid file.

    A line is compact JSON: keys in their original order, non-ASCII characters
    escaped, integers exact and fractional numbers as the shortest text of their
    nearest double (``1.50`` becomes ``1.5``).
    """
    lines = _parsed(files, exact=False).where("reason IS NULL").select(key.alias("key"), F.posexplode("_records").alias("pos", "found"))
    return lines.select("key", (F.col("pos") + 1).cast("int").alias("line_number"), F.col("found.text").alias("line"))


def write_ndjson_files(rows: DataFrame, key_col: str, empty: DataFrame, out_dir: str) -> None:
    """Write one newline-delimited text file ``<out_dir>/<key>`` per ``key_col`` value.

    ``empty`` has the keys of files without lines. Each key's lines are written by
    one task, in order, to a folder of this run. Then the files get their own names,
    many at a time, since some stores copy a file to rename it.
    """
    spark, staged = rows.sparkSession, f"{out_dir}/_staged"
    (rows.repartition(key_col).sortWithinPartitions(key_col, "line_number")
     .select(F.hex(key_col).alias("key"), "line").write.mode("errorifexists").partitionBy("key").text(staged))
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def name(folder) -> None:
        target = new(out_dir, bytes.fromhex(folder.getName().removeprefix("key=")).decode())
        part = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
        fs.mkdirs(target.getParent())
        if not fs.rename(part, target):
            raise OSError(f"could not write {target}")

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        for _ in pool.map(name, [f.getPath() for f in fs.listStatus(new(staged)) if f.isDirectory()]):
            pass
    for row in empty.toLocalIterator():
        fs.create(new(out_dir, row[0])).close()
    fs.delete(new(staged), True)
