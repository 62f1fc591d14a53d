"""Uploaded files against reading each one by itself. File contents in small cases are made up, damaged ones on purpose."""

import base64
import csv
import io

import pytest

from adfold.sources import uploads
from adfold.sources.files import first_sheet_rows
from tests.workbooks import workbook_bytes

FILES = [
    (1, "a.csv", b'id,,id, \r\n1,,"two\nlines, ""quoted""",x\n,,,\n\n ,,\n', None),
    (2, "a.csv", b"id\n1\n2\n", None),
    (3, "b.v2.XLSX", workbook_bytes([["k", None, "n"], ["x", None, None, "extra"], [None, None, ""]]), None),
    (4, "header only.csv", "größe,b,,\n".encode(), None),
    (5, "notes.txt", b"a,b\n1,2\n", "skipped"),
    (6, "csv", b"a,b\n", "skipped"),
    (7, "empty.csv", b"", "failed"),
    (8, "no values.csv", b",,\n,,\n", "failed"),
    (9, "latin.csv", b"caf\xe9\n1\n", "failed"),
    (10, "broken.xlsx", b"PK\x03\x04 cut off", "failed"),
    (11, "open quote.csv", b'a,b\n1,"2\n', "failed"),
]


def frame(spark, files):
    rows = [(i, name, base64.b64encode(content).decode()) for i, name, content, _ in files]
    return spark.createDataFrame(rows, "file_id long, file_name string, content string")


def test_hand_worked_columns(spark):
    got = sorted(map(tuple, uploads.column_report(uploads.decode(frame(spark, FILES))).collect()), key=lambda r: (r[0], r[3] or 0))
    nothing = (None,) * 5
    assert got == [
        (1, "imported", "a", 0, "id", 2, 2), (1, "imported", "a", 1, None, 2, 0), (1, "imported", "a", 2, "id", 2, 1), (1, "imported", "a", 3, " ", 2, 1),
        (2, "imported", "a", 0, "id", 2, 2),
        (3, "imported", "b.v2", 0, "k", 1, 1), (3, "imported", "b.v2", 1, None, 1, 0), (3, "imported", "b.v2", 2, "n", 1, 0),
        (3, "imported", "b.v2", 3, None, 1, 1),
        (4, "imported", "header only", 0, "größe", 0, 0), (4, "imported", "header only", 1, "b", 0, 0),
        *((i, status, *nothing) for i, _, _, status in FILES[4:])]


def test_a_damaged_file_changes_no_other(spark):
    good = [f for f in FILES if f[3] is None]
    rows = sorted(map(str, uploads.decode(frame(spark, good)).collect()))
    assert rows == sorted(str(r) for r in uploads.decode(frame(spark, FILES)).collect() if r.status == "imported")


def test_reasons_and_tables(spark):
    rows = uploads.decode(frame(spark, FILES).union(spark.createDataFrame([(12, "x.csv", "no base64!")])))
    reasons = {r.file_id: r.reason for r in rows.where("reason IS NOT NULL").collect()}
    assert sorted(reasons) == [5, 6, 7, 8, 9, 10, 11, 12] and reasons[12] == "not valid base64" and "BadZipFile" in reasons[10]
    table = uploads.imported_table(rows, 1)
    assert table.columns == ["id", "_c1", "id_2", "_c3"] and table.first()["id_2"] == 'two\nlines, "quoted"'
    assert uploads.imported_table(rows, 2).count() == 2


def test_every_given_file(spark, table_set):
    files = spark.read.parquet(f"{table_set}/import_files.parquet").collect()
    want = {}
    for f in files:
        content = base64.b64decode(f.content)
        try:
            rows = first_sheet_rows(content) if f.file_name.endswith(".xlsx") else [*csv.reader(io.StringIO(content.decode(), newline=""))]
        except Exception:
            rows = []
        if f.file_name.endswith((".csv", ".xlsx")) and any(map(any, rows)):
            want[f.file_id] = sum(bool(cell) for row in rows[1:] for cell in row), sum(map(any, rows[1:]))
    got = {}
    for r in uploads.import_uploads(spark, table_set).collect():
        if r.status == "imported":
            got[r.file_id] = got.get(r.file_id, (0,))[0] + r.filled, r.row_count
    assert got == want and want


def test_empty_table(spark):
    assert uploads.column_report(uploads.decode(frame(spark, FILES).limit(0))).count() == 0


@pytest.mark.parametrize("rows", [25_000])
def test_large_file(spark, rows):
    content = ("a,b\n" + "".join(f"{i},\n" for i in range(rows))).encode()
    (a, b) = uploads.column_report(uploads.decode(frame(spark, [(1, "l.csv", content, None)]))).sort("position").collect()
    assert (a.row_count, a.filled, b.filled) == (rows, rows, 0)
