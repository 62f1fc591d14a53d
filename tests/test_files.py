import csv

import pytest

from adfold.sources import files
from tests.workbooks import workbook_bytes

# made-up spreadsheet and CSV content for the tests
ROWS = [["id", "name", "amount"], [1, "a, with comma", 1.5], [2, 'quote "x"\nnext line', None], [3, "é", 7]]


def _write_csv(path, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows(rows)


def test_read_csv_round_trip(spark, tmp_path):
    _write_csv(tmp_path / "t.csv", ROWS)
    df = files.read_csv(spark, str(tmp_path / "t.csv"), multi_line=True)
    got = sorted((r.id, r.name, r.amount) for r in df.collect())
    assert got == [(1, "a, with comma", 1.5), (2, 'quote "x"\nnext line', None), (3, "é", 7.0)]
    assert dict(df.dtypes)["id"] == "int"


def test_read_csv_declared_schema(spark, tmp_path):
    _write_csv(tmp_path / "t.csv", ROWS)
    df = files.read_csv(spark, str(tmp_path / "t.csv"), "id long, name string, amount double", multi_line=True)
    assert dict(df.dtypes)["id"] == "bigint" and df.count() == 3


def test_first_sheet_rows_round_trip():
    assert files.first_sheet_rows(workbook_bytes([["a", "b"], [1, None, "z"]])) == [["a", "b"], ["1", None, "z"]]


def test_read_workbooks_union_of_headers(spark, tmp_path):
    (tmp_path / "one.xlsx").write_bytes(workbook_bytes([["id", "name"], [1, "x"], [2, "y"]]))
    (tmp_path / "two.xlsx").write_bytes(workbook_bytes([["name", "extra"], ["z", "e"]]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    (tmp_path / "broken.xlsx").write_bytes(b"not a zip")
    df, unreadable = files.read_workbooks(spark, str(tmp_path))
    assert df.columns == ["id", "name", "extra", "_source_file"]
    assert [(r.path.rsplit("/", 1)[-1], r.reason) for r in unreadable.collect()] == [
        ("broken.xlsx", "not a readable workbook: BadZipFile")]
    got = sorted(((r.id, r.name, r.extra) for r in df.collect()), key=repr)
    assert got == sorted([(None, "z", "e"), ("1", "x", None), ("2", "y", None)], key=repr)


def test_large_csv_files_are_split(spark, tmp_path):
    _write_csv(tmp_path / "t.csv", [["id", "name"], *([i, "x" * 50] for i in range(2000))])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = files.read_csv(spark, str(tmp_path / "t.csv"), "id long, name string")
        assert df.rdd.getNumPartitions() > 4 and df.agg({"id": "sum"}).first()[0] == 1999 * 1000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_blank_and_repeated_headers_keep_their_columns(spark, tmp_path):
    (tmp_path / "one.xlsx").write_bytes(workbook_bytes([["a", None, "A", "a"], ["1", "2", "3", "4", "5"], [None, None, "6"]]))
    df, unreadable = files.read_workbooks(spark, str(tmp_path))
    assert df.columns == ["a", "_c1", "A_2", "a_3", "_c4", "_source_file"] and unreadable.count() == 0
    assert sorted((tuple(r)[:5] for r in df.collect()), key=repr) == [
        ("1", "2", "3", "4", "5"), (None, None, "6", None, None)]


def test_sheet_exports_and_folder(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "exports").mkdir(parents=True)
    _write_csv(folder / "orders.csv", ROWS)
    (folder / "book.xlsx").write_bytes(workbook_bytes([["k"], ["v"]]))
    (folder / "broken.xlsx").write_bytes(b"not a zip")
    (folder / "old.xls").write_bytes(b"\x00")
    (folder / "readme.md").write_text("x")
    _write_csv(folder / "exports" / "abc123.csv", [["x"], [1], [2]])
    # made-up sheet links for the test
    (folder / files.MANIFEST_NAME).write_text(
        "https://sheets.example.invalid/spreadsheets/d/abc123/edit,budget\n"
        "https://sheets.example.invalid/spreadsheets/d/missing/edit,gone\n"
        "not a manifest line\n")
    result = files.ingest_folder(spark, str(folder))
    assert set(result.tables) == {"orders", "book", "budget"}
    assert spark.table("budget").count() == 2
    rep = {(r.path.rsplit("/", 1)[-1], r.status) for r in result.report.collect()}
    assert ("broken.xlsx", "failed") in rep and ("old.xls", "failed") in rep
    assert ("readme.md", "skipped") in rep and ("missing.csv", "failed") in rep
    assert (files.MANIFEST_NAME, "failed") in rep


# made-up columns, one for each type and for mixtures of them
TYPED = {
    "int": ["1", "-2"], "long": ["1", "3000000000"], "decimal": ["1", "12345678901234567890123"], "double": ["1", "2.5"],
    "spaces": [" 1", "2"], "commas": ["1,234", "5"], "date": ["2024-01-02", ""], "moment": ["2024-01-02 10:00:00", "2024-01-02"],
    "year": ["2024", "2024-01-02"], "flag": ["TRUE", "false"], "yes": ["yes", "no"], "nan": ["nan", "1"], "empty": ["", ""], "day": ["x", "y"],
    "Day": ["1", "2"], "": ["a\nb", 'q"x"']}


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_schemas_equal_those_of_single_files(spark, tmp_path, multi_line):
    columns = {k: v for k, v in TYPED.items() if k or multi_line}
    with open(tmp_path / "typed.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([list(columns), *zip(*columns.values())])
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "parts.csv").mkdir()
    _write_csv(tmp_path / "parts.csv" / "a.csv", [["a", "b"], [1, 2]])
    _write_csv(tmp_path / "parts.csv" / "b.csv", [["a", "b"], [1.5, None]])
    names = ["typed.csv", "none.csv", "parts.csv"]
    schemas = files.csv_schemas(spark, str(tmp_path), names, multi_line)
    for name in names:
        alone = files.read_csv(spark, str(tmp_path / name), multi_line=multi_line).drop("_source_file")
        assert [(f.name, f.dataType) for f in schemas[name]] == [(f.name, f.dataType) for f in alone.schema]


def test_jobs_of_a_folder_do_not_grow_with_its_files(spark, tmp_path):
    def jobs(n):
        folder = tmp_path / str(n)
        folder.mkdir()
        for i in range(n):
            _write_csv(folder / f"t{i}.csv", [["id", "name"], [i, "x"]])
        spark.sparkContext.setJobGroup(f"import {n}", "")
        try:
            assert len(files.ingest_folder(spark, str(folder)).tables) == n
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"import {n}"))

    assert jobs(12) == jobs(2)


def test_odd_names_do_not_stop_a_folder(spark, tmp_path):
    _write_csv(tmp_path / "sales [draft] +%20é.csv", [["a"], [1]])
    _write_csv(tmp_path / "clash.csv", [["a", "a", "a0"], [1, 2, 3]])
    # a damaged file whose header has a quote that is never closed
    (tmp_path / "open.csv").write_text('"a,b\n' + "1,2\n" * 50_000)
    tables = files.ingest_folder(spark, str(tmp_path)).tables
    assert tables["open"].count() == 0
    assert [r.a for r in tables["sales [draft] +%20é"].collect()] == [1]
    assert [tuple(r)[:3] for r in tables["clash"].collect()] == [(1, 2, 3)]


def test_sheet_id(spark):
    df = spark.createDataFrame([("https://x.invalid/spreadsheets/d/ID_1/edit",), ("no id",)], "u string")
    assert [r[0] for r in df.select(files.sheet_id(df.u)).collect()] == ["ID_1", None]
