import datetime as dt
import json
from decimal import Decimal

import pytest

from adfold.plans import config_sync as cs
from adfold.sources import config_files as cf
from tests import config_bruteforce as ref


def _canon_text(s):
    return ref.canon(json.loads(s, parse_float=Decimal))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_read_json_records_matches_python(spark, root):
    got = {(r.path, r.position): (r.table_name, r.item_key, _canon_text(r.record))
           for r in cs.read_json_records(spark, root).collect()}
    exp = {(r["path"], r["position"]): (r["table_name"], r["item_key"], r["canon"]) for r in ref.records(root)}
    assert got == exp


def test_invalid_files_are_reported(spark, root):
    files = spark.read.parquet(f"{root}/config_files.parquet")
    bad = {r.path for r in cf.invalid_files(files).collect()}
    exp = {f["path"] for f in ref.load(root, "config_files") if ref.parse(f["body"]) is None}
    assert bad == exp


def test_write_ndjson_matches_python(spark, root):
    got = {(r.path, r.line_number): r.line for r in cs.write_ndjson(spark, root).collect()}
    exp = {}
    for f in ref.load(root, "config_files"):
        if ref.parse(f["body"]) is None:
            continue
        for i, x in enumerate(json.loads(f["body"]), start=1):
            exp[(f["path"], i)] = json.dumps(x, separators=(",", ":"), ensure_ascii=True)
    assert got == exp


def test_publish_changed_keys(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = cs.publish_changed(spark, root).collect()
    keys = {r.object_key for r in rows}
    assert all(k.startswith("v_internal_") and k.count("/") == 1 for k in keys)
    import datetime as dt
    exp = {f"v_internal_{f['path'].split('/')[2]}/{f['path'].split('/')[-1]}"
           for f in ref.load(root, "config_files")
           if f["committed_at"] >= dt.datetime(2024, 10, 1) and "script/input" in f["path"]
           and ref.parse(f["body"]) is not None}
    assert keys == exp


def test_changed_records_matches_python(spark, root):
    got = {(r.table_name, _canon_text(r.record)): (r.item_key, r.is_new)
           for r in cs.changed_records(spark, root).collect()}
    assert got == ref.changed(root)


def test_sync_config_matches_python(spark, root):
    got = {(r.table_name, r.item_key): _canon_text(r.doc) for r in cs.sync_config(spark, root).collect()}
    assert got == ref.snapshot(root, only_changed=True)


def test_upsert_by_key_matches_python(spark, root):
    got = {(r.table_name, r.item_key): _canon_text(r.doc) for r in cs.upsert_by_key(spark, root).collect()}
    assert got == ref.snapshot(root, only_changed=False)


def test_sync_is_idempotent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    recs = cf.read_records(spark.read.parquet(f"{root}/config_files.parquet"))
    items = spark.read.parquet(f"{root}/config_items.parquet")
    once, _ = cs.sync(recs, items)
    twice, ch = cs.sync(recs, once)
    assert ch.count() == 0
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_same_document_reordered_is_no_change(spark):
    files = spark.createDataFrame(
        [("script/input/connectors/a.json", '[{"service": "s", "id": "c1", "n": 1.50}]', None)],
        "path string, body string, committed_at timestamp_ntz")
    items = spark.createDataFrame([("connectors", "c1", '{"id":"c1","n":1.5,"service":"s"}'),
                                   ("connectors", "c2", '{"id":"c2","service":"s"}')],
                                  "table_name string, item_key string, doc string")
    snap, ch = cs.sync(cf.read_records(files), items)
    assert ch.count() == 0
    assert {r.item_key for r in snap.collect()} == {"c1", "c2"}


def test_change_actions_rules(spark):
    # made-up config records for the test
    body = json.dumps([
        {"sheet_link": "L1", "is_active": "False"}, {"sheet_link": "L2", "is_active": 0},
        {"sheet_link": "L3", "is_active": []}, {"sheet_link": "L4", "is_active": {"a": 1}},
    ])
    files = spark.createDataFrame(
        [("script/input/sheet_sources/a.json", body, None),
         ("script/input/data_objects/b.json", '[{"id": "o1", "active": "True"}, {"id": "o2", "active": true}]', None),
         ("script/input/connectors/c.json", '[{"id": "c1", "service": "x"}, {"id": "c9", "service": "x"}]', None),
         ("script/input/connector_services/d.json", '[{"id": "s1", "v": 2}, {"id": "s9", "v": 1}]', None)],
        "path string, body string, committed_at timestamp_ntz")
    items = spark.createDataFrame(
        [("connectors", "c1", '{"id": "c1", "service": "s1"}'), ("connectors", "c2", '{"id": "c2", "service": "s1"}'),
         ("connectors", "c3", '{"id": "c3", "service": "s2"}'), ("connector_services", "s1", '{"id": "s1", "v": 1}')],
        "table_name string, item_key string, doc string")
    recs = cf.read_records(files)
    got = {tuple(r) for r in cs.actions(cs.changed(recs, items), items).collect()}
    assert got == {("sheet_sources", "L1", "ingest_sheet", "L1"), ("sheet_sources", "L4", "ingest_sheet", "L4"),
                   ("data_objects", "o1", "full_refresh", "o1"),
                   ("connectors", "c1", "update_connector", "c1"), ("connectors", "c9", "create_connector", "c9"),
                   ("connector_services", "s1", "update_connector", "c1"),
                   ("connector_services", "s1", "update_connector", "c2")}


def test_sync_run_summary_counts(spark, root):
    from adfold.sources.snapshots import read_published
    cs.sync_config(spark, root)
    got = {r.metric: r.value for r in read_published(spark, "config_sync_runs").collect()}
    ch = ref.changed(root)
    bad = sum(1 for f in ref.load(root, "config_files") if ref.parse(f["body"]) is None)
    assert got == {"changed_records": len(ch), "new_records": sum(1 for v in ch.values() if v[1]),
                   "invalid_files": bad}


def _files(spark, *bodies, table="connectors"):
    rows = [(f"script/input/{table}/{i}.json", b, dt.datetime(2024, 12, 1 + i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, body string, committed_at timestamp_ntz")


def test_one_strict_parser(spark):
    # corrupt files made up for the test
    files = _files(spark, '[{"id":"a"}] garbage', '[{"id":"a"}][{"id":"b"}]', '[{"id":"a","n":NaN}]', '{"id":"a"}', "[1]", None, "[]",
                   '[{"n":1e2,"id":"ä","m":{"z":-0.0,"y":[1.50,12345678901234567890123456789012345678901.10]}}]')
    reasons = {r.path[-6]: r.reason for r in cf.invalid_files(files).collect()}
    assert sorted(reasons) == list("012345")
    (record,) = cf.read_records(files).collect()
    assert record.record == '{"id":"ä","m":{"y":[1.5,12345678901234567890123456789012345678901.1],"z":0},"n":100}'
    assert record.item_key == "ä"


def test_only_the_newest_record_of_a_key_counts(spark):
    items = spark.createDataFrame([("connectors", "a", '{"id":"a","v":1}')], "table_name string, item_key string, doc string")
    records = cf.read_records(_files(spark, '[{"id":"a","v":2}]', '[{"id":"a","v":3}]', '[{"id":"b"}]'))
    once, changes = cs.sync(records, items)
    assert {(r.item_key, r.record, r.is_new) for r in changes.collect()} == {("a", '{"id":"a","v":3}', False), ("b", '{"id":"b"}', True)}
    twice, changes = cs.sync(records, once)
    assert changes.count() == 0 and sorted(twice.collect()) == sorted(once.collect())
    restated = cf.read_records(_files(spark, '[{"id":"a","v":2}]', '[{"v":1.0,"id":"a"}]'))
    assert cs.sync(restated, items)[1].count() == 0


def test_files_land_under_their_prefix(spark, tmp_path):
    files = _files(spark, '[{"id":"a","n":1.50},{"id":"é"}]', "[]", "[{]")
    files.write.parquet(f"{tmp_path}/in/config_files.parquet")
    cs.publish_changed(spark, f"{tmp_path}/in", out_root=f"{tmp_path}/out")
    (run,) = (tmp_path / "out/config_published").iterdir()
    found = {str(f.relative_to(run)): f.read_text() for f in run.rglob("*.json") if not f.name.startswith(".")}
    assert found == {"v_internal_connectors/0.json": '{"id":"a","n":1.5}\n{"id":"\\u00e9"}\n', "v_internal_connectors/1.json": ""}


def test_unusual_values_are_exact_or_quarantined(spark, tmp_path):
    # extreme documents made up for the test
    digits, deep = "9" * 5000, "[" * 3000 + "]" * 3000
    files = _files(spark, f'[{{"id":"a","n":{digits}}}]', '[{"id":"b","n":1e400,"m":-1E-5,"z":-0}]', f'[{{"id":"c","n":{deep}}}]',
                   '[{"id":"d","n":' + "[" * 200 + "]" * 200 + "}]", '[{"id":"e","n":1e99999999999999999999}]', "[" * 200_000)
    assert {r.path[-6]: r.reason for r in cf.invalid_files(files).collect()} == {
        "2": "nested too deeply", "4": "a number is out of range", "5": "nested too deeply"}
    lines = {r.key[-6]: r.line for r in cf.ndjson_rows(files.where("path NOT LIKE '%/4.json'"), files.path).collect()}
    assert lines == {"0": f'{{"id":"a","n":{digits}}}', "1": '{"id":"b","n":1e400,"m":-1e-05,"z":0}',
                     "3": '{"id":"d","n":' + "[" * 200 + "]" * 200 + "}"}
    records = {r.item_key: r.record for r in cf.read_records(files).collect()}
    assert records["a"] == f'{{"id":"a","n":{digits}}}' and records["b"] == '{"id":"b","m":-0.00001,"n":1' + "0" * 400 + ',"z":0}'
