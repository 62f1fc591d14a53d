from adfold.sources import snapshots


def test_publish_and_read_newest_complete_snapshot(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    assert sorted(map(tuple, snapshots.publish(first, "t", root).collect()), key=repr) == [(1, "a"), (2, None)]
    snapshots.publish(second, "t", root)
    # a folder without the commit marker (a stopped run) is never read
    (tmp_path / "tables" / "t" / "99999999T999999999999Z-partial").mkdir()
    assert [tuple(r) for r in snapshots.read_published(spark, "t", root).collect()] == [(3, "c")]
    assert snapshots.read_published(spark, "missing", root) is None


def test_materialize_round_trip(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "a int, b string")
    back = snapshots.materialize(df, "round_trip")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
