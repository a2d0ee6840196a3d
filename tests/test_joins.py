from matchlake.operators.joins import counted_side, join_counted


def test_counted_join_with_one_key_in_most_rows(spark):
    keys = ["hot"] * 5000 + [f"k{i % 1500}" for i in range(3000)] + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    side = spark.createDataFrame([("hot", 5000, "H")] + [(f"k{i}", 2, str(i)) for i in range(1500)],
                                 "key string, n int, name string")
    joined = join_counted(rows, side, ["key"], "n", heavy_keys=10)
    got = {(r.id, r.key, r.name) for r in joined.collect()}
    assert got == {(i, k, "H" if k == "hot" else k[1:]) for i, k in enumerate(keys) if k}


def test_counted_join_of_empty_tables(spark):
    rows = spark.createDataFrame([], "id int, key string")
    assert join_counted(rows, spark.createDataFrame([], "key string, n int"), ["key"], "n").count() == 0


def test_few_rows_are_broadcast_whatever_they_were_computed_from(spark):
    few = spark.createDataFrame([(1,), (1,), (2,)], "k bigint").distinct().checkpoint()
    rows = spark.createDataFrame([(1, "a"), (3, "b")], "k bigint, v string")
    side, is_few = counted_side(few)
    joined = rows.join(side, "k", "left_semi")
    assert is_few and "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in joined.collect()] == [(1, "a")]
    assert not counted_side(few, row_bytes=10**9)[1]
