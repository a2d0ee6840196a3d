from matchlake.operators.joins import estimated_bytes
from matchlake.sources.store import TableStore


def test_segments_replay_and_compaction(spark, scratch):
    store = TableStore(spark, str(scratch))
    schema = "k int"
    for n in range(0, 80, 2):
        store.append("t", spark.createDataFrame([(n,)], schema), n)
    store.append("t", spark.createDataFrame([(999,)], schema), 10)
    assert store.read("t", schema).count() == 40
    assert store.live_segments("t") == 40
    store.compact("t", schema, 80)
    assert store.live_segments("t") == 1
    store.append("t", spark.createDataFrame([(80,)], schema), 80)
    assert sorted(r.k for r in store.read("t", schema).collect()) == list(range(0, 82, 2))
    assert store.read("t", schema, before=20).count() == 10


def test_base_hides_earlier_segments(spark, scratch):
    store = TableStore(spark, str(scratch))
    store.append("t", spark.createDataFrame([(1,)], "k int"))
    store.replace("t", spark.createDataFrame([(2,)], "k int"))
    store.append("t", spark.createDataFrame([(3,)], "k int"))
    assert sorted(r.k for r in store.read("t", "k int").collect()) == [2, 3]


def test_revisioned_tables_keep_the_latest_row_per_key(spark, scratch):
    store = TableStore(spark, str(scratch))
    schema = "matchid string, match_time bigint, duration double, queueid string, gameversion string, _rev bigint"
    store.replace("matches", spark.createDataFrame([("m1", 1, 1.0, "420", "v"), ], schema.replace(", _rev bigint", ""))
                  .selectExpr("*", "0L AS _rev"))
    store.append("matches", spark.createDataFrame([("m1", 1, 2.0, "420", "v", 1), ("m2", 2, 3.0, "440", "v", 1)], schema), 1)
    store.append("matches", spark.createDataFrame([("m2", 2, 4.0, "440", "v", 2)], schema), 2)
    got = sorted((r.matchid, r.duration) for r in store.read("matches").collect())
    assert got == [("m1", 2.0), ("m2", 4.0)]
    store.compact("matches", None, 4)
    assert store.live_segments("matches") == 1
    assert sorted((r.matchid, r.duration) for r in store.read("matches").collect()) == got


def test_a_table_without_segments_is_known_to_be_empty(spark, scratch):
    # So a first load joins with nothing instead of shuffling its rows to an empty table.
    assert estimated_bytes(TableStore(spark, str(scratch)).read("match_participants")) == 0
