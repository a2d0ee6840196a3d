import json

from matchlake.plans import catalogs


def _feed(spark, *feeds):
    rows = [(i + 1, json.dumps(f)) for i, f in enumerate(feeds)]
    return spark.createDataFrame(rows, "doc_seq bigint, body string")


def test_alias_and_constant_queue(spark):
    got = sorted(tuple(r) for r in catalogs.catalog_queues(_feed(spark, [{"queueId": 710, "map": "m", "description": "d"}])).collect())
    assert got == [(700, "m", "d"), (1750, "Rings of Wrath", "Arena")]


def test_native_queue_rows_beat_alias_and_constant(spark):
    feed = [{"queueId": 710, "map": "alias", "description": "a"}, {"queueId": 700, "map": "native", "description": "n"},
            {"queueId": 1750, "map": "feed", "description": "f"}]
    got = sorted(tuple(r) for r in catalogs.catalog_queues(_feed(spark, [{"queueId": 1, "map": "old"}], feed)).collect())
    assert got == [(700, "native", "n"), (1750, "feed", "f")]


def test_current_version_is_element_zero_of_newest_list(spark):
    lists = spark.createDataFrame([(1, '["14.9.1"]'), (2, '["14.10.1", "14.9.1"]'), (3, "[]"), (4, "not json")],
                                  "doc_seq bigint, body string")
    row = catalogs.current_catalog_version(lists).collect()[0]
    assert (row.version, row.previous, row.doc_seq) == ("14.10.1", "14.9.1", 2)


def test_champion_ids_come_from_the_inner_key(spark):
    body = json.dumps({"data": {"Ahri": {"key": "103", "name": "Ahri", "title": "t", "tags": ["Mage", "Mage"]},
                                "Bad": {"key": "x", "name": "Bad", "title": "t", "tags": []}}})
    cat = spark.createDataFrame([(1, "14.1", body), (1, "14.1", body)], "doc_seq bigint, version string, body string")
    cur = spark.createDataFrame([("14.1",)], "version string")
    assert [tuple(r) for r in catalogs.catalog_champions(cat, cur).collect()] == [(103, "Ahri", "t")]


def test_build_list_must_be_one_array_of_strings(spark):
    # Made-up lists; all but the first are deliberately broken.
    rows = [(1, '["15.1","14.9"]'), (2, "[1,2]"), (3, "[]"), (4, '["x",null]'), (5, None), (6, '["17.1"] x'), (7, "['17.1']")]
    lists = spark.createDataFrame(rows, "doc_seq bigint, body string")
    assert [tuple(r) for r in catalogs.current_catalog_version(lists).collect()] == [("15.1", "14.9", 1)]
