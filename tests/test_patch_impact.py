import collections

from matchlake.functions.exprs import patch_of
from matchlake.plans import catalogs, documents
from matchlake.plans.landing import Landing

from samples import data_dir


def test_use_before_and_after_a_build_equals_plain_counts(spark):
    land = Landing(spark, str(data_dir() / "sf0.01"))
    catalog = land.table("champion_catalog"), land.table("item_catalog")
    changes, builds = catalogs.catalog_version_diff(*catalog), catalogs.two_newest_builds(*catalog)
    slots = documents.item_slots(land.winners)
    patches = {b: ".".join(v.split(".")[:2]) for b, v in builds.first().asDict().items()}
    used, won, total = collections.Counter(), collections.Counter(), collections.Counter()
    for r in slots.withColumn("patch", patch_of("gameversion")).collect():
        for build in (b for b, p in patches.items() if p == r.patch):
            total[build] += 1
            for use in {("champion", r.championid)} | {("item", i) for i in r.slots if i}:
                used[build, use] += 1
                won[build, use] += r.win
    assert total["old"] and total["new"]

    def side(build, use):
        n = used[build, use]
        return n, n / total[build], won[build, use] / n if n else None

    got = catalogs.patch_change_impact(changes, builds, slots).collect()
    assert {(r.kind, r.id, r.change) for r in got} == {(r.kind, r.id, r.change) for r in changes.collect()}
    for r in got:
        use = (r.kind, r.id)
        assert (r.old_games, r.old_use_rate, r.old_win_rate) == side("old", use)
        assert (r.new_games, r.new_use_rate, r.new_win_rate) == side("new", use)


def test_builds_nobody_played_have_no_rates(spark):
    changes = spark.createDataFrame([("item", 5, "added")], "kind string, id int, change string")
    builds = spark.createDataFrame([("1.1.1", "1.2.1")], "old string, new string")
    slots = spark.createDataFrame([(3, "1.2.9", True, [5, 5, 0, None]), (None, "1.2.9", False, [5]), (3, "9.9", True, [5])],
                                  "championid int, gameversion string, win boolean, slots array<int>")
    got = catalogs.patch_change_impact(changes, builds, slots).collect()
    assert [tuple(r) for r in got] == [("item", 5, "added", 0, 2, None, 1.0, None, 0.5)]
