"""Constraint checks find injected violations; nulls are not foreign-key violations."""

from matchlake.plans import quality
from matchlake.schemas import TABLES


def _empty(spark, name):
    return spark.createDataFrame([], TABLES[name].schema)


def _tables(spark, **rows):
    return {n: (spark.createDataFrame(rows[n], TABLES[n].schema) if n in rows else _empty(spark, n)) for n in TABLES}


def test_foreign_keys_skip_nulls(spark):
    def fact(pid, champ):
        return (pid, "p", "NA1_1", champ, None, "TOP", 1, 1, 1, 1, 1, 1, 1, True)

    t = _tables(spark, match_participants=[fact("pNA1_1", None), fact("pNA1_2", 9999)],
                players=[("p", "n", "t", False, None)], matches=[("NA1_1", 1, 1.0, "420", "14.1")],
                champions=[(7, "c", "t")], queue_ids=[(420, "q", "d")])
    got = sorted(tuple(r) for r in quality.foreign_key_violations(t, t["matches"]).collect())
    assert got == [("match_participants.championid", "9999", 1)]


def test_width_reports_characters_and_never_cuts(spark):
    t = _tables(spark, matches=[("EUW1_5000000000", 1, 1.0, "420", "14.1")],
                players=[("p", "名前" * 12, "T1", False, None)])
    got = sorted(tuple(r) for r in quality.width_violations(t).collect())
    assert got == [("matches", "matchid", "EUW1_5000000000", 15, 14), ("players", "gamename", "名前" * 12, 24, 23)]


def test_primary_keys_report_nulls_and_repeats(spark):
    players = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "puuid string")
    rows = [tuple(r) for r in quality.primary_key_violations({"players": players}).collect()]
    got = sorted(rows, key=lambda r: (r[1] is None, r[1] or ""))
    assert got == [("players", "a", 2), ("players", None, 1)]
