import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchlake.plans.landing import Landing
from matchlake.plans.recommend import recommend_champions

from samples import data_dir


@pytest.fixture(scope="module")
def facts(spark):
    rows = Landing(spark, str(data_dir() / "sf0.1")).fact_rows.select("puuid", "championid", "match_time")
    return rows.filter(F.col("championid").isNotNull()).checkpoint()


def _played(rows):
    out = collections.defaultdict(set)
    for r in rows.collect():
        out[r.puuid].add(r.championid)
    return out


def _lists(df):
    out = collections.defaultdict(list)
    for r in df.orderBy("puuid", "rank").collect():
        assert r["rank"] == len(out[r.puuid]) + 1
        out[r.puuid].append(r.championid)
    return out


def test_later_picks_are_met_nearly_as_often_as_by_popularity(facts):
    until = int(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    before, after = _played(facts.filter(F.col("match_time") < until)), _played(facts.filter(F.col("match_time") >= until))
    listed = _lists(recommend_champions(facts, until=until))
    count = collections.Counter(c for cs in before.values() for c in cs)
    popular = [c for c, _ in count.most_common()]
    assert listed.keys() == before.keys()
    hits = base = players = 0
    for p, played in before.items():
        assert len(listed[p]) == min(5, len(count) - len(played)) and not played & set(listed[p])
        new = after.get(p, set()) - played
        if new:
            players += 1
            hits += bool(new & set(listed[p]))
            base += bool(new & set([c for c in popular if c not in played][:5]))
    print(players, hits, base)
    assert players >= 400 and hits >= 0.8 * base


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_tastes_are_found(spark, facts, sample):
    """With picks that follow a made-up taste, players are offered champions of theirs."""
    rows = facts if sample == "sf0.1" else Landing(spark, str(data_dir() / sample)).fact_rows.filter("championid is not null")
    taste = rows.filter(F.ascii("puuid") % 4 == F.col("championid") % 4)
    played, listed = _played(taste), _lists(recommend_champions(taste))
    pairs = [(ord(p[0]) % 4, c % 4) for p, cs in played.items() if len(cs) >= 3 for c in listed[p]]
    print(len(pairs), sum(a == b for a, b in pairs) / len(pairs))
    assert len(pairs) >= 500 and sum(a == b for a, b in pairs) >= 0.8 * len(pairs)
