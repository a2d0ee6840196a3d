"""Sketch-based estimates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from matchlake.plans import analytics, approx
from matchlake.plans.landing import Landing

from samples import data_dir


@pytest.fixture(scope="module")
def land(spark):
    return Landing(spark, str(data_dir() / "sf0.01"))


def test_distinct_players_per_day(land):
    est = approx.approx_distinct_players_per_day(land.fact_rows)
    exact = analytics.daily_active_players(land.fact_rows)
    rows = est.join(exact, "day").collect()
    errs = [abs(r.est_players - r.active_players) / r.active_players for r in rows]
    assert max(errs) <= 0.05
    assert sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


def test_duration_quantile_ranks(land):
    est = {r.queueid: r for r in approx.approx_duration_quantiles(land.matches).collect()}
    durations = {}
    for r in land.matches.filter(F.col("duration").isNotNull()).collect():
        durations.setdefault(r.queueid, []).append(r.duration)
    for q, values in durations.items():
        values.sort()
        n = len(values)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q95", 0.95)):
            v = getattr(est[q], name)
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_champions_counts(land):
    est = approx.approx_top_champions(land.fact_rows).collect()
    facts = analytics.unmasked(land.fact_rows).filter(F.col("championid").isNotNull())
    exact = {(r.day, r.championid): r.n for r in facts.groupBy("day", "championid").agg(F.count("*").alias("n")).collect()}
    per_day = {r.day: r.n for r in facts.groupBy("day").agg(F.count("*").alias("n")).collect()}
    for r in est:
        assert abs(r.est_games - exact[(r.day, r.championid)]) <= 0.01 * per_day[r.day] + 1e-9


def test_kda_percentiles(land):
    perf = analytics.player_performance(land.fact_rows).select("puuid", "kda").collect()
    values = sorted(r.kda for r in perf if r.kda is not None)
    est = {r.puuid: r.percentile for r in approx.approx_kda_percentiles(land.fact_rows).collect()}
    for r in perf:
        if r.kda is None:
            continue
        exact = 100.0 * sum(v < r.kda for v in values) / len(values)
        assert abs(est[r.puuid] - exact) <= 1.0
