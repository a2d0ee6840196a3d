"""Bounded-memory estimates: distinct counts, quantiles, heavy hitters, percentiles.

Each estimate is a mergeable sketch aggregated with map-side partial
aggregation, so memory per group is fixed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.plans.analytics import player_performance, unmasked

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.005
# Accuracy of the quantile sketch: rank error is about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10000
# Champion ids tracked per day by the heavy-hitter sketch.
TRACKED_CHAMPIONS = 4000
# Points of the percentile grid used to place players.
PERCENTILE_GRID = 1000


def approx_distinct_players_per_day(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.approx_count_distinct("puuid", DISTINCT_RSD).cast("bigint").alias("est_players"))


def approx_duration_quantiles(matches: DataFrame) -> DataFrame:
    q = F.percentile_approx("duration", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = matches.filter(F.col("duration").isNotNull()).groupBy("queueid").agg(q.alias("q"))
    return agg.select("queueid", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q95"])])


def approx_top_champions(fact_rows: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` champions with the most unmasked picks, by a heavy-hitter sketch.

    The sketch tracks TRACKED_CHAMPIONS ids a day, several times the game's roster.
    """
    facts = unmasked(fact_rows).filter(F.col("championid").isNotNull() & F.col("day").isNotNull())
    top = F.expr(f"approx_top_k(championid, {TRACKED_CHAMPIONS // 4}, {TRACKED_CHAMPIONS})")
    est = facts.groupBy("day").agg(top.alias("top")).select("day", F.inline("top").alias("championid", "est_games"))
    w = Window.partitionBy("day").orderBy(F.col("est_games").desc(), F.col("championid").asc())
    ranked = est.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "championid", "est_games")


def approx_kda_percentiles(fact_rows: DataFrame) -> DataFrame:
    """Each player's estimated share of players with a lower KDA, times 100.

    One quantile sketch over all players gives a grid of PERCENTILE_GRID
    boundaries, a bounded list that is inlined into the per-player expression.
    """
    perf = player_performance(fact_rows).select("puuid", "kda")
    probs = [i / PERCENTILE_GRID for i in range(1, PERCENTILE_GRID + 1)]
    grid_row = perf.filter(F.col("kda").isNotNull()).agg(
        F.percentile_approx("kda", probs, QUANTILE_ACCURACY * 10).alias("g")).first()
    grid = [float(x) for x in (grid_row["g"] or [])] if grid_row else []
    if not grid:
        return perf.select("puuid", F.lit(None).cast("double").alias("percentile"))
    arr = F.array(*[F.lit(x) for x in grid])
    below = F.size(F.filter(arr, lambda g: g < F.col("kda")))
    return perf.select("puuid", F.when(F.col("kda").isNotNull(), below * 100.0 / len(grid)).alias("percentile"))
