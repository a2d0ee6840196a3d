"""How strong players and champions are: daily Elo ratings, and champions apart from their players."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from matchlake.functions.exprs import ratio
from matchlake.operators.matrices import added_up
from matchlake.session import run_folder

FIRST_RATING = 1500.0
K = 32.0
# Days of ratings that are read beside the last table of those still needed.
DAYS_BETWEEN_TABLES = 16

RATING = "puuid string, rating double, matches bigint, next date, day date"


def player_elo_ratings_by_day(fact_rows: DataFrame, k: float = K, first: float = FIRST_RATING) -> DataFrame:
    """Elo ratings after each day that a player had a rated match, all matches of a day at once.

    Rated are unmasked matches with a time, a winner and a loser. Days are computed
    one after the other, each as one distributed job: it reads that day's facts and
    its players' ratings, and writes the ratings that changed. Every rating carries
    the next day that its player has a rated match, so a day picks the ratings it
    needs by that date, and only these are shuffled.
    """
    spark = fact_rows.sparkSession
    folder = run_folder(spark, "player_elo_ratings_by_day")
    match = Window.partitionBy("matchid")
    # Latest day first, so that the rows before a day's own are those of later days.
    later = Window.partitionBy("puuid").orderBy(-F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    rated = (fact_rows.filter(~F.col("masked") & F.col("day").isNotNull()).select("day", "matchid", "puuid", "win")
             .withColumn("_both", F.min("win").over(match) != F.max("win").over(match)).filter("_both").drop("_both")
             .withColumn("next", F.min("day").over(later)))
    rated.hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/facts")
    facts = spark.read.schema("matchid string, puuid string, win boolean, next date, day date").parquet(f"{folder}/facts")
    days = [r.day for r in facts.select("day").distinct().orderBy("day").collect()]

    def changed(since: int, until: int) -> DataFrame:
        paths = [f"{folder}/changes/day={d}" for d in days[since:until]]
        return spark.read.schema(RATING).option("basePath", f"{folder}/changes").parquet(*paths).select("puuid", "rating", "next")

    table, at = None, 0  # ratings from before day number ``at`` that it or a later day needs
    for n, day in enumerate(days):
        known = [df for df in (table, changed(at, n) if n > at else None) if df is not None]
        today = facts.filter(F.col("day") == F.lit(day)).select("matchid", "puuid", "win", "next")
        if known:
            latest = known[0] if len(known) == 1 else known[0].unionByName(known[1])
            if n - at == DAYS_BETWEEN_TABLES:
                latest.filter(F.col("next") >= F.lit(day)).write.parquet(f"{folder}/table-{n}")
                latest = table = spark.read.schema("puuid string, rating double, next date").parquet(f"{folder}/table-{n}")
                at = n
            today = today.join(latest.filter(F.col("next") == F.lit(day)).drop("next"), "puuid", "left")
        else:
            today = today.withColumn("rating", F.lit(None).cast("double"))
        today = today.withColumn("rating", F.coalesce("rating", F.lit(first)))
        lead = F.avg(F.when(F.col("win"), F.col("rating"))).over(match) - F.avg(F.when(~F.col("win"), F.col("rating"))).over(match)
        # What the winners gain, the losers lose.
        gain = k * (1 - 1 / (1 + F.pow(F.lit(10.0), -lead / 400)))
        (today.withColumn("change", F.when(F.col("win"), gain).otherwise(-gain)).groupBy("puuid")
         .agg((F.first("rating") + F.sum("change")).alias("rating"), F.count(F.lit(1)).alias("matches"), F.first("next").alias("next"))
         .write.parquet(f"{folder}/changes/day={day}"))
    if not days:
        return spark.createDataFrame([], RATING).select("puuid", "day", "rating", "matches")
    return spark.read.schema(RATING).parquet(f"{folder}/changes").select("puuid", "day", "rating", "matches")


def adjusted_champion_win_rates(fact_rows: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Champions' win rates apart from the strength of the players who pick them.

    Every player and every champion has an effect on winning, fitted together by least
    squares with ``penalty`` on the squares of the effects. Given the champions'
    effects, a player's follows from the player's own games; putting that in leaves
    one equation for each champion, whose coefficients are sums over players. There
    are a few hundred champions, so the equations are solved on the driver.
    """
    facts = fact_rows.filter(F.col("championid").isNotNull())
    pairs = (facts.groupBy("puuid", "championid")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("win"), 1)).alias("wins")).checkpoint())
    champions = pairs.groupBy("championid").agg(F.sum("n").alias("games"), F.sum("wins").alias("wins")).orderBy("championid").toPandas()
    schema = "championid int, games bigint, win_rate double, player_win_rate double, adjusted_win_rate double"
    if champions.empty:
        return fact_rows.sparkSession.createDataFrame([], schema)
    ids, games = champions.championid.to_numpy(), champions.games.to_numpy()
    size, base = len(ids), champions.wins.sum() / games.sum()

    def products(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        picks = batch.column("picks")
        rows = np.repeat(np.arange(len(picks)), picks.value_lengths().to_numpy())
        flat = picks.flatten()
        at = np.searchsorted(ids, flat.field("championid").to_numpy())
        n, over = np.zeros((len(picks), size)), np.zeros(len(picks))
        n[rows, at] = flat.field("n").to_numpy()
        np.add.at(over, rows, flat.field("wins").to_numpy() - base * flat.field("n").to_numpy())
        shared = n / (n.sum(axis=1, keepdims=True) + penalty)
        yield np.vstack([shared.T @ n, over @ shared])

    picks = pairs.groupBy("puuid").agg(F.collect_list(F.struct("championid", "n", "wins")).alias("picks")).select("picks")
    sums = added_up(picks, size, products)
    effect = np.linalg.solve(np.diag(games + penalty) - sums[:size], champions.wins.to_numpy() - base * games - sums[size])
    champions["win_rate"] = champions.wins / games
    champions["player_win_rate"] = champions.win_rate - (games + penalty) / games * effect
    champions["adjusted_win_rate"] = base + effect
    return fact_rows.sparkSession.createDataFrame(champions.drop(columns="wins"), schema)
