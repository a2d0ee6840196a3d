"""Champions that a player is likely to take up next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.matrices import added_up

LISTED = 5
# A pattern of taste counts if it is so much stronger than the strongest one among random picks.
MARGIN = 1.1


def _played(column: pa.ListArray, ids: np.ndarray) -> np.ndarray:
    """0/1 matrix of players and champions."""
    rows = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
    out = np.zeros((len(column), len(ids)))
    out[rows, np.searchsorted(ids, column.flatten().to_numpy())] = 1
    return out


def _ties(played: np.ndarray) -> np.ndarray:
    """How strongly champions are tied by common players; each player's ties add up to their number of champions."""
    several = played[played.sum(axis=1) > 1]
    return (several / several.sum(axis=1, keepdims=True)).T @ several


def _patterns(ties: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strengths and axes of the patterns in normalised ties, strongest first, and the scale used."""
    weight = ties.sum(axis=1)
    # The mean keeps champions with few players from forming patterns of their own.
    scale = np.sqrt(weight + weight.mean())
    strength, axes = np.linalg.eigh(ties / scale[:, None] / scale[None, :])
    return strength[::-1], axes[:, ::-1], scale


def recommend_champions(fact_rows: DataFrame, listed: int = LISTED, until: int | None = None) -> DataFrame:
    """The ``listed`` champions new to each player that suit them best, likeliest first.

    Champions with common players are tied. The strongest pattern in the ties is mere
    popularity; further ones are tastes, groups of champions that the same players
    pick. As many patterns are used as are stronger than any among picks drawn at
    random by popularity, so without tastes everyone gets the most popular champions.
    ``until`` leaves out matches from that time (epoch ms) on.
    """
    spark = fact_rows.sparkSession
    schema = "puuid string, rank int, championid int"
    facts = fact_rows.filter(F.col("championid").isNotNull())
    if until is not None:
        facts = facts.filter(F.col("match_time") < until)
    players = (facts.select("puuid", "championid").distinct().groupBy("puuid")
               .agg(F.count(F.lit(1)).alias("n"), F.collect_list("championid").alias("champions"))
               .withColumn("seed", F.abs(F.hash("puuid"))).checkpoint())
    popular = players.select(F.explode("champions").alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")).orderBy("id").collect()
    if not popular:
        return spark.createDataFrame([], schema)
    # A few hundred champions: matrices over them fit anywhere.
    ids, popularity = np.array([r["id"] for r in popular]), np.array([r["n"] for r in popular], dtype=float)
    size, reach = len(ids), np.cumsum(popularity) / popularity.sum()

    def ties(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield _ties(_played(batch.column("champions"), ids))

    def random_ties(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        drawn = np.zeros((batch.num_rows, size))
        for row, (n, seed) in enumerate(zip(batch.column("n").to_pylist(), batch.column("seed").to_pylist())):
            draws = np.random.default_rng(seed).random(n)
            drawn[row, np.minimum(np.searchsorted(reach, draws), size - 1)] = 1
        yield _ties(drawn)

    strength, axes, scale = _patterns(added_up(players.select("champions"), size, ties) + 1e-9)
    chance = _patterns(added_up(players.select("n", "seed"), size, random_ties) + 1e-9)[0]
    noise = chance[1] * MARGIN if size > 1 else 1.0
    used = axes[:, :max(1, int((strength > noise).sum()))]
    suits = (used / scale[:, None]) @ (used * scale[:, None]).T
    order = np.argsort(np.lexsort((ids, -popularity)))  # place by popularity, for equal scores

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            played = _played(batch.column("champions"), ids)
            score = np.where(played > 0, -np.inf, np.round(played @ suits, 9))
            top = np.lexsort((np.broadcast_to(order, score.shape), -score), axis=1)[:, :listed]
            row, place = np.nonzero(np.take_along_axis(played, top, axis=1) == 0)
            yield pa.RecordBatch.from_arrays([batch.column("puuid").take(pa.array(row)), pa.array(place + 1, pa.int32()),
                                              pa.array(ids[top[row, place]], pa.int32())], names=["puuid", "rank", "championid"])

    return players.select("puuid", "champions").mapInArrow(best, schema)
