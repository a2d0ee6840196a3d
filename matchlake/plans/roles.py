"""Roles that match documents leave empty."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import small_side

ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
ROLE_MODE = "CLASSIC"


@lru_cache(maxsize=100_000)
def best_roles(chances: tuple[tuple[int, ...], ...], taken: frozenset[str]) -> tuple[str | None, ...]:
    """A role for each player, none twice, with the greatest product of chances; nulls if roles don't suffice.

    ``chances`` has a number for each of ``ROLES`` per player. Of equal products the
    alphabetically first assignment wins.
    """
    free = sorted((r, i) for i, r in enumerate(ROLES) if r not in taken)
    if len(chances) > len(free):
        return (None,) * len(chances)
    # Permutations come in alphabetical order, and max keeps the first of equals.
    best = max(permutations(free, len(chances)), key=lambda way: prod(c[i] for c, (_, i) in zip(chances, way)))
    return tuple(r for r, _ in best)


def infer_missing_roles(facts: DataFrame) -> DataFrame:
    """A role for every one of ``facts`` that has none, by how often its champion plays the team's open roles.

    ``facts`` (participantid, puuid, matchid, championid, participant_role, win) are
    those of matches with roles; a team is a match's facts of equal win.
    """
    given = F.coalesce(F.col("participant_role").isin(list(ROLES)), F.lit(False))
    played = facts.filter(given & F.col("championid").isNotNull()).groupBy("championid").agg(
        F.array(*[F.count(F.when(F.col("participant_role") == r, 1)) + 1 for r in ROLES]).alias("chances"))
    unknown = F.array(*[F.lit(1).cast("bigint")] * len(ROLES))
    person = F.struct("puuid", "participantid", F.coalesce("chances", unknown).alias("chances"))
    teams = (facts.join(small_side(played), "championid", "left").groupBy("matchid", "win")
             .agg(F.collect_set(F.when(given, F.col("participant_role"))).alias("taken"),
                  F.array_sort(F.collect_list(F.when(~given, person))).alias("missing")).filter(F.size("missing") > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, roles = [], []
            for taken, missing in zip(batch.column("taken").to_pylist(), batch.column("missing").to_pylist()):
                ids += [p["participantid"] for p in missing]
                roles += best_roles(tuple(tuple(p["chances"]) for p in missing), frozenset(taken))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(roles, pa.string())], names=["participantid", "role"])

    return teams.select("taken", "missing").mapInArrow(run, "participantid string, role string")
