"""Pairs of players and champions within teams and across lanes.

A team is the facts of one match sharing a win value, in a match with exactly
two win values, so a team is bounded by a match's roster (at most 16 players).
Pairs are formed only inside one match: the self-joins are keyed on matchid
alone, with team or role as a condition, so they reuse the hash partitioning
on matchid that facts arrive with (a join keyed on more columns would shuffle
again) and never pair rows of different matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.exprs import ratio
from matchlake.plans.analytics import two_team_facts


def same_team(a: str = "a", b: str = "b"):
    """Both facts have the same win value.

    Written as a difference so that the optimizer keeps it a join condition: as
    an equality it would become a join key, and the join would re-shuffle on
    (matchid, win) instead of reusing the partitioning on matchid.
    """
    return (F.col(f"{a}.win").cast("int") - F.col(f"{b}.win").cast("int")) == 0


def frequent_duos(fact_rows: DataFrame, min_games: int = 5) -> DataFrame:
    """Teammate pairs (puuid_a < puuid_b) with at least ``min_games`` shared matches."""
    t = two_team_facts(fact_rows).select("matchid", "win", "puuid")
    a, b = t.alias("a"), t.alias("b")
    pairs = a.join(b, (F.col("a.matchid") == F.col("b.matchid")),
                   "inner").filter(same_team() & (F.col("a.puuid") < F.col("b.puuid")))
    agg = pairs.groupBy(F.col("a.puuid").alias("puuid_a"), F.col("b.puuid").alias("puuid_b")).agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("a.win"), 1)).alias("wins"))
    return agg.filter(F.col("games") >= min_games)


def champion_synergy(fact_rows: DataFrame) -> DataFrame:
    """Pairs of distinct champions on one team: team-matches together, wins, win rate."""
    t = (two_team_facts(fact_rows).filter(~F.col("masked"))
         .select("matchid", "win", "championid").filter(F.col("championid").isNotNull()).distinct())
    a, b = t.alias("a"), t.alias("b")
    pairs = a.join(b, (F.col("a.matchid") == F.col("b.matchid")),
                   "inner").filter(same_team() & (F.col("a.championid") < F.col("b.championid")))
    agg = pairs.groupBy(F.col("a.championid").alias("champion_a"), F.col("b.championid").alias("champion_b")).agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("a.win"), 1)).alias("wins"))
    return agg.select("champion_a", "champion_b", "games", "wins", ratio("wins", "games").alias("win_rate"))


def champion_matchups(fact_rows: DataFrame) -> DataFrame:
    """Ordered (champion, opponent) pairs meeting in the same non-empty role: games and wins."""
    t = (fact_rows.filter(~F.col("masked") & F.col("participant_role").isNotNull()
                          & (F.col("participant_role") != ""))
         .select("matchid", "win", "participant_role", "championid"))
    a, b = t.alias("a"), t.alias("b")
    # Role equality stays a condition for the same reason as same_team.
    same_role = (F.array(F.col("a.participant_role"), F.col("b.participant_role"))
                 == F.array(F.col("b.participant_role"), F.col("a.participant_role")))
    pairs = a.join(b, (F.col("a.matchid") == F.col("b.matchid")), "inner").filter(same_role & ~same_team())
    return pairs.groupBy(F.col("a.championid").alias("champion"), F.col("b.championid").alias("opponent")).agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("a.win"), 1)).alias("wins"))
