"""Dashboard analytics over facts that carry their match's attributes.

Every job here starts from ``fact_rows`` (one row per player per match with the
match's time, duration, queue and version), so none joins facts back to matches.
Aggregates run with map-side partial aggregation; windows run only over
already-aggregated rows, whose groups are bounded by days, weeks, champions or
buckets rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.exprs import kda, patch_of, queue_key, ratio, version_key
from matchlake.operators.joins import small_side
from matchlake.schemas import ITEM_SLOTS



def _wins():
    return F.count(F.when(F.col("win"), 1)).alias("wins")


def _games():
    return F.count(F.lit(1)).alias("games")


def unmasked(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.filter(~F.col("masked"))


def player_performance(fact_rows: DataFrame) -> DataFrame:
    """Per player: games, wins, win rate, KDA on sums, and mean stats skipping nulls."""
    agg = fact_rows.groupBy("puuid").agg(
        _games(), _wins(),
        F.sum("kills").alias("_k"), F.sum("assists").alias("_a"), F.sum("deaths").alias("_d"),
        F.avg("gold_earned").alias("avg_gold"), F.avg("damage_dealt_to_champions").alias("avg_damage"),
        F.avg("total_healing").alias("avg_healing"), F.avg("vision_score").alias("avg_vision"))
    return agg.select("puuid", "games", "wins", ratio("wins", "games").alias("win_rate"),
                      kda("_k", "_a", "_d").alias("kda"), "avg_gold", "avg_damage", "avg_healing", "avg_vision")


def player_days(fact_rows: DataFrame) -> DataFrame:
    """Facts as the day and player that they count for."""
    return fact_rows.filter(F.col("match_time").isNotNull()).select("puuid", "day", "win")


def with_running_win_rate(daily: DataFrame) -> DataFrame:
    """Adds to (puuid, day, games, wins) the win rate up to and including that day."""
    w = Window.partitionBy("puuid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cum_win_rate", ratio(F.sum("wins").over(w), F.sum("games").over(w)))


def player_history(fact_rows: DataFrame) -> DataFrame:
    """Per player and day: games, wins and the win rate up to and including that day."""
    return with_running_win_rate(player_days(fact_rows).groupBy("puuid", "day").agg(_games(), _wins()))


def duration_bucket():
    """Five-minute bucket of a match's duration."""
    return F.floor(F.col("duration") / 300).cast("bigint")


def with_queue_share(counts: DataFrame) -> DataFrame:
    """Adds to (queueid, bucket, matches) the bucket's share of its queue."""
    w = Window.partitionBy("queueid")
    return counts.withColumn("share", ratio("matches", F.sum("matches").over(w)))


def match_distribution(matches: DataFrame) -> DataFrame:
    """Matches per queue and five-minute duration bucket, with the bucket's share of its queue."""
    buckets = matches.select("queueid", "matchid", duration_bucket().alias("bucket"))
    return with_queue_share(buckets.groupBy("queueid", "bucket").agg(F.countDistinct("matchid").alias("matches")))


def champion_win_rates(fact_rows: DataFrame) -> DataFrame:
    """Per queue and champion: games, wins, win rate and pick rate among the queue's facts."""
    agg = (unmasked(fact_rows).groupBy(F.col("match_queueid").alias("queueid"), "championid")
           .agg(_games(), _wins()))
    w = Window.partitionBy("queueid")
    return agg.select("queueid", "championid", "games", "wins", ratio("wins", "games").alias("win_rate"),
                      ratio("games", F.sum("games").over(w)).alias("pick_rate"))


def champion_role_stats(fact_rows: DataFrame) -> DataFrame:
    """Per champion and non-empty role: games, wins and mean kills, deaths, assists, gold."""
    rows = unmasked(fact_rows).filter(F.col("participant_role").isNotNull() & (F.col("participant_role") != ""))
    return rows.groupBy("championid", "participant_role").agg(
        _games(), _wins(), F.avg("kills").alias("avg_kills"), F.avg("deaths").alias("avg_deaths"),
        F.avg("assists").alias("avg_assists"), F.avg("gold_earned").alias("avg_gold"))


def champion_tag_win_rates(fact_rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Per champion tag: games and wins of unmasked facts, each counted once per distinct tag."""
    champ_tags = (tags.filter(F.col("kind") == "champion")
                  .select(F.col("id").alias("championid"), "tag").distinct())
    rows = unmasked(fact_rows).join(small_side(champ_tags), "championid")
    agg = rows.groupBy("tag").agg(_games(), _wins())
    return agg.select("tag", "games", "wins", ratio("wins", "games").alias("win_rate"))


def item_popularity(owned_items: DataFrame, items: DataFrame) -> DataFrame:
    """Per item: distinct holders, slot rows, holders' win rate and the catalog name."""
    # A holder counts at the first slot with the item, so no distinct count is needed.
    agg = owned_items.groupBy("itemid").agg(
        F.count(F.when(F.col("first_slot"), 1)).alias("participants"), F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("first_slot") & F.col("win"), 1)).alias("_wins"))
    named = agg.join(small_side(items.select("itemid", "item_name")), "itemid", "left")
    return named.select("itemid", "item_name", "participants", "slots",
                        ratio("_wins", "participants").alias("win_rate"))


def item_slot_usage(item_slots: DataFrame) -> DataFrame:
    """Per slot 0-6: filled rows and the share of unmasked participants filling it."""
    counts = item_slots.agg(F.count(F.lit(1)).alias("_n"), *[
        F.count(F.when(F.get("slots", F.lit(j)) != 0, 1)).alias(f"_s{j}") for j in range(ITEM_SLOTS)])
    per_slot = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(j).alias("item_slot"), F.col(f"_s{j}").alias("filled")) for j in range(ITEM_SLOTS)])).alias("s"))
    return per_slot.select(F.col("s.item_slot").alias("item_slot"), F.col("s.filled").alias("filled"),
                           ratio("s.filled", "_n").alias("fill_rate"))


def queue_daily_activity(winners: DataFrame, queues: DataFrame) -> DataFrame:
    """Per day and queue: matches, distinct players and the queue's catalog name.

    One pass over the winning documents; matches without participants still count.
    """
    from matchlake.functions.exprs import utc_day
    from matchlake.plans.documents import kept_array
    rows = (winners.filter(F.col("match_time").isNotNull())
            .select(utc_day("match_time").alias("day"), "queueid",
                    F.posexplode_outer(kept_array()).alias("pos", "p")))
    # A match counts at its first participant, or at the one row it has without any.
    j = rows.groupBy("day", "queueid").agg(F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("matches"),
                                           F.countDistinct("p.puuid").alias("players"))
    q = small_side(queues.select(F.col("queueid").alias("_qk"), "queue_name"))
    named = j.join(q, queue_key("queueid") == F.col("_qk"), "left")
    return named.select("day", "queueid", "queue_name", "matches", "players")


def daily_active_players(fact_rows: DataFrame) -> DataFrame:
    """Per day: distinct players and distinct matches (facts without a match time have no day)."""
    return fact_rows.filter(F.col("day").isNotNull()).groupBy("day").agg(F.countDistinct("puuid").alias("active_players"),
                                        F.countDistinct("matchid").alias("matches"))


def new_players_per_day(fact_rows: DataFrame) -> DataFrame:
    """Players whose least fact day is that day."""
    first = fact_rows.groupBy("puuid").agg(F.min("day").alias("day"))
    return first.filter(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("new_players"))


def player_retention_cohorts(fact_rows: DataFrame) -> DataFrame:
    """Share of each weekly cohort of new players active in each later week."""
    weeks = (fact_rows.filter(F.col("day").isNotNull())
             .select("puuid", F.to_date(F.date_trunc("week", F.col("day"))).alias("week")).distinct())
    # A player's weeks are bounded by the calendar span, so this window stays small.
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("puuid")))
    active = (with_cohort.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    size = F.sum(F.when(F.col("weeks_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_after", "active", ratio("active", size).alias("retention"))


def kda_leaderboard(fact_rows: DataFrame, k: int = 100, min_games: int = 20) -> DataFrame:
    """The first ``k`` players by KDA among those with at least ``min_games``."""
    perf = player_performance(fact_rows).filter(F.col("games") >= min_games)
    order = [F.col("kda").desc_nulls_last(), F.col("games").desc(), F.col("puuid").asc()]
    # A distributed top-k; the numbering window then sees at most k rows.
    top = perf.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "puuid", "games", "kda")


def top_players_per_champion(fact_rows: DataFrame, k: int = 10, min_games: int = 10) -> DataFrame:
    """Per champion, the first ``k`` players by win rate among those with ``min_games``."""
    agg = (unmasked(fact_rows).groupBy("championid", "puuid").agg(_games(), _wins())
           .filter(F.col("games") >= min_games)
           .withColumn("win_rate", ratio("wins", "games")))
    w = Window.partitionBy("championid").orderBy(F.col("win_rate").desc(), F.col("games").desc(), F.col("puuid").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("championid", "rank", "puuid", "games", "win_rate")


def player_champion_mastery(fact_rows: DataFrame) -> DataFrame:
    """Per player and champion: games, wins, KDA on sums and the last match time."""
    agg = unmasked(fact_rows).groupBy("puuid", "championid").agg(
        _games(), _wins(), F.sum("kills").alias("_k"), F.sum("assists").alias("_a"),
        F.sum("deaths").alias("_d"), F.max("match_time").alias("last_played"))
    return agg.select("puuid", "championid", "games", "wins", kda("_k", "_a", "_d").alias("kda"), "last_played")


def gold_per_minute(fact_rows: DataFrame) -> DataFrame:
    """Gold and damage per minute of every fact; null without a positive duration."""
    minutes = F.when(F.col("duration") > 0, F.col("duration") / 60.0)
    return fact_rows.select("participantid",
                            (F.col("gold_earned") / minutes).alias("gold_per_min"),
                            (F.col("damage_dealt_to_champions") / minutes).alias("damage_per_min"))


def two_team_facts(fact_rows: DataFrame) -> DataFrame:
    """Facts of matches with exactly two win values; a team is (matchid, win).

    Facts arrive partitioned by matchid, so this window adds no shuffle.
    """
    w = Window.partitionBy("matchid")
    two = F.min(F.col("win").cast("int")).over(w) != F.max(F.col("win").cast("int")).over(w)
    return fact_rows.withColumn("_two", two).filter(F.col("_two")).drop("_two")


def damage_share(fact_rows: DataFrame) -> DataFrame:
    """Each unmasked fact's share of its team's damage to champions."""
    teams = two_team_facts(fact_rows)
    team_damage = F.sum("damage_dealt_to_champions").over(Window.partitionBy("matchid", "win"))
    rows = teams.withColumn("team_damage", team_damage.cast("bigint")).filter(~F.col("masked"))
    return rows.select("participantid", "team_damage",
                       ratio("damage_dealt_to_champions", "team_damage").alias("share"))


def match_summary(summary: DataFrame) -> DataFrame:
    """Per match: players, total kills, whether any fact is masked, and winners.

    ``summary`` comes from each match's winning document (documents.match_fact_summary),
    so no join of matches with fact aggregates is needed.
    """
    return summary.select("matchid", "players", "total_kills", "masked", "winners")


def participant_count_anomalies(summary: DataFrame) -> DataFrame:
    """Matches whose player count is outside the expected range for their queue."""
    q, n = F.col("queueid"), F.col("players")
    expected = (F.when(q.isin("1700", "1750"), n == 16)
                .when(q == "1810", n.between(1, 4))
                .otherwise(n == 10))
    return summary.filter(~expected).select("matchid", "queueid", "players")


def hourly_activity_heatmap(matches: DataFrame) -> DataFrame:
    """Matches by UTC weekday (1 = Monday) and hour."""
    ts = F.timestamp_millis("match_time")
    rows = matches.filter(F.col("match_time").isNotNull()).select(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
    return rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("matches"))


def game_length_by_patch(matches: DataFrame) -> DataFrame:
    """Per patch and queue: matches and mean, least and greatest duration."""
    return matches.groupBy(patch_of("gameversion").alias("patch"), "queueid").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("duration").alias("avg_duration"),
        F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))


def patch_champion_trends(fact_rows: DataFrame) -> DataFrame:
    """Per patch and champion: games, win rate, pick rate and its change since the previous patch."""
    rows = unmasked(fact_rows).withColumn("patch", patch_of("gameversion"))
    agg = rows.groupBy("patch", "championid").agg(_games(), _wins())
    per_patch = Window.partitionBy("patch")
    agg = agg.withColumn("pick_rate", ratio("games", F.sum("games").over(per_patch)))
    # Patches are few (one per game release), so ordering them in one task is cheap.
    order = agg.select(F.col("patch").alias("_p")).distinct().filter("_p is not null").withColumn(
        "_i", F.dense_rank().over(Window.orderBy(version_key("_p").asc_nulls_first(), F.col("_p"))))
    ranked = agg.join(small_side(order), F.col("patch") == F.col("_p"), "left").drop("_p")
    prev = ranked.select(F.col("championid").alias("_c"), (F.col("_i") + 1).alias("_i2"),
                         F.col("pick_rate").alias("_prev"))
    j = ranked.join(prev, (F.col("championid").eqNullSafe(F.col("_c"))) & (F.col("_i") == F.col("_i2")), "left")
    return j.select("patch", "championid", "games", ratio("wins", "games").alias("win_rate"), "pick_rate",
                    (F.col("pick_rate") - F.col("_prev")).alias("pick_rate_change"))


def player_months(fact_rows: DataFrame) -> DataFrame:
    """Facts as the player, month and champion that they count for."""
    return (fact_rows.filter(F.col("championid").isNotNull() & F.col("day").isNotNull())
            .select("puuid", F.date_format("day", "yyyy-MM").alias("month"), "championid", "win"))


def with_month_share(monthly: DataFrame) -> DataFrame:
    """Adds to (puuid, month, championid, games, wins) the share of the player's month and the dense rank."""
    pm = Window.partitionBy("puuid", "month")
    return monthly.withColumns({"share": ratio("games", F.sum("games").over(pm)),
                                "rank": F.dense_rank().over(pm.orderBy(F.col("games").desc())).cast("int")})


def champion_pool_trend(fact_rows: DataFrame) -> DataFrame:
    """Per player, month and champion: games, wins, share of the month and dense rank."""
    return with_month_share(player_months(fact_rows).groupBy("puuid", "month", "championid").agg(_games(), _wins()))


def participant_star(fact_rows: DataFrame, players: DataFrame, champions: DataFrame,
                     queues: DataFrame) -> DataFrame:
    """Each fact with its player, match, champion and queue; missing parents give nulls."""
    p = players.select("puuid", "gamename", "tagline", "track_history")
    c = small_side(champions.select("championid", "champion_name"))
    q = small_side(queues.select(F.col("queueid").alias("queue_id"), "queue_name", "queue_description"))
    j = (fact_rows.join(p, "puuid", "left").join(c, "championid", "left")
         .withColumn("_qk", queue_key("match_queueid"))
         .join(q, F.col("_qk") == F.col("queue_id"), "left"))
    return j.select("participantid", "puuid", "matchid", "gamename", "tagline", "track_history", "match_time",
                    "duration", "gameversion", "championid", "champion_name",
                    F.col("_qk").alias("queue_id"), "queue_name", "queue_description", "win")


def participant_loadout(owned_items: DataFrame, items: DataFrame) -> DataFrame:
    """Each equipped item with its catalog name, cost and depth and its holder."""
    j = owned_items.join(small_side(items), "itemid", "left")
    return j.select("participantid", "item_slot", "itemid", "puuid", "matchid", "item_name", "gold_cost", "item_depth")
