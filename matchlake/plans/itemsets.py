"""Sets of items that players of a champion often hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.exprs import ratio
from matchlake.operators.joins import small_side


def champion_item_sets(slots: DataFrame, min_games: int = 10, min_share: float = 0.01) -> DataFrame:
    """Item sets of two or more items held by enough of a champion's facts, with their win rate.

    ``slots`` has the item slots of every unmasked fact. Sets are grown by one item at
    a time from sets already found frequent, since no set is more frequent than a part
    of it. Facts with the same champion and items are counted together first. There
    are as many rounds as a fact has item slots at most.
    """
    held = F.array_sort(F.array_distinct(F.filter("slots", lambda i: i.isNotNull() & (i != 0))))
    builds = (slots.filter(F.col("championid").isNotNull()).groupBy("championid", held.alias("held"))
              .agg(F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("win"), 1)).alias("wins")).checkpoint())
    totals = small_side(builds.groupBy("championid").agg(F.sum("games").alias("all_games")))

    def frequent(candidates: DataFrame) -> DataFrame:
        counted = candidates.groupBy("championid", "items").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        share = ratio("games", "all_games")
        return (counted.join(totals, "championid").filter((F.col("games") >= min_games) & (share >= min_share))
                .select("championid", "items", "games", share.alias("share"), ratio("wins", "games").alias("win_rate")).checkpoint())

    def kept(candidates: DataFrame, found: DataFrame) -> DataFrame:
        # At most (sets of that size in a fact) / min_share for each champion.
        return candidates.join(small_side(found.select("championid", "items")), ["championid", "items"])

    candidates = builds.withColumn("items", F.explode(F.transform("held", lambda i: F.array(i))))
    growing = kept(candidates, frequent(candidates))
    # Only items that are frequent by themselves can extend a set.
    single = growing.groupBy("championid", "held").agg(F.flatten(F.collect_list("items")).alias("usable"))
    growing = growing.join(single, ["championid", "held"]).checkpoint()
    levels = []
    while True:
        longer = F.filter("usable", lambda i: i > F.element_at("items", -1))
        candidates = (growing.withColumn("item", F.explode(longer))
                      .withColumn("items", F.concat("items", F.array("item"))).drop("item"))
        found = frequent(candidates)
        if levels and found.isEmpty():
            break
        levels.append(found)
        growing = kept(candidates, found).checkpoint()
    sets = levels[0]
    for level in levels[1:]:
        sets = sets.unionByName(level)
    return sets.withColumn("items", F.array_join(F.col("items").cast("array<string>"), "-"))
