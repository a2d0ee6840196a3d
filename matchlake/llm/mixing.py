"""Mixes corpus sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order. A document's virtual
finish time is its source's running size divided by the source's target, so at
virtual time ``v`` each source has been served ``v`` times its target. Copies
are range-sorted by finish time over the whole corpus and the queue is cut where
the budget is used up.

Since the order inside a source is that of a row's shuffle key, the cut is one
key per source and pass: ``choose_cuts`` returns that small table, and
``copies_taken`` applies it to any documents without moving their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.text import BLANKS, word_count
from matchlake.operators.sequence import running_total
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

# Weights of the sources in code-point order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_RATIO = 1.5
MAX_PASSES = 2
# Sources up to this number are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def shuffle_key(doc_id: Column, text: Column, seed: int = 0) -> Column:
    """A row's place in its source's shuffled queue; the same in every run."""
    return F.xxhash64(doc_id, text, F.lit(seed))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   budget_ratio: float = BUDGET_RATIO, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The budget, ``budget_ratio`` times all sizes, is shared by weight. No target
    exceeds ``max_passes`` times its source's size; what is cut off is shared
    again by weight among the rest. Sources without words get 0. The windows
    run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    per = (per.withColumn("_weight", F.get(cycle, (F.row_number().over(named) - 1) % len(weights)))
           .withColumn("_cap", F.col("source_size") * F.lit(float(max_passes)))
           .withColumn("_fill", F.col("_cap") / F.col("_weight")))
    # Sources reach their caps in the order of cap / weight. The level that all
    # others end at is the first one that fits below the next cap.
    filled = Window.orderBy("_fill", F.col("source").isNull(), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_ratio))
    per = (per.withColumn("_level", (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
                          / F.sum("_weight").over(rest))
           .withColumn("_level", F.when(F.col("_level") <= F.col("_fill"), F.col("_level"))))
    level = F.max("_level").over(everything)  # later ones are lower
    return per.select("source", "source_size",
                      F.least(F.col("_cap"), F.coalesce(level * F.col("_weight"), F.col("_cap"))).alias("target"))


def choose_cuts(sized: DataFrame, targets: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """``targets`` with ``cuts``: per pass, the last shuffle key that the mix takes.

    ``sized`` has a row (source, key, size) for each document.
    """
    queue = running_total(sized.filter("size > 0"), ["source"], ["key"], out="_served", value="size")
    queue = _with_source(queue, targets).filter("target > 0")
    copies = (queue.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
              .select("source", "key", "size", "_pass",
                      ((F.col("_pass") * F.col("source_size") + F.col("_served")) / F.col("target")).alias("finish")))
    ordered = running_total(copies, [], ["finish", "source", "key"], out="_used", value="size")
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    taken = (ordered.filter(F.col("_used") <= F.lit(budget + 0.5))
             .groupBy("source", "_pass").agg(F.max("key").alias("_key"))
             .groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("_pass", "_key"))).alias("cuts")))
    t, c = targets.alias("t"), taken.alias("c")
    return (t.join(c, F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select("t.*", "c.cuts").checkpoint())


def copies_taken(key: Column, cuts: Column, max_passes: int = MAX_PASSES) -> Column:
    """How many times the mix takes the document with this shuffle key."""
    total = F.lit(0)
    for n in range(max_passes):
        total = total + F.when(key <= F.element_at(cuts, F.lit(n)), 1).otherwise(0)
    return total


def _with_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Adds the columns of a source's row; null is a source like any other."""
    side = per_source.withColumnRenamed("source", "_source")
    if per_source.count() <= BROADCAST_SOURCES:
        side = F.broadcast(side)
    return rows.join(side, rows["source"].eqNullSafe(side["_source"]), "left").drop("_source")


def mix(docs: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(sized documents, cuts per source) of a mix of all ``docs`` (doc_id, text, source).

    Documents without words are never taken. Repeated rows share a key and are
    taken together. An empty table gives an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", shuffle_key(F.col("doc_id"), F.col("text"), seed).alias("key"),
                        word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized).checkpoint()
    return sized, choose_cuts(sized.select("source", "key", "size"), targets)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns doc_id, source, size, source_size, target and taken.
    """
    sized, cuts = mix(read_input(spark, folder, "documents"))
    rows = _with_source(sized, cuts)
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * copies_taken(F.col("key"), F.col("cuts"))).cast("bigint").alias("taken"), "source")


def mixed_corpus(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    _, cuts = mix(docs, seed)
    side = cuts.select(F.col("source").alias("_mix_source"), F.col("cuts").alias("_mix_cuts"))
    if cuts.count() <= BROADCAST_SOURCES:
        side = F.broadcast(side)
    times = copies_taken(shuffle_key(docs["doc_id"], docs["text"], seed), F.col("_mix_cuts"))
    return (docs.filter(F.btrim(docs["text"], F.lit(BLANKS)) != "")
            .join(side, docs["source"].eqNullSafe(side["_mix_source"]), "inner")
            .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*[docs[c] for c in docs.columns]))
