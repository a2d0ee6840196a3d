"""Quality rules: text statistics, fixed base limits and a learned decision list.

The statistics are plain Spark expressions over the whole text. Documents that
fail the base limits are rejected; for the others an ordered list of threshold
rules, learned from quality labels, gives the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import decision_list
from matchlake.llm.text import BLANKS, let, words
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

WINDOW = 8  # words; a window found twice in a text counts as repetition
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("symbol_share", "repeat_share", "dup_line_share", "mean_word_chars")


def repeated_words(found: Column) -> Column:
    """Number of words that lie in a window of WINDOW words occurring twice or more."""
    def spread(windows: Column) -> Column:
        # Equal windows are neighbours after sorting. Each repeated window adds
        # the words up to the next one's start, and no more than its own length.
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(placed, lambda s: F.filter(
            s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda v, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - v, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                              lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return F.when(F.size(hashes) < WINDOW, 0).otherwise(let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(spread(w))))

    return let(F.transform(found, lambda w: F.xxhash64(w)), count)


def statistics(text: Column) -> Column:
    """Struct of STATISTICS (long) of a whole text; null and blank texts have zeros."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return let(words(text), lambda found: F.struct(
        F.size(found).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(found).cast("bigint").alias("n_repeat_words")))


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


def with_features(rows: DataFrame) -> DataFrame:
    """Adds FEATURES, shares that do not depend on a text's length."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return rows.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / words,
        "mean_word_chars": F.col("word_chars") / words,
    })


def learn_rules(scored: DataFrame, labels: DataFrame) -> list[list[decision_list.Test]]:
    """Rules for low quality, from the labelled documents that pass the base limits.

    ``scored`` has doc_id and STATISTICS; ``labels`` doc_id and quality (1 good,
    0 bad; null is no label). A document labelled both ways counts once for each.
    """
    known = labels.filter("quality is not null").select("doc_id", (F.col("quality") == 0).alias("positive")).distinct()
    rows = (with_features(scored.filter(~base_failed()).join(known, "doc_id"))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3))))
    return decision_list.learn(rows, FEATURES)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, STATISTICS, base_failed, rule and kept for every row of ``docs``.

    ``rule`` is the learned rule that rejects a document, 0 if none does.
    Without labels only the base limits apply.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    scored = docs.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    return _verdict(scored, learn_rules(scored, labels)).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "rule")


def _verdict(scored: DataFrame, rules) -> DataFrame:
    failed = base_failed()
    return with_features(scored).withColumns({
        "base_failed": failed, "rule": decision_list.first_match(rules)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judged(read_input(spark, folder, "documents"), read_input(spark, folder, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the base limits and the learned rules keep."""
    ensure_checkpoint_dir(docs.sparkSession)
    scored = docs.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    rules = learn_rules(scored, labels)
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), statistics(F.col("text")).alias("s"))
    return _verdict(row.select("row", "s.*"), rules).filter("kept").select("row.*")
