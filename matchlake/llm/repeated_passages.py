"""Finds passages that several documents share, by content-defined chunking.

A gear hash rolls over the words of a text; a chunk ends where it falls below a
limit. Since the hash sees only the last few words, an insertion shifts no cut
but those next to it, and a shared passage falls into the same chunks in every
document. Single chunks are short enough to be common phrases, so windows of
consecutive chunks, each as long as the shortest passage, are compared by digest.
A run of windows that one other document holds too is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.text import mix64, slices, spaced_words, words_of
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

# Words the gear hash sees; a chunk's digest takes in as many before it, less one.
REACH = 4
# One cut in so many words on average.
MEAN_WORDS = 4
# Longest chunk; matters for one word repeated over and over, where the gear hash rests.
MAX_WORDS = 32
# A passage's first and last few words can lie in chunks that reach beyond it, so
# shared passages of over 50 words show as runs of at least this length.
MIN_WORDS = 16
# One row in so many is looked at to find very common windows.
SAMPLED = 32


def chunks(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words, digest) of all chunks, in reading order."""
    words = words_of(texts, spaced_words(), lower=False)
    n = len(words.hashes)
    begin = np.searchsorted(words.text, np.arange(len(texts)))
    place = np.arange(n) - begin[words.text]  # word number within its text
    gear = np.zeros(n, dtype=np.uint64)
    for back in range(REACH):
        gear[back:] += np.where(place[back:] >= back, words.hashes[:n - back] << np.uint64(back), np.uint64(0))
    cut = mix64(gear) < np.uint64((1 << 64) // MEAN_WORDS)
    last = np.concatenate([words.text[1:] != words.text[:-1], [True]])[:n]
    end = np.flatnonzero(cut | last) + 1
    start = np.concatenate([[0], end[:-1]])[:len(end)]
    pieces = -(-(end - start) // MAX_WORDS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, end = np.repeat(start, pieces) + nth * MAX_WORDS, np.repeat(end, pieces)
    end = np.minimum(end, start + MAX_WORDS)
    # Sum of position-weighted hashes from the context's first word to the chunk's end.
    low = np.maximum(start - (REACH - 1), start - place[start]) if n else start
    size = end - low
    owner = np.repeat(np.arange(len(end)), size)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    mixed = mix64(words.hashes[low[owner] + inner] + (inner.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    digest = np.add.reduceat(mixed, np.cumsum(size) - size) if n else np.empty(0, np.uint64)
    return words.text[start], place[start], end - start, mix64(digest)


def windows(texts: list[str | None], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, word after the last, digest) of the shortest runs of chunks with ``min_words`` words.

    One begins at every chunk that enough words follow; one more per text reaches its end.
    """
    text, first, size, digest = chunks(texts)
    n = len(text)
    words = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    begin, limit = np.arange(n), np.searchsorted(text, text, side="right")
    end = np.searchsorted(words, words[:-1] + min_words)
    fits = end <= limit
    begin, end, limit = begin[fits], end[fits], limit[fits]
    last = np.concatenate([limit[1:] != limit[:-1], [True]])[:len(begin)]
    more = np.flatnonzero(last & (end < limit))
    begin, end = np.insert(begin, more + 1, begin[more]), np.insert(end, more + 1, limit[more])
    # Polynomial hash of the chunks' digests, from one running sum.
    base = 0x9E3779B97F4A7C15
    up = np.cumprod(np.full(n, base, dtype=np.uint64))
    down = np.cumprod(np.full(n, pow(base, -1, 1 << 64), dtype=np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digest * up, dtype=np.uint64)])
    mixed = mix64((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))
    return text[begin], first[begin], first[begin] + words[end] - words[begin], mixed


def _with_windows(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for low, high in slices(texts):
                text, first, until, digest = windows(texts[low:high], min_words)
                begin = pa.array(np.searchsorted(text, np.arange(high - low + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                    pa.ListArray.from_arrays(begin, pa.array(digest.view(np.int64))),
                    pa.ListArray.from_arrays(begin, pa.array(first, pa.int32())),
                    pa.ListArray.from_arrays(begin, pa.array(until, pa.int32()))],
                    names=["row", "doc_id", "digest", "first", "until"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(run, f"row long, doc_id {kind}, digest array<long>, first array<int>, until array<int>"))


def _shared(rows: DataFrame) -> DataFrame:
    """(row, n, first_doc_id, other) of the windows that two or more rows hold.

    Windows are dealt out by digest once, and each group's ids are read where it lies.
    A very common window would be one large group. So windows that hold over a
    thousandth of a sample, fewer than a thousand, are counted in every task first;
    their counts are broadcast and their rows dealt out further. The sample only
    decides the way a window goes.
    """
    each = rows.select("row", "doc_id", F.posexplode("digest").alias("n", "digest"))
    sample = rows.filter(F.pmod(F.xxhash64("row"), F.lit(SAMPLED)) == 0).select(F.explode("digest").alias("digest"))
    counts = sample.groupBy("digest").agg(F.count(F.lit(1)).alias("held")).filter("held > 1").checkpoint()
    all_held = counts.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    common = [r["digest"] for r in counts.filter(F.col("held") > all_held / 1000).select("digest").collect()]
    held = {"least": F.min("row"), "most": F.max("row"), "first_doc_id": F.min("doc_id"), "last_doc_id": F.max("doc_id")}

    totals = each.filter(F.col("digest").isin(common)).groupBy("digest").agg(F.struct(*[of.alias(name) for name, of in held.items()]).alias("all"))
    part = F.when(F.col("all").isNotNull(), F.pmod(F.xxhash64("row"), F.lit(1000))).otherwise(0)
    group = Window.partitionBy("digest", "part")
    dealt = each.join(F.broadcast(totals), "digest", "left").withColumn("part", part)
    dealt = dealt.withColumn("here", F.struct(*[of.over(group).alias(name) for name, of in held.items()]))
    return (dealt.select("row", "doc_id", "n", F.coalesce("all", "here").alias("held")).select("row", "doc_id", "n", "held.*")
            .filter("least < most").select("row", "n", "first_doc_id", F.when(
                F.col("doc_id") == F.col("first_doc_id"), F.col("last_doc_id")).otherwise(F.col("first_doc_id")).alias("other")))


def passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, first_word, n_words, first_doc_id) of every passage that another row holds too.

    ``first_doc_id`` is the least id among the documents that hold the passage;
    where it equals doc_id, this is the copy to keep; of repeated rows with that id,
    each is. A passage ends where that document, or for the copy to keep the one it is
    compared with, changes, so neighbouring passages can overlap. Copies of whole
    documents are passages as well. Null and empty texts have none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _with_windows(docs, min_words).checkpoint()
    same = ["row", "first_doc_id", "other"]
    runs = (_shared(rows).withColumn("run", F.col("n") - F.row_number().over(Window.partitionBy(*same).orderBy("n")))
            .groupBy(*same, "run").agg(F.min("n").alias("a"), F.max("n").alias("b")))
    first = F.get("first", F.col("a"))
    return runs.join(rows.drop("digest"), "row").select(
        "doc_id", first.cast("bigint").alias("first_word"),
        (F.get("until", F.col("b")) - first).cast("bigint").alias("n_words"), "first_doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that occur in more than one of them."""
    return passages(read_input(spark, folder, "documents"))
