"""Joins documents with similar word shingles by chosen-path splitting.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. Documents with equal sets are one text from the start.
The others are split, RUNS times over, on tokens drawn from a min-hash signature:
all sets of a bucket look at the same randomly chosen place of their signatures
and go to one bucket per value found there, so similar sets tend to stay
together. Buckets split until they are small; then all their pairs are verified
on the full sets. Mutually similar texts do not split, so a large bucket of them,
and what is still large after MAX_DEPTH levels, is verified in blocks, each pair
of blocks a task of its own.

No task emits pairs. A bucket returns each member's number of links and the
smallest member it is connected to, and a pair that meets in several buckets
counts in one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.text import mix64, slices, spaced_words, words_of
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

SHINGLE = 5
SIMILARITY = 0.8

# A pair at the limit meets in one run's first level with chance 0.8, and misses
# all ten with chance 1e-7. Each further level keeps it with chance 0.84, since a
# bucket splits on 1 / SIMILARITY places on average: after four more levels, that
# only buckets over BUCKET texts reach, about 1 pair in 200 is missed.
RUNS = 10
MAX_DEPTH = 4
BUCKET = 1000
PLACES = 64
# Equal places two signatures need before the full sets are compared: four
# standard deviations below what similarity 0.8 gives.
MIN_EQUAL = 38

# Mean similarity of a bucket's pairs from which splitting would only repeat its texts.
ALIKE = 0.5

# Row keys up to this number, 8 bytes each, are sent to all tasks.
BROADCAST_KEYS = 2_000_000

_MASKS = np.random.default_rng(11).integers(1, 1 << 63, size=(2, PLACES), dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[str | None]) -> tuple[list[np.ndarray], list[bytes | None]]:
    """The distinct shingles of each text, hashed to 32 bits, ascending; and the words of a lone shingle.

    A text of fewer words than a shingle has one shingle of all its words. One short
    hash does not tell texts with a single shingle apart, so they come with the full
    hashes of its words.
    """
    words = words_of(texts, spaced_words())
    bound = np.searchsorted(words.text, np.arange(len(texts) + 1))
    run = np.zeros(max(0, len(words.hashes) - SHINGLE + 1), dtype=np.uint64)
    for j in range(SHINGLE):
        run = run * _STEP + words.hashes[j:j + len(run)]
    run = (mix64(run) >> np.uint64(32)).astype(np.uint32)
    out = []
    for a, b in zip(bound[:-1], bound[1:]):
        if b - a >= SHINGLE:
            out.append(np.unique(run[a:b - SHINGLE + 1]))
        else:
            whole = np.array([b - a], dtype=np.uint64)
            for h in words.hashes[a:b]:
                whole = whole * _STEP + h
            out.append((mix64(whole) >> np.uint64(32)).astype(np.uint32) if b > a else np.empty(0, np.uint32))
    return out, [words.hashes[a:min(b, a + SHINGLE)].tobytes() if len(s) == 1 else None
                 for s, a, b in zip(out, bound[:-1], bound[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash values, one row per non-empty set."""
    begin = np.cumsum([0] + [len(s) for s in sets])[:-1]
    flat = np.concatenate(sets).astype(np.uint64)
    out = np.empty((len(sets), PLACES), dtype=np.int32)
    for k in range(PLACES):
        mixed = ((flat ^ _MASKS[0, k]) * _MASKS[1, k]) >> np.uint64(33)
        out[:, k] = np.minimum.reduceat(mixed, begin)
    return out


def _with_sets(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, digest, signature) of every row of ``docs``.

    A text with a lone shingle is only similar to equal ones, so it needs no signature.
    """
    names = ["row_key", "doc_id", "digest", "signature"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for low, high in slices(texts):
                sets, lone = shingle_sets(texts[low:high])
                full = [i for i, s in enumerate(sets) if len(s) > 1]
                found: list[np.ndarray | None] = [None] * len(sets)
                for i, row in zip(full, signatures([sets[i] for i in full]) if full else ()):
                    found[i] = row
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low),
                    pa.array([hashlib.blake2b(one or s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s, one in zip(sets, lone)], pa.binary()),
                    pa.array(found, pa.list_(pa.int32()))], names=names)

    types = [T.LongType(), docs.schema["doc_id"].dataType, T.BinaryType(), T.ArrayType(T.IntegerType())]
    return docs.select(row_key(docs).alias("row_key"), "doc_id", "text").mapInArrow(
        run, T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))


def row_key(docs: DataFrame) -> Column:
    """Identifies a row by its id and text; repeated rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _alike(large: DataFrame) -> DataFrame:
    """Paths of the buckets whose texts are mutually similar, from rows (path, signature).

    Two texts agree at a place with a chance of their similarity. Where a share p of
    a bucket has a value, the mean of random signs given to the values has an
    expected square of the sum of all p * p: the chance that a pair agrees. These
    means are added up in every task before the shuffle, however large a bucket is.
    """
    signs = [F.avg(1 - 2 * F.pmod(F.get("signature", F.lit(k)), F.lit(2))).alias(f"s{k}") for k in range(PLACES)]
    squares = sum((F.col(f"s{k}") * F.col(f"s{k}") for k in range(PLACES)), F.lit(0.0))
    return large.groupBy("path").agg(*signs).filter(squares >= ALIKE * PLACES).select("path")


def buckets(texts: DataFrame) -> DataFrame:
    """(bucket, node, size) for every text (node, signature) that shares a bucket with another one.

    Runs that gather the same texts give the same bucket once.
    """
    place = lambda path, n: F.pmod(F.xxhash64(path, F.lit(n)), F.lit(PLACES)).cast("int")
    step = lambda path, n: F.xxhash64(path, F.lit(n), F.get("signature", place(path, n)))
    children = F.array(step(F.col("path"), 1), step(F.col("path"), 2))
    # A second place is chosen for a share of the buckets, so that a level looks at 1 / SIMILARITY places on average.
    both = F.pmod(F.xxhash64("path", F.lit("both")), F.lit(1000)) < int(1000 * (1 / SIMILARITY - 1))
    level = texts.select("node", F.explode(F.array(*[step(F.lit(r), 0) for r in range(RUNS)])).alias("path"))
    found = None
    for depth in range(MAX_DEPTH + 1):
        sizes = (level.groupBy("path").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark"))
                 .filter("size > 1"))
        level = level.join(sizes, "path").checkpoint()
        ready = level if depth == MAX_DEPTH else level.filter(F.col("size") <= BUCKET)
        ready = ready.select(F.xxhash64("size", "mark").alias("bucket"), "node", "size")
        found = ready if found is None else found.union(ready)
        large = level.filter(F.col("size") > BUCKET)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        alike = _alike(large.join(texts, "node")).checkpoint()
        whole = large.join(alike, "path", "left_semi")
        found = found.union(whole.select(F.xxhash64("size", "mark").alias("bucket"), "node", "size"))
        level = (large.join(alike, "path", "left_anti").select("node", "path").join(texts, "node")
                 .select("node", F.explode(F.when(both, children).otherwise(F.slice(children, 1, 1))).alias("path")).distinct())
    return found.distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """Deals large buckets out to pairs of blocks; small buckets are one block."""
    n = F.ceil(F.col("size") / BUCKET).cast("int")
    own = F.pmod(F.xxhash64("node"), F.greatest(n, F.lit(1))).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "size"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    dense = np.cumsum(count > 1) - 1
    owner, column = owner[shared], dense[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out


def _first_met(table: pa.Table, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs have no smaller bucket in common than this one."""
    met = table.column("buckets").to_pylist()
    width = max(map(len, met))
    places = np.array([sorted(m) + [np.iinfo(np.int64).max] * (width - len(m)) for m in met])
    bucket, first = table.column("bucket")[0].as_py(), np.ones(len(a), dtype=bool)
    for i in range(width):
        smaller = np.flatnonzero(first & (places[a, i] < bucket))
        first[smaller[(places[a[smaller], i][:, None] == places[b[smaller]]).any(1)]] = False
    return first


def _pairs(table: pa.Table, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each marked pair once; for two blocks of a large bucket, only pairs between them."""
    alike = np.triu(alike, 1)
    if table.column("low")[0].as_py() != table.column("high")[0].as_py():
        own = table.column("own").to_numpy()
        alike &= own[:, None] != own[None, :]
    return np.nonzero(alike)


def _promising(table: pa.Table) -> pa.Table:
    """The texts of one bucket that, by signature, may have a link that counts here."""
    signature = np.array(table.column("signature").to_pylist(), dtype=np.int32)
    equal = np.zeros((len(signature),) * 2, dtype=np.uint8)
    for place in signature.T:
        equal += place[:, None] == place[None, :]
    a, b = _pairs(table, equal >= MIN_EQUAL)
    first = _first_met(table, a, b)
    return table.drop_columns(["signature"]).take(np.unique(np.concatenate([a[first], b[first]])))


def _verify(table: pa.Table) -> pa.Table:
    """Links of one bucket's texts, or between two blocks of a large bucket."""
    node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint32) for x in table.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets])
    shared = _overlaps(sets)
    a, b = _pairs(table, shared >= SIMILARITY * (size[:, None] + size[None, :] - shared) - 1e-3)
    first = _first_met(table, a, b)
    links = np.bincount(a[first], copies[b[first]], len(node)) + np.bincount(b[first], copies[a[first]], len(node))
    least = node.copy()
    while True:  # smallest connected member; few rounds, since similar texts are close
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    linked = np.zeros(len(node), dtype=bool)
    linked[a] = linked[b] = True
    return pa.table({"node": node[linked], "least": least[linked], "links": links[linked].astype(np.int64)})


def _shingles_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given texts, read again from the documents.

    While the keys are few they filter the scan; beyond that size the texts are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in slices(texts):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts[low:high])[0]], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), sets], names=["node", "shingles"])

    keys = nodes.select("node").distinct().checkpoint()
    side = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    return (docs.select(row_key(docs).alias("node"), "text").join(side, "node", "left_semi")
            .mapInArrow(run, "node long, shingles binary"))


def connected(edges: DataFrame) -> DataFrame:
    """(node, class): the least node that each one is connected to by rows (node, least)."""
    labels = edges.groupBy("node").agg(F.min("least").alias("class")).checkpoint()
    while True:
        low = edges.join(labels, "node").groupBy("least").agg(F.min("class").alias("low"))
        near = edges.join(low, "least").groupBy("node").agg(F.min("low").alias("low"))
        jump = labels.select(F.col("node").alias("class"), F.col("class").alias("further"))
        moved = (labels.join(near, "node").join(jump, "class", "left")
                 .select("node", F.least("class", "low", "further").alias("new"), "class").checkpoint())
        labels = moved.select("node", F.col("new").alias("class"))
        if moved.filter(F.col("new") < F.col("class")).isEmpty():
            return labels


def classes(docs: DataFrame) -> DataFrame:
    """(row_key, doc_id, keeper, class_id, n_links) for every row of ``docs`` (doc_id, text).

    ``keeper`` is the row key of the one document that stands for its class of
    directly or indirectly linked documents, and ``class_id`` that document's
    doc_id. ``n_links`` counts the documents that this one is linked to, copies
    included. Texts without words are linked to nothing; their keeper is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = _with_sets(docs).checkpoint()
    texts = (rows.filter("digest is not null").groupBy("digest")
             .agg(F.min("row_key").alias("node"), F.min_by("doc_id", "row_key").alias("head_id"), F.count("*").alias("copies"))
             .checkpoint())
    # Repeated rows share a key; dropping all but one needs no further shuffle.
    signed = (rows.filter("signature is not null").select(F.col("row_key").alias("node"), "signature").join(texts.select("node", "copies"), "node")
              .dropDuplicates(["node"]).checkpoint())
    met = buckets(signed).groupBy("node").agg(F.collect_list(F.struct("bucket", "size")).alias("met"))
    each = met.join(signed, "node").select("node", "copies", "signature", F.col("met.bucket").alias("buckets"), F.inline("met"))
    task = ["bucket", "low", "high"]
    chosen = _blocks(each).select("node", "copies", "buckets", "bucket", "own", "low", "high", "signature")
    chosen = chosen.groupBy(*task).applyInArrow(_promising, chosen.drop("signature").schema).checkpoint()
    sets = chosen.join(_shingles_of(docs, chosen), "node").dropDuplicates(["node", *task])
    found = sets.groupBy(*task).applyInArrow(_verify, "node long, least long, links long").checkpoint()
    linked = (found.groupBy("node").agg(F.sum("links").alias("links"))
              .join(connected(found.select("node", "least").distinct()), "node")
              .join(texts.select(F.col("node").alias("class"), F.col("head_id").alias("class_head")), "class"))
    of_text = texts.join(linked, "node", "left").select(
        "digest", F.coalesce("class", "node").alias("keeper"),
        F.when(F.col("class").isNull(), F.col("head_id")).otherwise(F.col("class_head")).alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("row_key", "doc_id", "digest").join(of_text, "digest", "left")
            .select("row_key", "doc_id", "keeper", F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return classes(read_input(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class, and every text without words."""
    gone = classes(docs).filter(F.col("keeper") != F.col("row_key")).select(F.col("row_key").alias("_near_key")).distinct()
    key = row_key(docs)
    kept = docs.withColumn("_near_row", key).join(gone, F.col("_near_row") == F.col("_near_key"), "left_anti")
    # What is left of a class are repeated rows of its keeper.
    return kept.dropDuplicates(["_near_row", "doc_id"]).select(*[docs[c] for c in docs.columns])
