"""Finds benchmark passages inside documents with a prefix-filtered set join.

An item is cut into windows of ten consecutive words. A window can only occur
where all of its shingles occur, so it is enough to join on one of them, and the
rarest in the corpus gives the fewest candidates. A candidate's place in the
document follows from the shingle's place in the window; the window has to fit
into the document there, and its words are then compared one by one.

The documents are never shuffled. The benchmark, the stated query set, goes to
the tasks in parts of bounded size; more parts mean more stages in one pass over
the documents, not larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.text import alphanumeric_words, mix64, slices, words_of
from matchlake.sources.landed import read_input

WINDOW = 10
SHINGLE = 3
# Words of benchmark text in one part; its index takes about 150 bytes a word.
PART_WORDS = 500_000

FOUND = "_found"
FOUND_TYPE = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words, at the place of the first."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, np.uint64(width))
    for j in range(width):
        out = out * _STEP + hashes[j:j + n]
    return mix64(out)


class _Lookup:
    """Positions of 64-bit keys in a sorted table; a bit table turns most misses away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.bits = np.zeros(1 << 20, dtype=bool)
        self.bits[self.keys >> np.uint64(44)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(indices of the values that are present, their rows in the table)."""
        if not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(self.bits[values >> np.uint64(44)])
        row = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        same = self.keys[row] == values[at]
        return at[same], row[same]


class Windows:
    """The distinct windows of some items, and which items have them."""

    def __init__(self, ids: list[str | None], texts: list[str | None]):
        found = words_of(texts, alphanumeric_words())
        bound = np.searchsorted(found.text, np.arange(len(texts) + 1))
        known: dict[bytes, int] = {}
        self.items: list[set[str]] = []
        for i, item in enumerate(ids):
            own = found.hashes[bound[i]:bound[i + 1]]
            width = min(WINDOW, len(own))
            for at in range(len(own) - width + 1 if width else 0):
                place = known.setdefault(own[at:at + width].tobytes(), len(known))
                if place == len(self.items):
                    self.items.append(set())
                if item is not None:
                    self.items[place].add(item)
        self.size = np.array([len(k) // 8 for k in known], dtype=np.int64)
        self.words = np.zeros((len(known), WINDOW), dtype=np.uint64)
        for row, key in enumerate(known):
            self.words[row, :len(key) // 8] = np.frombuffer(key, dtype=np.uint64)
        self.width = np.minimum(self.size, SHINGLE)

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(shingle, its window, its offset there) for all windows."""
        parts = []
        for row in range(len(self.size)):
            own = _shingles(self.words[row, :self.size[row]], int(self.width[row]))
            parts.append((own, np.full(len(own), row), np.arange(len(own))))
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2)

    def index(self, frequency: dict[int, int]) -> None:
        """Keeps each window's rarest shingle, the prefix that the join needs."""
        shingle, window, offset = self.shingles()
        counts = np.array([frequency.get(int(s), 0) for s in shingle], dtype=np.int64)
        order = np.lexsort((shingle, counts, window))
        first = order[np.unique(window[order], return_index=True)[1]]
        first = first[np.argsort(shingle[first], kind="stable")]
        self.lookup = _Lookup(shingle[first])
        self.begin = np.searchsorted(shingle[first], self.lookup.keys)
        self.many = np.diff(np.append(self.begin, len(first)))
        self.window, self.offset = window[first], offset[first]

    def occurrences(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every place where a window occurs."""
        starts, windows = [], []
        for width in np.unique(self.width):
            at, row = self.lookup.find(_shingles(hashes, int(width)))
            many = self.many[row]
            entry = np.repeat(self.begin[row] - np.cumsum(many) + many, many) + np.arange(many.sum())
            window = self.window[entry]
            start = np.repeat(at, many) - self.offset[entry]
            end = start + self.size[window]
            fits = (start >= 0) & (end <= len(hashes)) & (self.width[window] == width)
            start, window = start[fits], window[fits]
            same = text[start] == text[start + self.size[window] - 1]
            for j in range(WINDOW):
                place = np.minimum(start + j, len(hashes) - 1)
                same &= (j >= self.size[window]) | (hashes[place] == self.words[window, j])
            starts.append(start[same])
            windows.append(window[same])
        if not starts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(starts), np.concatenate(windows)


def _parts(benchmark: DataFrame) -> Iterator[Windows]:
    """The benchmark in parts of about PART_WORDS words, one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 5 + 1
        if size >= PART_WORDS:
            yield Windows(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Windows(ids, texts)


def _frequencies(docs: DataFrame, part: Windows) -> dict[int, int]:
    """How often each shingle of the part occurs in all documents."""
    lookup = _Lookup(part.shingles()[0])
    widths = [int(w) for w in np.unique(part.width)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lookup.keys), dtype=np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in slices(texts):
                hashes = words_of(texts[low:high], alphanumeric_words()).hashes
                for width in widths:
                    total += np.bincount(lookup.find(_shingles(hashes, width))[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["row", "n"])

    counts = docs.select("text").mapInArrow(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n"))
    return {int(lookup.keys[r["row"]]): r["n"] for r in counts.toLocalIterator()}


def with_found(docs: DataFrame, benchmark: DataFrame, column: str = FOUND) -> DataFrame:
    """``docs`` with a struct ``column`` (n_words, n_hit, spans, items).

    ``spans`` has start and end (exclusive) of every run of hit words, flat and
    ascending; ``items`` the distinct ids of items found. Items without words
    match nothing, and words of items without an id are hit but not listed.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(column, FOUND_TYPE)])
    out = docs.withColumn(column, F.lit(None).cast(FOUND_TYPE))
    parts = list(_indexed(docs, benchmark)) or [None]
    for part in parts:
        out = out.mapInArrow(_scan(docs.sparkSession, part, docs.columns.index("text")), schema)
    return out


def _indexed(docs: DataFrame, benchmark: DataFrame) -> Iterator[Windows]:
    for part in _parts(benchmark):
        if len(part.size):
            part.index(_frequencies(docs, part))
            yield part


def _scan(spark: SparkSession, part: Windows | None, text_at: int):
    """A pass over the documents that adds one part's hits to the last column."""
    shared = spark.sparkContext.broadcast(part)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            texts, before = batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            found = []
            for low, high in slices(texts):
                found += _find(index, texts[low:high], before[low:high])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, type=_ARROW_FOUND)], schema=pa.schema(
                [*list(batch.schema)[:-1], pa.field(batch.schema.names[-1], _ARROW_FOUND)]))

    return scan


_ARROW_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def _find(index: Windows | None, texts: list[str | None], before: list[dict | None]) -> list[dict]:
    found = words_of(texts, alphanumeric_words())
    bound = np.searchsorted(found.text, np.arange(len(texts) + 1))
    start, window = index.occurrences(found.hashes, found.text) if index else (np.empty(0, np.int64),) * 2
    change = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    if len(start):
        np.add.at(change, start, 1)
        np.add.at(change, start + index.size[window], -1)
    items: list[set[str]] = [set() for _ in texts]
    for text, place in {(int(a), int(b)) for a, b in zip(found.text[start], window)}:
        items[text] |= index.items[place]
    for i, old in enumerate(before):
        if old:
            items[i] |= set(old["items"])
            np.add.at(change, bound[i] + np.array(old["spans"][0::2], dtype=np.int64), 1)
            np.add.at(change, bound[i] + np.array(old["spans"][1::2], dtype=np.int64), -1)
    hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    out = []
    for i in range(len(texts)):
        own = hit[bound[i] + 1:bound[i + 1] + 1]
        spans = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]))) if own.any() else np.empty(0, np.int64)
        out.append({"n_words": len(own), "n_hit": int(own.sum()), "spans": spans.tolist(), "items": sorted(items[i])})
    return out


def listed_digest(items: Column) -> Column:
    """SHA-256 of the ids in string order, joined by commas."""
    return F.sha2(F.array_join(F.sort_array(items), ","), 256)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items found."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    rows = with_found(docs, read_input(spark, folder, "benchmark")).select("doc_id", f"{FOUND}.*")
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       listed_digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    column = FOUND
    while column in docs.columns:
        column += "_"
    return with_found(docs, benchmark, column).filter(F.col(column)["n_hit"] == 0).drop(column)
