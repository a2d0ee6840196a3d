"""Drops lines that many documents share, and says per document which lines stay.

A line is compared by its key: the line without blanks at its ends, A-Z in lower
case. Digests of the keys are range-partitioned together with the documents that
hold them, and sorted so that the document that keeps a line comes first. Each
partition is then read as a stream: a key's first document keeps its lines, the
others lose them. Since the ranges take in the document too, a line that a third
of all documents share is spread over many tasks; what a task can't decide about
its first and last key is settled by a table of two rows a partition.

The result is a bitmap of the lines to keep per document, not the text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.text import BLANKS, slices
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

# Shorter lines (in characters, without blanks at the ends) are never dropped.
MIN_CHARS = 40
# Documents that must share a line before it counts as repeated.
MIN_DOCUMENTS = 5
# Bitmaps of up to this many bytes in all are broadcast to the texts; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def line_digests(text: str | None, min_chars: int = MIN_CHARS) -> dict[bytes, list[int]]:
    """Line numbers of a text by the 128-bit digest of their key."""
    found: dict[bytes, list[int]] = {}
    for n, line in enumerate((text or "").split("\n")):
        if len(line) >= min_chars:
            key = line.strip(BLANKS)
            if len(key) >= min_chars:
                # Lower case of bytes changes A-Z only.
                digest = hashlib.blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()
                found.setdefault(digest, []).append(n)
    return found


def _with_digests(docs: DataFrame, min_chars: int) -> DataFrame:
    """(high, low, doc_id, id_hash, row_key, lines): one row for each key of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in slices(texts):
                found = [line_digests(t, min_chars) for t in texts[start:end]]
                owner = pa.array(np.repeat(np.arange(start, end), [len(f) for f in found]))
                digests = np.frombuffer(b"".join(d for f in found for d in f), dtype=np.int64).reshape(-1, 2)
                ids = batch.select(["doc_id", "id_hash", "row_key"]).take(owner)
                lines = pa.array([at for f in found for at in f.values()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[:, 0]), pa.array(digests[:, 1]), *ids.columns, lines],
                    names=["high", "low", "doc_id", "id_hash", "row_key", "lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("doc_id").alias("id_hash"), row_key(docs).alias("row_key"), "text")
    return keyed.mapInArrow(run, f"high long, low long, doc_id {kind}, id_hash long, row_key long, lines array<int>")


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text; rows equal in both share their bitmap."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _stream(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Reads one sorted partition; passes on the lines to drop, and what is open at its ends.

    A key's documents come with falling doc_id, and all but the first lose the line.
    Rows are passed on as 'drop' or, where the key may go on in another partition, as
    'open'. A 'part' row for the partition's first and last key counts its documents
    here. Only the rows of a key with too few documents so far wait for the next batch.
    """
    def out(rows: pa.Table, state: str, documents: int = 0) -> Iterator[pa.RecordBatch]:
        for batch in rows.to_batches():
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([state] * n), pa.array([documents] * n, pa.int64())],
                                             names=[*batch.schema.names, "state", "documents"])

    first = True  # whether the key read last is the partition's first
    head = None  # first row of that key
    counted, last_id = 0, None  # its documents among the rows passed on, and the last one's id_hash
    waiting = None  # its rows that wait
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        high, low, ids = (rows.column(c).to_numpy() for c in ("high", "low", "id_hash"))
        if head is not None and (head["high"][0].as_py(), head["low"][0].as_py()) != (high[0], low[0]):
            if first:
                yield from out(head, "part", counted)
            first, head, counted = False, None, 0
        new_key = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        new_id = new_key | np.concatenate([[True], ids[1:] != ids[:-1]])
        new_id[0] = counted == 0 or ids[0] != last_id
        starts = np.flatnonzero(new_key)
        key = np.cumsum(new_key) - 1
        seen = np.cumsum(new_id)
        before = seen[starts] - new_id[starts]
        before[0] -= counted
        number = seen - before[key]  # of the document within its key
        size = number[np.append(starts[1:], len(rows)) - 1]
        opened = (key == 0) & first
        if first:
            yield from out(rows.filter(pa.array(opened)), "open")
        yield from out(rows.filter(pa.array(~opened & (number > 1) & (size[key] >= min_documents))), "drop")
        if len(starts) > 1:
            if first:
                yield from out(rows.slice(0, 1) if head is None else head, "part", int(size[0]))
            first, head = False, None
        head = rows.slice(int(starts[-1]), 1) if head is None else head
        if first or size[-1] >= min_documents:
            waiting, counted, last_id = None, int(size[-1]), ids[-1]
        else:
            waiting, counted = rows.slice(int(starts[-1])), 0
    if waiting is not None:
        yield from out(waiting, "open")
        counted = len(waiting.column("id_hash").unique())
    if head is not None:
        yield from out(head, "part", counted)


def _bitmaps(dropped: DataFrame) -> DataFrame:
    """(row_key, drop_map): packed bits of the lines to drop, deflated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for lines in batch.column("lines"):
                at = lines.values.to_numpy()
                bits = np.zeros(int(at.max()) + 1, dtype=np.uint8)
                bits[at] = 1
                maps.append(zlib.compress(np.packbits(bits).tobytes(), 1))
            yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(maps, pa.binary())],
                                             names=["row_key", "drop_map"])

    lines = dropped.groupBy("row_key").agg(F.flatten(F.collect_set("lines")).alias("lines"))
    return lines.mapInArrow(run, "row_key long, drop_map binary")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(row_key, drop_map) of every document that loses lines; all other documents stay whole.

    A line of at least ``min_chars`` characters that at least ``min_documents``
    documents hold stays only in the one with the greatest doc_id, there as often as
    it occurs. ``drop_map`` has a set bit for each line to drop (see ``kept_lines``).
    Null and empty texts lose nothing; a null doc_id counts as the least one; rows
    of equal doc_id count as one document. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    order = ["high", "low", F.col("doc_id").desc_nulls_last()]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = _with_digests(docs, min_chars)
    kind = docs.schema["doc_id"].dataType.simpleString()
    streamed = (keyed.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                .mapInArrow(lambda batches: _stream(batches, min_documents),
                            f"high long, low long, doc_id {kind}, id_hash long, row_key long, lines array<int>, "
                            "state string, documents long").checkpoint())
    # At most two rows a partition, so the broadcast is bounded.
    ends = (streamed.filter("state = 'part'").groupBy("high", "low")
            .agg(F.sum("documents").alias("all_documents"), F.max("doc_id").alias("keeper"))
            .filter(F.col("all_documents") >= min_documents))
    settled = (streamed.filter("state = 'open'").join(F.broadcast(ends), ["high", "low"])
               .filter(~F.col("doc_id").eqNullSafe(F.col("keeper"))))
    dropped = streamed.filter("state = 'drop'").select("row_key", "lines").unionByName(settled.select("row_key", "lines"))
    return _bitmaps(dropped)


def kept_lines(text: str | None, drop_map: bytes | None) -> list[str]:
    """The lines of a text that a bitmap leaves."""
    lines = (text or "").split("\n")
    if drop_map is None:
        return lines
    drop = np.unpackbits(np.frombuffer(zlib.decompress(drop_map), dtype=np.uint8))
    return [line for n, line in enumerate(lines) if n >= len(drop) or not drop[n]]


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with their ``drop_map``, null for documents that stay whole."""
    bitmaps = bitmaps.checkpoint()
    size = bitmaps.agg(F.coalesce(F.sum(F.length("drop_map") + 16), F.lit(0))).first()[0]
    side = bitmaps.withColumnRenamed("row_key", "_row_key")
    if size <= BROADCAST_BYTES:
        side = F.broadcast(side)
    return docs.join(side, row_key(docs) == side["_row_key"], "left").drop("_row_key")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with the text that is left, the number of lines before and of lines dropped.

    Adds n_lines and n_dropped to doc_id and text. A null text has one empty line.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, maps = batch.column("text").to_pylist(), batch.column("drop_map").to_pylist()
            for start, end in slices(texts):
                total, left, kept = [], [], []
                for text, drop_map in zip(texts[start:end], maps[start:end]):
                    lines = kept_lines(text, drop_map)
                    total.append((text or "").count("\n") + 1)
                    left.append(len(lines))
                    kept.append("\n".join(lines))
                total, left = np.array(total), np.array(left)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array(kept, pa.string()),
                     pa.array(total, pa.int64()), pa.array(total - left, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = with_bitmaps(docs.select("doc_id", "text"), keep_bitmaps(docs))
    return marked.mapInArrow(run, f"doc_id {kind}, text string, n_lines long, n_dropped long")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them other documents keep, and a digest of what is left."""
    left = without_repeated_lines(read_input(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
