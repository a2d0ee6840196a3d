"""Parquet warehouse tables kept as numbered, committed segments.

Parquet has no MERGE or UPDATE, and overwriting a path that the same plan reads
would destroy its input. So a table is a folder of segments,
``segment=<number>-<kind>-<token>``, where the kind is

* ``base``: a full snapshot that replaces every earlier segment;
* ``delta``: rows appended on top of the latest earlier base.

Rows with a ``_bucket`` column are written partitioned by it, and a read that
names buckets opens only their files.

Tables whose rows carry a ``_rev`` column (the number of the write that made
the row) are merge-on-read: a write appends only the rows of the keys it
changes, and a read keeps the row with the greatest ``_rev`` per key. A single
live base needs no resolution, and compaction folds the deltas back into one.

A segment counts once its ``_SUCCESS`` marker exists; readers ignore the rest,
so a crashed write is invisible. Segment numbers give the order. A writer that
finds a committed segment with its number already present keeps that one, which
makes replaying a numbered batch (a streaming epoch) a no-op. Nothing is ever
deleted; ``superseded`` lists what no read opens any more. Paths go through
Hadoop's FileSystem, so any cluster store works.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.exprs import match_bucket, player_bucket
from matchlake.schemas import REVISION, STORED_SCHEMAS, TABLES

# Partition column of tables that are read by bucket.
BUCKET = "_bucket"

_BUCKETED = {
    "players": lambda: player_bucket("puuid"),
    "matches": lambda: match_bucket("matchid"),
    "match_participants": lambda: match_bucket("matchid"),
    "participant_items": lambda: match_bucket("participantid"),
}

_SEGMENT = re.compile(r"^segment=(\d{12})-(base|delta)-([0-9a-f]+)$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.arranged: set[str] = set()  # tables to which rows are appended without a shuffle, as in ``replace``
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _segments(self, name: str) -> list[tuple[int, str, str]]:
        """Committed segments of a table as (number, kind, path), one per number, in order."""
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found: dict[int, tuple[int, str, str]] = {}
        for st in self._fs.listStatus(folder):
            m = _SEGMENT.match(st.getPath().getName())
            if not m or not self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                continue
            n = int(m.group(1))
            path = st.getPath().toString()
            if n not in found or path < found[n][2]:
                found[n] = (n, m.group(2), path)
        return [found[n] for n in sorted(found)]

    def exists(self, name: str) -> bool:
        return bool(self._segments(name))

    def _live(self, name: str, before: int | None = None) -> list[str]:
        """Paths of the latest base and the deltas after it."""
        segs = [s for s in self._segments(name) if before is None or s[0] < before]
        last_base = max((i for i, s in enumerate(segs) if s[1] == "base"), default=0)
        return [path for _, _, path in segs[last_base:]]

    def read(self, name: str, schema: T.StructType | str | None = None, before: int | None = None,
             buckets: Collection[int] | None = None) -> DataFrame:
        """The table as of its latest committed segments (only those numbered below ``before``).

        With ``buckets``, only the rows of those.
        """
        return self._rows(name, schema, before, buckets).drop(BUCKET)

    def _rows(self, name: str, schema: T.StructType | str | None, before: int | None,
              buckets: Collection[int] | None = None) -> DataFrame:
        live = self._live(name, before)
        schema = schema or STORED_SCHEMAS.get(name)
        if not live:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed segment under {self.root}")
            return self.spark.createDataFrame([], schema).limit(0)  # the limit tells the optimizer that it is empty
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*live).drop("segment")
        if buckets is not None and BUCKET in df.columns:
            df = df.filter(F.col(BUCKET).isin(list(buckets)))
        if REVISION in df.columns and name in TABLES and len(live) > 1:
            w = Window.partitionBy(*TABLES[name].key).orderBy(F.col(REVISION).desc())
            df = df.withColumn("_latest", F.row_number().over(w)).filter("_latest = 1").drop("_latest")
        return df

    def superseded(self, name: str) -> list[str]:
        """Committed segments that no read opens any more, for their owner to delete."""
        live = set(self._live(name))
        return [path for _, _, path in self._segments(name) if path not in live]

    def next_number(self, name: str) -> int:
        segs = self._segments(name)
        return segs[-1][0] + 1 if segs else 0

    def _write(self, name: str, df: DataFrame, kind: str, number: int | None, arranged: bool = False) -> int:
        if number is None:
            number = self.next_number(name)
        if any(n == number for n, _, _ in self._segments(name)):
            return number
        path = f"{self.root}/{name}/segment={number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        if name in _BUCKETED:
            df = df.withColumn(BUCKET, _BUCKETED[name]())
        if BUCKET in df.columns:
            # Few files a bucket, while a large bucket is still written by many tasks.
            (df if arranged else df.hint("rebalance", BUCKET)).write.partitionBy(BUCKET).parquet(path)
        else:
            df.write.parquet(path)
        return number

    def replace(self, name: str, df: DataFrame, number: int | None = None, arranged: bool = False) -> int:
        """Writes a full snapshot of the table; returns its segment number.

        ``arranged`` rows have few buckets in each partition already and are not shuffled.
        """
        return self._write(name, df, "base", number, arranged)

    def append(self, name: str, df: DataFrame, number: int | None = None) -> int:
        """Appends rows as a new segment; returns its segment number."""
        return self._write(name, df, "delta", number, name in self.arranged)

    def count(self, name: str) -> int:
        return self.read(name).count()

    def live_segments(self, name: str, before: int | None = None) -> int:
        """Segments a read would open."""
        return len(self._live(name, before))

    def compact(self, name: str, schema: T.StructType | str | None = None, number: int | None = None) -> None:
        """Rewrites a table as one base; a maintenance call that no job makes by itself.

        With ``number`` the base is numbered just below it and holds everything
        before it, so a numbered batch can compact before it appends.
        """
        before = None if number is None else number - 1
        self.replace(name, self._rows(name, schema, before), before)
