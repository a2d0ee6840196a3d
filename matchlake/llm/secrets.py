"""Finds credentials and tells examples from live ones by who uses them.

Fixed patterns mark key assignments, access-key ids and long hexadecimal
strings. Wider patterns propose further candidates. A value that appears under
many owners or in many repositories is a copied example or placeholder; one that
stays with its owner in a few places looks like a live credential. Owners and repositories are counted over the whole
corpus by the value's hash, so no value itself crosses the network.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.spans import Span, count_of, in_order, ordered, outside, written
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

KINDS = ("assign", "access", "hex")

# A value with more owners than this is taken for a widely copied example.
MAX_OWNERS = 2
# So is one in more repositories than this, even if they all have the same owner.
MAX_REPOSITORIES = 10
# Bits per character below which a proposed value is no random credential.
MIN_ENTROPY = 3.0

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Wider patterns: longer key names, vendors' token prefixes, upper-case digests.
_WIDER = (
    ("assign", re.compile(r"""(?:secret|access|private|auth|client|encryption)[_-]?(?:access[_-]?)?(?:key|secret|token|pass(?:word|phrase)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{16,})""", re.I | re.A)),
    ("access", re.compile(r"(ASIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{16,}|AIza[A-Za-z0-9_-]{35})")),
    ("hex", re.compile(r"(?<![A-Za-z0-9])((?=[A-F]*[0-9])(?=[0-9]*[A-F])[0-9A-F]{32,})(?![A-Za-z0-9])")),
)


def _found(text: str) -> list[tuple[Span, str]]:
    """Matches of the fixed patterns with their values."""
    out = []
    if ":" in text or "=" in text:
        out += [(("assign", m.start(), m.end()), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        out += [(("access", m.start(), m.end()), m[0]) for m in _ACCESS.finditer(text)]
    return out + [(("hex", m.start(), m.end()), m[0]) for m in _HEX.finditer(text)]


def pattern_spans(text: str | None) -> list[Span]:
    """Matches of the fixed patterns in the whole text, in order."""
    return in_order((s for s, _ in _found(text or "")), KINDS)


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _digest(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)


def candidates(text: str | None) -> list[dict]:
    """Fixed matches and, where those leave room, proposals of the wider patterns."""
    text = text or ""
    sure = _found(text)
    wide = {}
    for kind, pattern in _WIDER:
        if kind != "assign" or ":" in text or "=" in text:
            wide |= {(kind, m.start(), m.end()): m[1] for m in pattern.finditer(text) if _entropy(m[1]) >= MIN_ENTROPY}
    free = outside(wide, [s for s, _ in sure])
    return [{"kind": k, "start": a, "end": b, "value": _digest(v), "open": new}
            for new, group in ((False, sure), (True, [(s, wide[s]) for s in free])) for (k, a, b), v in group]


_CANDIDATE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("open", pa.bool_())])
_CANDIDATES = "array<struct<kind:string,start:int,end:int,value:bigint,open:boolean>>"


def ownership(found: DataFrame) -> DataFrame:
    """(value, owners, repositories) from rows of (value, owner, repository).

    Both are exact counts of distinct values; nulls do not count. Repeated rows are
    reduced in each task, so a value that fills a large part of the corpus is small
    before its rows meet.
    """
    return found.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans, n_live) for rows of (doc_id, text, source).

    A document's source is the owner. Its text is the repository, so copies of one
    text count once. ``spans`` adds the proposals whose value stays with few owners
    and repositories to the fixed matches; ``n_live`` counts all values that do. A
    null source is no owner. Null texts have no spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = pa.array([candidates(t) for t in batch.column(3).to_pylist()], type=pa.list_(_CANDIDATE))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], got], names=["doc_id", "source", "repository", "found"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["source"], T.StructField("repository", T.LongType()),
                           T.StructField("found", T._parse_datatype_string(_CANDIDATES))])
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("repository"), "text").mapInArrow(scan, schema)
    # The row number is kept with the rows, so later steps see the same one.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    each = rows.filter(F.size("found") > 0).select("row", F.col("source").alias("owner"), "repository", F.explode("found").alias("f"))
    few = ownership(each.select("f.value", "owner", "repository")).filter(
        (F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES))
    live = (each.select("row", "f", F.col("f.value").alias("value")).join(few, "value")
            .groupBy("row").agg(F.collect_list("f").alias("live")))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast(_CANDIDATES)
    rows = rows.join(live, "row", "left").withColumn("live", F.coalesce("live", none))
    base = F.filter("found", lambda s: ~s["open"])
    added = F.filter("live", lambda s: s["open"])
    return rows.select("doc_id", ordered(plain(base), KINDS).alias("base"),
                       ordered(plain(F.concat(base, added)), KINDS).alias("spans"), F.size("live").cast("bigint").alias("n_live"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: matches of each kind, their digest, all spans, and how many look live."""
    rows = find(read_input(spark, folder, "documents"))
    return rows.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
                       F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), "n_live")
