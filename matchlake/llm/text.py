"""Words and word hashes of text batches, as flat numpy arrays, and shared column helpers.

A batch of texts becomes one byte buffer. Word borders come from a byte table,
and every word gets a 64-bit polynomial hash of its bytes from one running sum,
so the cost per byte is a few vector operations and no Python object is made
per word. Lookups whose places are always in range use the mode "clip", which numpy
runs about twice as fast as its default.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"

# Bytes of text handled at once inside a task; bounds the working arrays.
CHUNK_BYTES = 1 << 20
# Bytes hashed at once; the working arrays stay in the processor's cache.
HASH_BYTES = 1 << 15

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INV = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)


def spaced_words() -> np.ndarray:
    """Byte table of words that end at white space only."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in BLANKS]] = False
    return table


def alphanumeric_words() -> np.ndarray:
    """Byte table of words made of digits, ASCII letters and any non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


class Words(NamedTuple):
    """Words in reading order: hash, index of their text, and byte range in ``data``."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, dtype=np.uint64)
    up = np.concatenate([one, np.cumprod(np.full(n, _BASE))])
    down = np.concatenate([one, np.cumprod(np.full(n, _BASE_INV))])
    return up, down


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for ascending, non-overlapping spans, in bounded blocks."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, low + HASH_BYTES, side="right")))
        high = int(end[to - 1])
        up, down = _powers(max(HASH_BYTES, 1 << (high - low).bit_length()))
        run = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE.take(data[low:high], mode="clip") * up[: high - low], out=run[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (run.take(e, mode="clip") - run.take(s, mode="clip")) * down.take(s, mode="clip") + (e - s).astype(np.uint64)
        at = to
    return mix64(out)


def words_of(texts: Sequence[str | None], table: np.ndarray, lower: bool = True) -> Words:
    """The words of every text (null: none); ``lower`` maps A-Z to a-z first."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join(coded) + b"\n"
    if lower:
        joined = joined.lower()
    inside = np.frombuffer(b"\0" + joined.translate(table.tobytes()), dtype=bool)
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[0::2], edge[1::2]
    begins = np.cumsum([0] + [len(c) + 1 for c in coded])
    text = np.repeat(np.arange(len(coded)), np.diff(np.searchsorted(start, begins)))
    data = np.frombuffer(joined, dtype=np.uint8)
    return Words(_span_hashes(data, start, end), text, start, end, data)


def runs(sizes: Sequence[int], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a sequence into runs whose sizes add up to about ``limit``; a single item may be larger."""
    low = total = 0
    for i, size in enumerate(sizes):
        if i > low and total + size > limit:
            yield low, i
            low, total = i, 0
        total += size
    if low < len(sizes):
        yield low, len(sizes)


def slices(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a batch into runs of texts of about ``limit`` characters; a text is never cut."""
    return runs([len(t or "") for t in texts], limit)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluates ``value`` once per row and hands it to ``body``."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text as an array (null: none).

    Splitting at a single plain character is several times faster in Spark than
    at a pattern, so every kind of white space becomes a blank first.
    """
    plain = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        plain = F.replace(plain, F.lit(blank), F.lit(BLANKS[0]))
    return F.filter(F.split(plain, BLANKS[0]), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.size(words(text)).cast("bigint")
