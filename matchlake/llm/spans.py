"""Spans found in texts: (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def in_order(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by the kind's place in ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def outside(spans: Iterable[Span], taken: Sequence[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``, nor an earlier one of themselves."""
    out: list[Span] = []
    held = sorted((s[1], s[2]) for s in taken)
    at, last = 0, 0
    for span in sorted(spans, key=lambda s: (s[1], s[2])):
        while at < len(held) and held[at][1] <= span[1]:
            at += 1
        free = at == len(held) or held[at][0] >= span[2]
        if free and span[1] >= last:
            out.append(span)
            last = span[2]
    return out


def written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: Sequence[str]) -> Column:
    """The array by start, then by the kind's place in ``kinds``."""
    rank = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), F.array_position(rank, s["kind"]).alias("k"), s.alias("s")))
    return F.transform(F.sort_array(keyed), lambda x: x["s"])


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
