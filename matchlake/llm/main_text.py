"""Extracts the main text of web pages from streamed parser events.

The parser turns a page into lines, one per block of text, each with the number
of tags it took. The text-to-tag ratio is high in running text and low in menus
and link lists. Smoothed over neighbouring lines with a Gaussian and split into
two clusters by a threshold, it tells which article or main element holds the
content; all of that element's lines are kept, short ones too. Elements that
never belong to an article, such as adverts or comments, are left out on the way.

Names such as "sidebar" or "header" stand on page parts, but also on wrappers around
a whole page ("has-sidebar"). So lines below them are only flagged, and where most of
the running text is flagged, the name was a wrapper's.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.sources.landed import read_input

# Elements whose text is no part of an article.
LEFT_OUT = frozenset("head script style template noscript nav footer aside form button select textarea "
                     "dialog iframe object svg canvas audio video menu".split())
# Words of a class or id, and roles, that mark such parts elsewhere.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                  "menu nav navbar navigation breadcrumb breadcrumbs pagination sidebar header masthead footer "
                  "cookie cookies consent notice notices popup modal overlay newsletter subscribe subscription signup login "
                  "comment comments disqus respond replies share sharing social related recommended widget".split())
# Those of them that wrappers around an article also carry, as do forms around whole pages.
LAYOUT = frozenset("banner menu nav navbar navigation sidebar header masthead footer sharing social login widget".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = frozenset(("article", "main"))

# Gaussian weights of a line and its two neighbours on either side.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
LINK_SHARE = 0.5
_PART = re.compile(r"[A-Za-z]+")


class Lines(HTMLParser):
    """Collects (text, tags, characters in links, region, flagged) per block, without left-out parts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.parts: list[str] = []
        self.tags = self.links = self.regions = 0
        # Open elements: tag, left out, region, inside an article's header, below a layout name.
        self.open: list[tuple[str, bool, int, bool, bool]] = []
        self.count: Counter[str] = Counter()

    def _state(self) -> tuple[bool, int, bool, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False, False)

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.links, self._state()[1], self._state()[3]))
            self.tags = self.links = 0
        self.parts.clear()

    def _close(self, tag: str) -> None:
        while self.count[tag]:
            name = self.open.pop()[0]
            self.count[name] -= 1
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
            if tag == "body":
                self._close("head")
            elif self.count["p"] and tag not in VOID:
                self._close("p")
        if tag in VOID:
            return
        skip, region, header, flagged = self._state()
        if tag == "header":
            header, skip = True, skip or not region
        elif header and tag in HEADINGS:
            header = False
        elif tag not in ("html", "body") and not skip:
            named = dict(attrs)
            words = {w.lower() for k in ("class", "id") for w in _PART.findall(named.get(k) or "")}
            marks = words & MARKS if tag not in HEADINGS and not (tag in REGIONS and "comment" not in words) else set()
            skip = (tag in LEFT_OUT and tag != "form" or "hidden" in named
                    or (named.get("role") or "").lower() in ROLES - {"form"} or bool(marks - LAYOUT))
            flagged = flagged or tag == "form" or bool(marks)
        if tag in HEADINGS:
            flagged = False
        if tag in REGIONS and not region:
            self.regions += 1
            region, flagged = self.regions, False
        self.open.append((tag, skip, region, header, flagged))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        skip, _, header, _ = self._state()
        if not skip and not header:
            self.parts.append(data)
            if self.count["a"]:
                self.links += len(data.strip())

    def finish(self) -> list[tuple[str, int, int, int, bool]]:
        self.close()
        self._end_line()
        return self.lines


def dense(ratio: np.ndarray) -> np.ndarray:
    """Which lines belong to the cluster with the higher smoothed ratio.

    The threshold moves to the middle of the two clusters' means until it rests.
    """
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), KERNEL / KERNEL.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(50):
        high = smooth >= threshold
        if high.all() or not high.any():
            return np.ones(len(ratio), dtype=bool)
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if abs(moved - threshold) < 1e-6:
            break
        threshold = moved
    return smooth >= threshold


def main_text(html: str | None) -> str:
    """The page's main text; empty for null, empty or text-free pages."""
    parser = Lines()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    size = np.array([len(x[0]) for x in lines], dtype=float)
    tags, links, region, flagged = (np.array([x[k] for x in lines]) for k in (1, 2, 3, 4))
    content = dense(size / np.maximum(tags, 1))
    if region.any():
        # The region with the most running text; on a tie, the first.
        weight = np.bincount(region, weights=size * content + 1e-6 * size)
        kept = region == 1 + int(np.argmax(weight[1:]))
    else:
        kept = content | (links < LINK_SHARE * size)
    running = size * (kept & content & (links < LINK_SHARE * size))
    if running[flagged].sum() <= running[~flagged].sum():
        kept &= ~flagged
    return " ".join(x[0] for x, k in zip(lines, kept) if k)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(2).to_pylist()], type=pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=["page_id", "url", "text"])

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract(read_input(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))
