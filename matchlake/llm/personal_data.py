"""Finds personal data with fixed patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
They miss other spellings, such as a phone number without its country code or an
address with its signs written out. Those mentions are nodes of a random field
next to the pattern matches. Their own form and the words before them can name
their kind. Neighbours in the text are linked, and so are distant
mentions with equal digits or letters, which should carry the same label. Loopy
message passing over all documents of a batch at once gives every mention its
label.

The field is trained piecewise: how often a kind occurs, how often neighbours
share a kind, and how often equal mentions do are counted over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.spans import SPANS_TYPE, Span, count_of, in_order, ordered, outside, written
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

KINDS = ("email", "ip", "card", "phone")

# How often a mention of an entity is expected to escape the patterns.
MISS_RATE = 0.05
# How often a mention is none although its form or the words before it name its
# kind; small, so that it holds against repetitions that nothing else supports.
CUE_ERROR = 1e-6
# Equal mentions that agree on their kind, seen before any are counted.
EQUAL_PRIOR = 200
ROUNDS = 25

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A run of digits is consumed even when no address follows, so that no later
# digit of the same run is tried.
_IP = re.compile(r"[0-9][0-9]*+(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Mentions in other spellings: seven or more digits, in one run or in short
# groups, and addresses whose sign is written out.
_DIGITS = re.compile(r"[0-9]{7,}|\(?[0-9]{1,6}\)?(?:[ ./-]{1,2}\(?[0-9]{1,6}\)?){1,6}(?![0-9])")
_AT = re.compile(r" ?[(\[]at[)\]] ?", re.I | re.A)
_WRITTEN_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)+", re.I | re.A)
_SIGNS = re.compile(r" ?[(\[](at|dot)[)\]] ?", re.I | re.A)

# What comes before a phone number in the same sentence, and dates, which are none.
_PHONE_CUE = re.compile(r"\b(?:tele)?(?:phone|call|tel|mobile|cell|fax|dial|sms|whatsapp)\b\.?[^0-9.!?\n]{0,24}$", re.I | re.A)
_CUE_REACH = 40
_DATE = re.compile(r"(?:19|20)[0-9]{2}([-./ ]?)[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([-./ ])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _plain(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _local_start(text: str, at: int, last: int) -> int:
    """Where the run of address characters that ends before ``at`` begins, not before ``last``."""
    while at > last and text[at - 1] in _LOCAL:
        at -= 1
    return at


def _written_out(text: str) -> Iterator[Span]:
    """Addresses whose signs are written out; starts at the sign, so long runs of letters are read once."""
    last = 0
    for sign in _AT.finditer(text):
        domain = _WRITTEN_DOMAIN.match(text, sign.end())
        start = _local_start(text, sign.start(), last) if domain else sign.start()
        if start < sign.start():
            last = domain.end()
            yield "email", start, last


def _emails(text: str) -> Iterator[Span]:
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = _local_start(text, at, last) if domain else at
        if start < at:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str | None) -> list[Span]:
    """E-mail, IP, card and phone matches of the whole text, in order."""
    text = text or ""
    out = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if m[1] and all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split(".")):
                out.append(("ip", m.start(), m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(d := _plain(m[0])) <= 19 and _luhn(d):
                out.append(("card", m.start(), m.end()))
        out += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_plain(m[0])) <= 15]
    return in_order(out, KINDS)


def _key(kind: str, mention: str) -> str:
    """What mentions of one entity have in common."""
    if kind == "email":
        return _SIGNS.sub(lambda m: "@" if m[1].lower() == "at" else ".", mention).lower()
    digits = _plain(mention)
    return mention if kind == "ip" else digits[-9:]


def open_mentions(text: str | None, found: list[Span]) -> list[Span]:
    """Mentions outside ``found`` that could name an entity in another spelling."""
    text = text or ""
    other = [("phone", m.start(), m.end()) for m in _DIGITS.finditer(text) if 7 <= len(_plain(m[0])) <= 19]
    return outside(other + list(_written_out(text)), found)


def has_cue(text: str, span: Span) -> bool:
    """Whether an open mention's form or context names its kind: written-out signs, or a word for phoning before 7 to 15 digits."""
    kind, start, end = span
    if kind == "email":
        return True
    mention = text[start:end]
    return (_PHONE_CUE.search(text[max(0, start - _CUE_REACH):start]) is not None
            and len(_plain(mention)) <= 15 and not _DATE.match(mention.lstrip("(")))


_NODE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("key", pa.string()), ("open", pa.bool_()), ("cue", pa.bool_())])
_NODES = "array<struct<kind:string,start:int,end:int,key:string,open:boolean,cue:boolean>>"


def _nodes(text: str | None) -> list[dict]:
    found = pattern_spans(text)
    both = [(s, False) for s in found] + [(s, True) for s in open_mentions(text, found)]
    return [{"kind": k, "start": a, "end": b, "key": _key(k, text[a:b]), "open": free, "cue": free and has_cue(text, (k, a, b))}
            for (k, a, b), free in sorted(both, key=lambda x: x[0][1:])]


def _with_nodes(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, nodes)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.array([_nodes(t) for t in batch.column(1).to_pylist()], type=pa.list_(_NODE))
            yield pa.RecordBatch.from_arrays([batch.column(0), nodes], names=["doc_id", "nodes"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, T.StructType([docs.schema["doc_id"], T.StructField("nodes", T._parse_datatype_string(_NODES))]))


def train(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Log potentials from counts over the pattern matches of all documents.

    ``prior`` by kind; ``near`` and ``equal``, kind by kind, for neighbours and
    for mentions with the same key. Unseen pairs keep a small share.
    """
    sure = nodes.select(F.filter("nodes", lambda n: ~n["open"]).alias("n")).filter(F.size("n") > 0)
    kinds = F.col("n.kind")
    single = sure.select(F.explode(kinds).alias("a")).groupBy("a").count()
    pairs = F.transform(F.filter("n", lambda x, i: i > 0), lambda x, i: F.struct(
        F.get(kinds, i).alias("a"), x["kind"].alias("b"), F.get(F.col("n.key"), i).eqNullSafe(x["key"]).alias("same")))
    double = sure.select(F.inline(pairs)).groupBy("a", "b", "same").count()
    prior, near, equal = np.ones(4), np.ones((4, 4)), np.ones((4, 4)) + EQUAL_PRIOR * np.eye(4)
    for r in single.collect():
        prior[KINDS.index(r["a"])] += r["count"]
    for r in double.collect():
        a, b = KINDS.index(r["a"]), KINDS.index(r["b"])
        near[a, b] += r["count"]
        near[b, a] += r["count"]
        if r["same"]:
            equal[a, b] += r["count"]
            equal[b, a] += r["count"]
    prior = prior / prior.sum()
    # A label's pair potential compares its joint share with independence.
    free = np.log(near / near.sum() / np.outer(near.sum(0), near.sum(1)) * near.sum() ** 2)
    full = np.zeros((5, 5))
    full[1:, 1:] = np.clip(free, -1, 1)
    same = np.zeros((5, 5))
    same[1:, 1:] = np.log(equal / equal.sum(1, keepdims=True))
    same[0, 1:] = same[1:, 0] = same[1:, 1:].min()
    return {"prior": prior, "near": full, "equal": same}


def label(docs: list[list[dict]], model: dict[str, np.ndarray]) -> list[np.ndarray]:
    """The label (0: none, else 1 + kind) of each node, by loopy message passing.

    All documents' graphs form one graph without links between documents. Every
    mention is linked to the one before it and to the last and first ones with
    its key, so links grow with the mentions, not with their pairs.
    """
    links: list[tuple[int, int, bool]] = []
    unary, base = [], 0
    for nodes in docs:
        last: dict[str, int] = {}
        first: dict[str, int] = {}
        for i, n in enumerate(nodes, base):
            own = np.full(5, 1e-9)
            if n["cue"]:
                own[0], own[1 + KINDS.index(n["kind"])] = CUE_ERROR, 1 - CUE_ERROR
            elif n["open"]:
                able = np.array([k == "email" if n["kind"] == "email" else k != "email" for k in KINDS])
                own[0] = 1 - MISS_RATE
                own[1:][able] = MISS_RATE * model["prior"][able] / model["prior"][able].sum()
            else:
                own[1 + KINDS.index(n["kind"])] = 1.0
            unary.append(np.log(own))
            if i > base:
                links.append((i - 1, i, False))
            for j in {last.get(n["key"]), first.get(n["key"])} - {None}:
                links.append((j, i, True))
            last[n["key"]] = i
            if not n["open"]:
                first.setdefault(n["key"], i)
        base += len(nodes)
    if not unary:
        return [np.empty(0, int) for _ in docs]
    scores = np.array(unary)
    if links:
        a, b, same = (np.array(x) for x in zip(*links))
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        pair = np.where(np.concatenate([same, same])[:, None, None], model["equal"], model["near"])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        message = np.zeros((len(source), 5))
        for _ in range(ROUNDS):
            belief = scores.copy()
            np.add.at(belief, target, message)
            sent = (belief[source] - message[back])[:, :, None] + pair
            peak = sent.max(1)
            new = peak + np.log(np.exp(sent - peak[:, None, :]).sum(1))
            new = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
            moved, message = np.abs(new - message).max(), new
            if moved < 1e-3:
                break
        np.add.at(scores, target, message)
    best = scores.argmax(1)
    cuts = np.cumsum([len(n) for n in docs])[:-1]
    return np.split(best, cuts)


def _all_spans(docs: list[list[dict]], model: dict[str, np.ndarray]) -> list[list[Span]]:
    """Pattern matches and the open mentions that the field labels, in order."""
    active = [n if any(x["open"] for x in n) else [] for n in docs]
    return [in_order([(n["kind"], n["start"], n["end"]) for n in nodes if not n["open"]]
                     + [(KINDS[k - 1], n["start"], n["end"]) for n, k in zip(nodes, labels) if n["open"] and k], KINDS)
            for nodes, labels in zip(docs, label(active, model))]


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans): pattern matches, and those with the field's additions.

    Null and empty texts have no spans. Each row of ``docs`` gives one row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    nodes = _with_nodes(docs).checkpoint()
    model = train(nodes)

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in x] for x in _all_spans(batch.column(1).to_pylist(), model)]
            kept = pa.array(spans, type=pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, kept], names=["doc_id", "nodes", "spans"])

    base = F.transform(F.filter("nodes", lambda n: ~n["open"]), lambda n: F.struct(
        n["kind"].alias("kind"), n["start"].alias("start"), n["end"].alias("end")))
    rows = nodes.mapInArrow(infer, T.StructType([*nodes.schema.fields, T.StructField("spans", T._parse_datatype_string(SPANS_TYPE))]))
    return rows.select("doc_id", ordered(base, KINDS).alias("base"), "spans")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: matches of each kind, their digest, and all spans found."""
    rows = find(read_input(spark, folder, "documents"))
    return rows.select("doc_id", *[count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
                       F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets."""
    ensure_checkpoint_dir(docs.sparkSession)
    model = train(_with_nodes(docs).checkpoint())
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(_all_spans([_nodes(t) for t in texts], model)):
                if spans:
                    parts, last = [], 0
                    for kind, start, end in spans:
                        if start >= last:
                            parts += [texts[i][last:start], f"<{kind}>"]
                        last = max(last, end)
                    texts[i] = "".join([*parts, texts[i][last:]])
            columns = [*batch.columns[:at], pa.array(texts, type=batch.schema.field(at).type), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema)
