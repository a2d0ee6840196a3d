"""Scores texts with a hashed maximum-entropy language model.

The probability of a token is factored: the word classes are the leaves of a binary
tree, and the softmax of each inner node chooses between its two halves, given the
hashed n-grams and skip words before the token; the token's share of its class comes
last. So a token touches a few weights of each feature instead of one for every class.
Without features a node's odds are those of the corpus counts. The most frequent tokens
have classes of their own, other frequent tokens are grouped by the frequent token that
they follow most often, and the rest form the rare class, where a token's share comes
from its corpus count.

Token counts, word classes and softmax all learn from every training document.
The dictionary of frequent tokens is bounded and sent to the tasks; rare tokens
meet their counts in a join. Once the dictionary is known, every text is stored as
places in it, so that later passes need not find its words again. In each round of the softmax every task runs
gradient steps over its share of the documents. The tasks' weights are then
averaged block by block in Spark, each feature's by how often a task used it, so
what a single task has seen counts in full and only one set of weights returns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.text import CHUNK_BYTES, runs, slices, spaced_words, words_of
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

FREQUENT = 1 << 18
ROUNDS = 3
STEP_TOKENS = 2048
RATE = 0.4

SINGLE = 31  # classes of one token; as many classes of their followers
LEVELS = 6
CLASSES = 1 << LEVELS
OTHER, RARE = CLASSES - 2, CLASSES - 1
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS  # weights of every node
BLOCK = 32  # features whose weights are averaged together
END = np.uint64(1)

# By level from the root (node 1): the inner node above each class, where the node's weights start,
# and the half taken there: 1 for the lower classes, -1 for the upper.
_LEVEL = np.arange(LEVELS)[:, None]
_CLASS = np.arange(CLASSES)
NODES = (1 << _LEVEL) + (_CLASS >> (LEVELS - _LEVEL))
STARTS = NODES * FEATURES
HALVES = (1 - 2 * ((_CLASS >> (LEVELS - 1 - _LEVEL)) & 1)).astype(np.float32)

# One odd factor for each kind of feature; the upper bits of the product choose the weights.
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Leading bits of a token's hash that lead to its place in the dictionary.
_LEAD = 20


class Dictionary:
    """Frequent tokens by ascending hash, with count, class and log10 share of the class."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, classes: np.ndarray):
        self.hashes, self.counts, self.classes = hashes, counts, classes
        size = np.bincount(classes, counts, CLASSES)
        self.share = np.log10(counts / size[classes])
        leads = np.bincount((hashes >> np.uint64(64 - _LEAD)).astype(np.int64), minlength=1 << _LEAD)
        self._begin = (np.cumsum(leads) - leads).astype(np.int32)
        self._most = int(leads.max())

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Row of each token, -1 for others."""
        if not len(self.hashes):
            return np.full(len(tokens), -1)
        row = self._begin.take((tokens >> np.uint64(64 - _LEAD)).view(np.int64), mode="clip").astype(np.int64)
        for _ in range(self._most):  # tokens with the same leading bits lie side by side
            row += self.hashes.take(row, mode="clip") < tokens
        np.minimum(row, len(self.hashes) - 1, out=row)
        return np.where(self.hashes.take(row, mode="clip") == tokens, row, -1)

    def hashes_of(self, row: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Hashes of the tokens in these rows; -1 stands for the next one of ``rare``."""
        tokens = np.append(self.hashes, END)[row]
        tokens[row < 0] = rare
        return tokens

    def classes_of(self, row: np.ndarray) -> np.ndarray:
        """Class of the tokens in these rows; -1 stands for rare ones."""
        return np.append(self.classes, RARE)[row]


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of all tokens: lower-case words, then one end per text."""
    words = words_of(texts, spaced_words())
    ends = np.searchsorted(words.text, np.arange(len(texts)), side="right")
    return np.insert(words.hashes, ends, END), np.insert(words.text, ends, np.arange(len(texts)))


def features_of(tokens: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Features before each token, by kind: the last word, the last two, and single words further back."""
    back = np.zeros((3, len(tokens)), dtype=np.uint64)
    for n in range(1, min(4, len(tokens))):
        np.multiply(tokens[:-n], text[n:] == text[:-n], out=back[n - 1, n:])
    one, two, three = back
    kinds = (one, one * np.uint64(3) + two * np.uint64(5), two, three)
    return np.stack([(kind + np.uint64(1)) * factor >> np.uint64(64 - FEATURE_BITS)
                     for kind, factor in zip(kinds, _FACTORS)]).view(np.int64)


def corpus_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of the lower half at every node, from the number of tokens in each class."""
    odds = np.zeros(CLASSES, dtype=np.float32)
    for level in range(LEVELS):
        lower, upper = (counts + 1.0).reshape(1 << level, 2, -1).sum(2).T
        odds[1 << level:2 << level] = np.log(lower / upper)
    return odds


def _margins(weights: np.ndarray, odds: np.ndarray, features: np.ndarray, target: np.ndarray,
             level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """On one level of the tree: places of each token's weights, the half that it takes, and the log odds of that half."""
    at = features + STARTS[level].take(target, mode="clip")
    half = HALVES[level].take(target, mode="clip")
    margins = odds.take(NODES[level]).take(target, mode="clip")
    for kind in at:
        margins += weights.take(kind, mode="clip")
    margins *= half
    return at, half, margins


def log_odds(weights: np.ndarray, odds: np.ndarray, features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log probability of each token's class."""
    found = np.zeros(len(target), dtype=np.float32)
    for level in range(LEVELS):
        for low in range(0, len(target), STEP_TOKENS):
            step = slice(low, low + STEP_TOKENS)
            _, _, margins = _margins(weights, odds, features[:, step], target[step], level)
            found[step] -= np.log1p(np.exp(np.minimum(-margins, 80)))
    return found


def _fit(weights: np.ndarray, used: np.ndarray, odds: np.ndarray, features: np.ndarray, target: np.ndarray,
         rate: float = RATE) -> None:
    """Gradient steps over the tokens in order, with a rate per feature that falls with its use.

    Levels of the tree share no weights, so each takes all its steps before the next one:
    its weights then stay in the processor's cache.
    """
    steps = []
    for low in range(0, len(target), STEP_TOKENS):
        own = np.ascontiguousarray(features[:, low:low + STEP_TOKENS])
        used += np.bincount(own.ravel(), minlength=FEATURES)
        rates = (rate / np.sqrt(used.take(own, mode="clip"))).astype(np.float32)
        steps.append((own, target[low:low + STEP_TOKENS], rates))
    for level in range(LEVELS):
        for own, taken, rates in steps:
            at, half, margins = _margins(weights, odds, own, taken, level)
            slope = half / (1 + np.exp(np.minimum(margins, 80)))
            np.add.at(weights, at.ravel(), (rates * slope).ravel())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; a null id counts as an empty one."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def token_counts(docs: DataFrame) -> DataFrame:
    """(token, n) over all rows of ``docs`` (text), summed up in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for low, high in slices(texts, 8 << 20):
                token, n = np.unique(tokens_of(texts[low:high])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], names=["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _least_count(counts: DataFrame) -> int:
    """The count, at least 2, from which on no more than FREQUENT tokens are left.

    Tokens that occur once stay rare, so that the rare class learns where new ones occur.
    Counts up to FREQUENT are tallied by value; higher ones fall together.
    """
    tally = counts.groupBy(F.least("n", F.lit(FREQUENT)).alias("n")).agg(F.count("*").alias("tokens"))
    total, least = 0, FREQUENT + 1
    for r in tally.orderBy(F.desc("n")).collect():
        total += r["tokens"]
        if total > FREQUENT or r["n"] < 2:
            break
        least = r["n"]
    return least


def _frequent(counts: DataFrame) -> Dictionary:
    """The most frequent tokens, all in the first class."""
    top = counts.filter(F.col("n") >= _least_count(counts)).toPandas()
    hashes = top["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Dictionary(hashes[order], top["n"].to_numpy(dtype=np.int64)[order], np.zeros(len(hashes), dtype=np.int64))


def _encode(docs: DataFrame, words: Dictionary) -> DataFrame:
    """(row, doc_id, size, tokens, rare) for ``docs`` (doc_id, text), stored; ``size`` is in characters.

    ``tokens`` has the dictionary row of each token as 32-bit integers, -1 for rare ones, whose hashes are in ``rare``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for low, high in slices(texts):
                many = high - low
                tokens, text = tokens_of(texts[low:high])
                row = shared.value.find(tokens)
                left = row < 0
                ends = (4 * np.searchsorted(text, np.arange(many + 1))).astype(np.int32)
                begin = np.searchsorted(text[left], np.arange(many + 1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, many), batch.column(1).slice(low, many),
                    pa.array([len(t or "") for t in texts[low:high]], pa.int64()),
                    pa.Array.from_buffers(pa.binary(), many, [None, pa.py_buffer(ends), pa.py_buffer(row.astype(np.int32))]),
                    pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(tokens[left].view(np.int64)))],
                    names=["row", "doc_id", "size", "tokens", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
            .mapInArrow(run, f"row long, doc_id {kind}, size long, tokens binary, rare array<long>").checkpoint())


def _parts(batch: pa.RecordBatch, limit: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Cuts a batch of stored texts into runs of texts: (texts, dictionary row and text of each token, rare hashes)."""
    stored = batch.column("tokens").to_pylist()
    for low, high in runs(batch.column("size").to_pylist(), limit):
        row = np.frombuffer(b"".join(stored[low:high]), dtype=np.int32).astype(np.int64)
        text = np.repeat(np.arange(high - low), [len(t) // 4 for t in stored[low:high]])
        rare = batch.column("rare").slice(low, high - low).flatten().to_numpy().view(np.uint64)
        yield slice(low, high), row, text, rare


def _classified(words: Dictionary, texts: DataFrame) -> Dictionary:
    """The dictionary with classes that come from what its tokens follow in the stored ``texts``."""
    single = np.full(len(words.hashes) + 1, -1)
    most = np.lexsort((words.hashes.view(np.int64), -words.counts))[:SINGLE]
    single[most] = np.arange(len(most))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, row, text, _ in _parts(batch, 8 << 20):
                before = single[row[:-1]]
                used = (before >= 0) & (row[1:] >= 0) & (text[1:] == text[:-1])
                pair, n = np.unique(row[1:][used] * SINGLE + before[used], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    # Each token's most frequent predecessor is chosen before anything is gathered.
    pairs = texts.select("size", "tokens", "rare").mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    before = F.col("pair") % SINGLE
    chosen = (pairs.groupBy(F.expr(f"pair div {SINGLE}").alias("token")).agg(F.max(F.struct("n", before.alias("before")))["before"].alias("before"))
              .toPandas())
    classes = np.full(len(words.hashes), OTHER)
    classes[chosen["token"].to_numpy(dtype=np.int64)] = SINGLE + chosen["before"].to_numpy(dtype=np.int64)
    return Dictionary(words.hashes, words.counts, np.where(single[:-1] >= 0, single[:-1], classes))


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, weights) from all tasks' (block, weights, used), each feature weighted by its use."""
    total: dict[int, np.ndarray] = {}
    uses: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, weights, used in zip(*(c.to_pylist() for c in batch.columns)):
            n = np.frombuffer(used, dtype=np.float32).astype(np.float64)
            part = np.frombuffer(weights, dtype=np.float32).reshape(CLASSES, len(n)) * n
            total[block] = total.get(block, 0) + part
            uses[block] = uses.get(block, 0) + n
    means = [(total[b] / np.maximum(uses[b], 1)).astype(np.float32).tobytes() for b in total]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(means, pa.binary())], names=["block", "weights"])


def _train(texts: DataFrame, words: Dictionary, odds: np.ndarray) -> np.ndarray:
    """Softmax weights after ROUNDS passes over the stored ``texts``, each from the last one's mean."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(words)
    weights = np.zeros((CLASSES, FEATURES), dtype=np.float32)
    for n in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def fit(batches: Iterator[pa.RecordBatch], rate: float = RATE / (n + 1)) -> Iterator[pa.RecordBatch]:
            own, used = start.value.copy(), np.ones(FEATURES)
            for batch in batches:
                for _, row, text, rare in _parts(batch):
                    features = features_of(shared.value.hashes_of(row, rare), text)
                    _fit(own.reshape(-1), used, odds, features, shared.value.classes_of(row), rate)
            seen = (used - 1).astype(np.float32)
            blocks = [b for b in range(0, FEATURES, BLOCK) if seen[b:b + BLOCK].any()]
            yield pa.RecordBatch.from_arrays([
                pa.array([b // BLOCK for b in blocks], pa.int32()), pa.array([own[:, b:b + BLOCK].tobytes() for b in blocks], pa.binary()),
                pa.array([seen[b:b + BLOCK].tobytes() for b in blocks], pa.binary())], names=["block", "weights", "used"])

        means = (texts.select("size", "tokens", "rare").mapInArrow(fit, "block int, weights binary, used binary").repartition("block")
                 .mapInArrow(_average, "block int, weights binary"))
        weights = weights.copy()
        for r in means.collect():
            part = np.frombuffer(r["weights"], dtype=np.float32).reshape(CLASSES, -1)
            weights[:, r["block"] * BLOCK:(r["block"] + 1) * BLOCK] = part
        start.unpersist()
    return weights


def score(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one
    unigrams) and score, both log10 probabilities. Null texts are empty ones. With
    no training rows every token is unknown.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.filter(~held_out(F.col("doc_id")))
    counts = token_counts(known).checkpoint()
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = _frequent(counts)
    texts = _encode(docs, words)
    training = texts.filter(~held_out(F.col("doc_id")))
    words = _classified(words, training)
    in_class = np.bincount(words.classes, words.counts, CLASSES)
    in_class[RARE] = n - words.counts.sum()
    odds = corpus_odds(in_class)
    weights = _train(training, words, odds)
    rare_mass = float(np.log10(n - words.counts.sum() + v - len(words.hashes) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((words, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        for batch in batches:
            for part, row, text, rare in _parts(batch):
                many = part.stop - part.start
                found = row >= 0
                features = features_of(words.hashes_of(row, rare), text)
                score = log_odds(weights, odds, features, words.classes_of(row)) / np.log(10)
                inside = np.zeros(len(row))
                inside[found] = words.share[row[found]]
                inside[~found] = -rare_mass
                plain = np.zeros(len(row))
                plain[found] = np.log10(words.counts[row[found]] + 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(part.start, many), batch.column("doc_id").slice(part.start, many),
                    pa.array(np.bincount(text, minlength=many)), pa.array(np.bincount(text[found], minlength=many)),
                    pa.array(np.bincount(text, plain, many)), pa.array(np.bincount(text, score + inside, many))],
                    names=["row", "doc_id", "n_tokens", "n_known", "plain", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(run, f"row long, doc_id {kind}, n_tokens long, n_known long, plain double, score double")
    rare = (texts.select("row", F.explode("rare").alias("token")).join(counts, "token")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain")))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("plain") + gain - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))).alias("base_score"),
        (F.col("score") + gain).alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and model scores of every document."""
    return score(read_input(spark, folder, "documents"))
