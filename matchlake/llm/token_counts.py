"""Counts the tokens of texts under a byte-pair vocabulary, without encoding them.

A text is cut into pre-tokens, a word with the blanks before it, that no
vocabulary piece crosses. The distinct pre-tokens of a batch lie one after the
other in flat numpy arrays. In each round every one of them merges its
lowest-ranked, leftmost pair at the same time, until none has a pair left; what
counts is how many symbols survive.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.llm.text import slices
from matchlake.sources.landed import read_input

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

# Longer pre-tokens take a heap each; they would need as many rounds as symbols.
LONG = 128
# Counts kept per task, so that common words are merged once.
REMEMBERED = 400_000
BATCH_CHARS = 4 << 20

_SPACE = "▁"
_NONE = np.int64(1) << 62


class Merges:
    """Pairs of symbols that merge, with rank and result, and the symbol of each character."""

    def __init__(self, pieces: dict[str, float]):
        """``pieces`` maps each piece to its score; the highest merges first."""
        ids = {p: i for i, p in enumerate(pieces)}
        order = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        found = sorted((ids[p[:k]] * len(ids) + ids[p[k:]], order[s], ids[p]) for p, s in pieces.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.count = len(ids)
        self.pairs, self.rank, self.result = (np.array(x, dtype=np.int64) for x in zip(*found))
        # A character outside the vocabulary becomes one token per byte: -1 to -4.
        self.symbol = np.full(0x110000, -4, dtype=np.int32)
        self.symbol[:0x10000], self.symbol[:0x800], self.symbol[:0x80] = -3, -2, -1
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        if any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("a piece crosses pre-tokens")

    @classmethod
    def load(cls, model_file: str) -> Merges:
        """Reads a sentencepiece BPE model with byte fallback and an identity normalizer."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        return cls({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))})

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, or _NONE; result) of neighbouring symbols."""
        key = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.count + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], _NONE), self.result[at]

    def count_short(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token, all merged in step."""
        size = np.array([len(w) for w in words], dtype=np.int64)
        total = np.zeros(len(words), dtype=np.int64)
        symbol = self.symbol[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), size)
        rank, result = self._ranks(symbol, word)
        while len(symbol):
            begin = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            # The place in the low bits makes the leftmost of equal ranks the least.
            place = np.arange(len(symbol))
            least = np.minimum.reduceat(np.where(rank < _NONE, (rank << 32) | place, _NONE), begin)
            going = least < _NONE
            done = np.repeat(~going, np.diff(np.append(begin, len(symbol))))
            np.add.at(total, word[done], np.maximum(1, -symbol[done]))
            at = least[going] & 0xFFFFFFFF
            symbol[at] = result[at]
            gone = done.copy()
            gone[at + 1] = True
            moved = np.cumsum(~gone) - 1
            symbol, word, rank, result = symbol[~gone], word[~gone], rank[~gone], result[~gone]
            fresh = np.concatenate([moved[at], moved[at][moved[at] > 0] - 1])
            self._ranks_at(fresh, symbol, word, rank, result)
        return total

    def _ranks(self, symbol, word):
        rank, result = np.full(len(symbol), _NONE), np.zeros(len(symbol), dtype=np.int64)
        self._ranks_at(np.arange(len(symbol)), symbol, word, rank, result)
        return rank, result

    def _ranks_at(self, at, symbol, word, rank, result) -> None:
        """Looks up the pairs that begin at the given places; a word's last symbol has none."""
        after = np.minimum(at + 1, len(symbol) - 1)
        rank[at], result[at] = self.look_up(symbol[at], symbol[after])
        rank[at[(after == at) | (word[after] != word[at])]] = _NONE

    def count_long(self, word: str) -> int:
        """The same for one long pre-token, with a heap of pairs and linked symbols."""
        symbol = self.symbol[np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)].tolist()
        n = len(symbol)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        rank, result = self.look_up(np.array(symbol[:-1]), np.array(symbol[1:]))
        heap = [(r, i, symbol[i], symbol[i + 1], p) for i, (r, p) in enumerate(zip(rank.tolist(), result.tolist())) if r < _NONE]
        heapq.heapify(heap)
        known = {(a, b): (r, p) for r, _, a, b, p in heap}
        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if symbol[i] != a or j < 0 or symbol[j] != b:
                continue
            symbol[i], symbol[j], after[i] = merged, None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else -1
                if right >= 0:
                    pair = symbol[left], symbol[right]
                    if pair not in known:
                        r, p = self.look_up(np.array([pair[0]]), np.array([pair[1]]))
                        known[pair] = int(r[0]), int(p[0])
                    r, p = known[pair]
                    if r < _NONE:
                        heapq.heappush(heap, (r, left, *pair, p))
        return sum(max(1, -s) for s in symbol if s is not None)


_CUT = re.compile(f"\n|{_SPACE}*[^{_SPACE}\n]+|{_SPACE}+")


class Counter:
    """Token counts of texts; remembers the counts of short pre-tokens."""

    def __init__(self, merges: Merges):
        self.merges, self.known = merges, {}

    def count(self, texts: list[str | None]) -> list[int]:
        cut = [_CUT.findall(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*cut) - self.known.keys())
        short, long = [w for w in new if len(w) <= LONG], [w for w in new if len(w) > LONG]
        known = self.known
        if short:
            known.update(zip(short, self.merges.count_short(short).tolist()))
        known.update((w, self.merges.count_long(w)) for w in long)
        out = [sum(map(known.__getitem__, words)) for words in cut]
        for w in long:
            del known[w]
        return out


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of whole texts; null and empty texts have no tokens.

    The merge tables are read on the driver and sent to the tasks; their size is
    that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merges.load(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            texts, totals = batch.column(2).to_pylist(), []
            for low, high in slices(texts, BATCH_CHARS):
                totals += counter.count(texts[low:high])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(totals, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", size.alias("n_bytes"), "text").mapInArrow(count, schema)


def count_document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length.

    The vocabulary is ``model_file``, by default the one in the TOKENIZER_DIR folder.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return with_token_counts(read_input(spark, folder, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)
