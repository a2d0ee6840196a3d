"""Groups spelling variants: words that differ by one letter, led by the most frequent form.

Comparing every word with every other is out of the question, and so is sending
all possible edits of all words through a shuffle. So each task tests the edits of
its words against Bloom filters of the vocabulary, one for each word length, that
are broadcast. Hashes of edited words are computed from the word's own hash, for
all edits of many words at once. Only edits that a filter lets through become rows,
and an exact join with the vocabulary removes the false ones.

Of two words that differ by one letter, one test is enough: the shorter word is
found from the longer one by deleting a letter, and of two equally long ones the
word with the greater letter is found from the other.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.text import mix64, slices
from matchlake.session import ensure_checkpoint_dir
from matchlake.sources.landed import read_input

# Letters of a word: A-Z, a-z and those from U+00C0 to U+00FF.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint32)
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Words of fewer letters or occurrences are left out.
MIN_LETTERS = 5
MIN_OCCURRENCES = 3
# One run in so many, chosen by a checksum, loses a letter before words are counted.
DAMAGE = 97
# A form occurs at least this many times as often as its variant.
FORM_RATIO = 2
# Words whose filters are broadcast at once (4 MB); a larger vocabulary takes several turns.
FILTER_WORDS = 2_000_000
# Edits that a task tests at once.
BLOCK_EDITS = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)


def damaged(doc_id: str, run: str, one_in: int = DAMAGE) -> str:
    """The run, without one of its letters if its checksum with the document's id says so."""
    h = zlib.crc32(f"{doc_id}:{run}".encode())
    at = h % len(run)
    return run if h % one_in else run[:at] + run[at + 1:]


def vocabulary(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES,
               one_in: int = DAMAGE) -> DataFrame:
    """(word, n) of all words of the texts; null texts have none. Each task adds up its own words first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for low, high in slices(texts):
                count: Counter[str] = Counter()
                for doc_id, text in zip(ids[low:high], texts[low:high]):
                    # Equal runs of a document are damaged alike.
                    for word, n in Counter(LETTERS.findall((text or "").translate(LOWER))).items():
                        if len(word) >= min_letters:
                            count[damaged(doc_id or "", word, one_in)] += n
                words = [w for w in count if len(w) >= min_letters]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                                  "n": pa.array([count[w] for w in words], pa.int64())})

    runs = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInArrow(run, "word string, n long")
    return runs.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_occurrences)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in ``words``, matrix of code points) for each word length."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        text = "".join(words[i] for i in at).encode("utf-32-le", "surrogatepass")
        yield int(size), at, np.frombuffer(text, dtype=np.uint32).reshape(-1, size)


def _powers(size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _BASE)]))


def _code(letters: np.ndarray) -> np.ndarray:
    return mix64(letters.astype(np.uint64) + np.uint64(1))


def _hash(letters: np.ndarray) -> np.ndarray:
    """Sum of every letter's code times a power for its place, for each row."""
    return (_code(letters) * _powers(letters.shape[1])[:letters.shape[1]]).sum(axis=1, dtype=np.uint64)


def _block_and_mask(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The one 64-bit block of the filter that a hash belongs to, and its five bits in there."""
    h = mix64(hashes)
    mask = np.zeros_like(h)
    for k in range(5):
        mask |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
    return (h >> np.uint64(32)).astype(np.int64) * blocks >> 32, mask


def _filters(words: DataFrame, counts: dict[int, int]) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length, of 16 bits a word; Spark unites the bits."""
    blocks = {size: n // 4 + 1 for size, n in counts.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, letters in _by_length(batch.column("word").to_pylist()):
                block, mask = _block_and_mask(_hash(letters), blocks[size])
                yield pa.RecordBatch.from_pydict({"size": pa.array(np.full(len(block), size), pa.int32()),
                                                  "block": block, "bits": mask.view(np.int64)})

    bits = (words.select("word").mapInArrow(run, "size int, block long, bits long")
            .groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow())
    filters = {size: np.zeros(n, dtype=np.uint64) for size, n in blocks.items()}
    sizes, block, values = (bits.column(c).to_numpy() for c in ("size", "block", "bits"))
    for size, bloom in filters.items():
        mine = sizes == size
        bloom[block[mine]] = values[mine].view(np.uint64)
    return filters


def _passing(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    block, mask = _block_and_mask(hashes, len(bloom))
    return bloom[block] & mask == mask


def edits_found(words: list[str], filters: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """(place of the word, edited word) for every edit of ``words`` that a filter lets through.

    Edits delete a letter or replace it by a greater one; each edited word comes once.
    """
    for size, places, all_letters in _by_length(words):
        power = _powers(size)
        step = max(1, BLOCK_EDITS // (size * len(ALPHABET)))
        for low in range(0, len(places), step):
            letters, at = all_letters[low:low + step], places[low:low + step]
            code = _code(letters)
            terms = code * power[:size]
            if size - 1 in filters:
                # Letters before the deleted one keep their place, those after it move up.
                before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
                moved = np.concatenate([code[:, 1:] * power[:size - 1], np.zeros((len(code), 1), np.uint64)], axis=1)
                after = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
                passed = _passing(before + after, filters[size - 1])
                passed[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # either of two equal letters gives the same word
                for i, gone in zip(*np.nonzero(passed)):
                    word = words[at[i]]
                    yield int(at[i]), word[:gone] + word[gone + 1:]
            if size in filters:
                whole = terms.sum(axis=1, dtype=np.uint64)
                new = _code(ALPHABET)[None, None, :] * power[:size][None, :, None]
                row, place, letter = np.nonzero(ALPHABET[None, None, :] > letters[:, :, None])
                edited = whole[row] - terms[row, place] + new[0, place, letter]
                for k in np.flatnonzero(_passing(edited, filters[size])):
                    word = words[at[row[k]]]
                    yield int(at[row[k]]), word[:place[k]] + chr(ALPHABET[letter[k]]) + word[place[k] + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every pair of ``words`` (word, n) that differ by one letter, once."""
    spark = words.sparkSession
    total = words.count()
    turns = -(-total // FILTER_WORDS)
    found = None
    for turn in range(turns):
        part = words.filter(F.pmod(F.xxhash64("word"), F.lit(turns)) == turn)
        counts = {r["size"]: r["n"] for r in part.groupBy(F.length("word").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
        filters = spark.sparkContext.broadcast(_filters(part, counts))

        def run(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = list(edits_found(batch.column("word").to_pylist(), filters.value))
                at = pa.array([i for i, _ in pairs], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("word").take(at), batch.column("n").take(at),
                                                  pa.array([w for _, w in pairs], pa.string())], names=["word", "n", "other"])

        passed = words.select("word", "n").mapInArrow(run, "word string, n long, other string")
        exact = passed.join(part.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
        pairs = exact.select("word", "n", "other", "other_n").checkpoint()
        filters.unpersist()
        found = pairs if found is None else found.unionByName(pairs)
    return found if found is not None else spark.createDataFrame([], "word string, n long, other string, other_n long")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last form that following forms leads to.

    Every round doubles the steps taken, and a form is at least twice as frequent as
    its variant, so few rounds are needed.
    """
    chain = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = chain.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        chain = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            return chain


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every one of ``words`` (word, n) with its form and root.

    Words are near if one inserted, deleted or replaced letter makes them equal.
    ``form`` is the most frequent near word (of equally frequent ones the first in
    code-point order) if it occurs ``ratio`` times as often, else null; ``root`` is
    the end of the chain of forms, or the word itself. Also returned are n, the number
    of near words and the form's n. Only words of the letters in ``ALPHABET`` find
    others by replacement. An empty table gives no rows.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = (both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"), F.first("n").alias("n"))
            .withColumn("led", -F.col("best.less") >= ratio * F.col("n"))
            .select("word", "n_near", F.when(F.col("led"), F.col("best.form")).alias("form"),
                    F.when(F.col("led"), -F.col("best.less")).alias("form_n")).checkpoint())
    found = roots(near.filter(F.col("form").isNotNull()))
    return (words.join(near, "word", "left").join(found, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(vocabulary(read_input(spark, folder, "documents")))
