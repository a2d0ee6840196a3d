import collections
import random
import re
import zlib

from matchlake.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes the words equal."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts):
    """Every word compared with every other."""
    form, out = {}, {}
    for w, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _near(w, o))
        form[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[w] = [len(near)]
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, out[w][0], counts.get(form[w]))
    return out


def _rows(df):
    rows = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def _made_up_words(seed, n):
    rng = random.Random(seed)
    words = {}
    for _ in range(n):
        w = "".join(rng.choice("aabcdeéÿ") for _ in range(rng.randint(5, 9)))
        for _ in range(rng.randint(1, 6)):
            words[w] = int(3 + 2 ** (12 * rng.random()))
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abzÀ") + w[i:], w[:i] + rng.choice("abzÀ") + w[i + 1:]])
            if len(w) < 5:
                break
    return words


def test_equal_to_comparing_all_words(spark):
    counts = _made_up_words(4, 350)
    counts |= {"aaaaaa": 5, "aaaaa": 50, "aaaaaaa": 5, "aaaaab": 50}  # repeated letters and a tie
    assert _rows(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))) == _expected(counts)


def test_a_vocabulary_beyond_one_filter(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_WORDS", 90)
    counts = _made_up_words(5, 80)
    assert _rows(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))) == _expected(counts)


def test_words_of_documents(spark, documents, words):
    rng = random.Random(8)
    pool = words(300, 1) + ["Straße", "ÉCOLE", "école", "colour", "color", "COLOUR"]
    rows = [(i, " ".join(rng.choice(pool) for _ in range(rng.randint(0, 200))) + ".x-1", "s") for i in range(300)]
    rows += [(900, None, None), (901, "", "s"), (902, "straße " * 5000, "s"), (903, "abcdefgh" * 20_000, "s")]
    counts = collections.Counter()
    for i, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    found = spelling.vocabulary(documents(rows).repartition(4))
    assert {r.word: r.n for r in found.collect()} == want
    assert _rows(spelling.spelling_variants(found)) == _expected(want)
    assert spelling.spelling_variants(spelling.vocabulary(documents([]))).count() == 0
