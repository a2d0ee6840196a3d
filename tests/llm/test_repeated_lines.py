import collections
import hashlib
import random

from pyspark.sql import functions as F

from matchlake.llm import repeated_lines
from matchlake.llm.text import BLANKS


def _brute_force(rows):
    """The lines that stay in every document, by a plain dictionary of keys."""
    def key(line):
        k = line.strip(BLANKS)
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in k)

    holders = collections.defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def _result(docs):
    left = repeated_lines.without_repeated_lines(docs)
    return {r[0]: tuple(r[1:]) for r in left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()}


def test_equal_to_brute_force(spark, documents, words):
    rng = random.Random(3)
    # Made-up lines; the first is in most documents, others in about 1 to 30.
    shared = [" ".join(words(9, i)) + " and some more letters" for i in range(60)]
    rows = []
    for i in range(400):
        lines = [" ".join(words(rng.randint(0, 12), 1000 + i * 10 + j)) for j in range(rng.randint(0, 6))]
        lines += [shared[int(60 * rng.random() ** 3)] for _ in range(rng.randint(0, 4))]
        if i % 4:
            lines += [rng.choice([shared[0], "\t" + shared[0].upper() + " \r", shared[0] + "  "])] * rng.randint(1, 2)
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), "s"))
    rows += [(400, None, None), (401, "", "s"), (402, "\n\n", "s"), (403, shared[0] + "\n" + "É" * 41, "s"), (404, "é" * 41, "s")]
    assert _result(documents(rows).repartition(5)) == _brute_force(rows)


def test_slices_of_a_partition_decide_alike(words):
    """Whatever the batches a partition comes in, the same lines go."""
    import numpy as np
    import pyarrow as pa

    rng = random.Random(9)
    keys = sorted((k, -d) for k in range(30) for d in range(rng.choice([1, 2, 4, 5, 6, 40])))
    column = {"high": [k for k, _ in keys], "low": [0] * len(keys), "doc_id": [-d for _, d in keys],
              "id_hash": [-d for _, d in keys], "row_key": [-d for _, d in keys], "lines": [[0]] * len(keys)}
    table = pa.table({c: pa.array(v, pa.list_(pa.int32()) if c == "lines" else pa.int64()) for c, v in column.items()})

    def outcome(size):
        rows = [r for b in repeated_lines._stream(iter(table.to_batches(size)), 5) for r in b.to_pylist()]
        return sorted((r["state"], r["high"], r["doc_id"], r["documents"]) for r in rows)

    counts = np.bincount(column["high"])
    whole = outcome(1000)
    assert {r[1] for r in whole if r[0] == "drop"} == {k for k in range(1, 29) if counts[k] >= 5}
    assert [r[1] for r in whole if r[0] == "part"] == [0, 29]
    for size in (1, 2, 3, 7, 64):
        got = outcome(size)
        # A long last key may be decided at once or left open; both count it in its 'part' row.
        assert [r for r in got if r[1] < 29] == [r for r in whole if r[1] < 29]


def test_odd_tables(spark, documents):
    assert _result(documents([])) == {}
    line = "a line of made-up words that many documents of this test share"
    rows = [(i, line, "s") for i in range(5)] + [(4, line, "s")]
    got = repeated_lines.without_repeated_lines(documents(rows)).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in got) == [(i, "", 1) for i in range(4)] + [(4, line, 0)] * 2
    long = "\n".join([line] * 30_000 + ["x"])
    rows = [(i, long, "s") for i in range(6)]
    assert sorted(v[1] for v in _result(documents(rows)).values()) == [0] + [30_000] * 5
