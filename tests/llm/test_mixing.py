from matchlake.llm import mixing


def test_targets_share_the_budget_up_to_twice_a_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500), ("d", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Budget 2415. Weights a 3, b 1, c 2, d 3, null 1: a, c and d stop at twice their size, b and null share 2195.
    assert got["a"] == 200 and got["c"] == 20 and got["d"] == 0
    assert abs(got[None] - 1000) < 1e-6 and abs(got["b"] - 1195) < 1e-6


def test_mix_takes_what_the_targets_say(documents, words):
    rows = [(i, " ".join(words(i % 30 + 1, i)), "abc"[i % 3] if i % 7 else None) for i in range(1500)]
    rows += rows[:5] + [(None, None, "a"), (9000, "", None)]
    sized, cuts = mixing.mix(documents(rows))
    target = {r["source"]: (r["source_size"], r["target"]) for r in cuts.collect()}
    mixed = mixing.mixed_corpus(documents(rows))
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    taken, times = {}, {}
    for r in mixed.collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
        times[r["doc_id"], r["text"]] = times.get((r["doc_id"], r["text"]), 0) + 1
    for source, (size, goal) in target.items():
        assert abs(taken[source] - goal) <= 120
    assert max(times.values()) <= 4  # the five repeated rows have two takes each
    again = mixing.mixed_corpus(documents(rows)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed.collect()))


def test_empty_table(documents):
    assert mixing.mixed_corpus(documents([])).count() == 0
