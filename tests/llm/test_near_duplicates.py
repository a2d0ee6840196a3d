import itertools
import random

from matchlake.llm import near_duplicates, repeated_passages


def shingles(text):
    found = (text or "").lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_links_and_classes_against_all_pairs(documents, words, monkeypatch):
    rng, texts = random.Random(4), []
    for group in range(25):
        base = words(150, group)
        for _ in range(rng.choice([1, 2, 3, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 6])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "One  two", "one"]
    monkeypatch.setattr(near_duplicates, "BUCKET", 12)  # so that groups split and are dealt in blocks
    sets = [shingles(t) for t in texts]
    links, parent = [0] * len(texts), list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            parent[top(i)] = top(j)
    docs = documents([(i, t, None) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r for r in near_duplicates.classes(docs).collect()}
    assert len({(top(i), got[i]["class_id"]) for i in got}) == len({top(i) for i in got}) == len({got[i]["class_id"] for i in got})
    found = sum(got[i]["n_links"] for i in got)
    assert found <= sum(links) and found >= 0.98 * sum(links)
    kept = near_duplicates.without_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({top(i) for i in got})


def test_short_texts_are_told_apart(spark):
    # Made-up texts of two to four words; many more than a 32-bit hash can tell apart.
    docs = spark.range(400_000).selectExpr("id AS doc_id", "concat_ws(' ', 'w' || (id % 1000), 'x' || (id div 1000), IF(id % 3 = 0, 'y z', NULL)) AS text")
    copies = spark.createDataFrame([(900_000, "w7 x0"), (900_001, "a a a a a"), (900_002, "A a a a a a a")], "doc_id long, text string")
    linked = near_duplicates.classes(docs.union(copies)).filter("n_links > 0").collect()
    assert {r["doc_id"]: r["n_links"] for r in linked} == {7: 1, 900_000: 1, 900_001: 1, 900_002: 1}


def test_empty_table(documents):
    assert near_duplicates.classes(documents([])).count() == 0
    assert repeated_passages.passages(documents([])).count() == 0


def test_shared_passages_are_found_and_others_left(documents, words):
    rows = []
    for i in range(60):
        passage = words(52, 1000 + i)
        rows += [(2 * i, " ".join(words(80, 3 * i) + passage + words(30, 3 * i + 1)), "s"),
                 (2 * i + 1, " ".join(words(10, 5000 + i) + passage), "s")]
    rows += [(1000 + i, " ".join(words(200, 9000 + i)), "s") for i in range(50)] + [(2000, None, "s"), (2001, "", "s")]
    got = repeated_passages.passages(documents(rows)).collect()
    assert {r["doc_id"] for r in got} == set(range(120))
    assert all(r["first_doc_id"] == r["doc_id"] // 2 * 2 and r["n_words"] <= 52 for r in got)


def test_short_phrases_of_several_documents_are_no_passage(documents, words):
    text, passage = words(80, 1), words(60, 2)
    rows = [(100, " ".join(text), "s")] + [(200 + i, " ".join(text[i:i + 14]), "s") for i in range(0, 67, 3)]
    # The lowest id only shares a phrase with the passage; one of the two real copies has to be kept.
    rows += [(1, " ".join(words(20, 3) + passage[:14]), "s")] + [(i, " ".join(words(20, i) + passage), "s") for i in (10, 11)]
    got = repeated_passages.passages(documents(rows)).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in got} == {(10, 10), (11, 10)}
    # Both copies end with the passage; its first words lie in a chunk that begins before it.
    assert all(r["first_word"] + r["n_words"] == 80 and 40 < r["n_words"] <= 60 for r in got)
