from matchlake.llm import decontamination


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_windows_inside_documents(spark, documents, words, monkeypatch):
    item, short = words(14, 1), ["Only", "three", "words"]
    rows = [
        (1, " ".join(words(40, 2) + item[2:13] + words(40, 3)), "s"),       # two windows, 11 words
        (2, " ".join(words(5, 2) + item[:9] + words(5, 3)), "s"),           # one word too few
        (3, "x, ONLY -- three.words! y only three", "s"),
        (4, None, "s"), (5, "", "s"), (6, " ".join(item[:5]), "s"), (7, " ".join(item[5:]), "s"),
    ]
    bench = items(spark, [(10, " ".join(item)), (2, " ".join(short)), (11, None), (12, "!?"), (None, "y"), (10, " ".join(item))])
    for part in (decontamination.PART_WORDS, 1):  # one part, and a part per item
        monkeypatch.setattr(decontamination, "PART_WORDS", part)
        found = {r["doc_id"]: r["_found"] for r in decontamination.with_found(documents(rows), bench).collect()}
        assert (found[1]["n_words"], found[1]["n_hit"], found[1]["items"], found[1]["spans"]) == (91, 11, ["10"], [40, 51])
        assert (found[3]["n_hit"], found[3]["items"]) == (4, ["2"])
        assert [found[i]["n_hit"] for i in (2, 4, 5, 6, 7)] == [0] * 5
        assert [r["doc_id"] for r in decontamination.clean_documents(documents(rows), bench).orderBy("doc_id").collect()] == [2, 4, 5, 6, 7]


def test_empty_tables(spark, documents):
    assert decontamination.with_found(documents([]), items(spark, [(1, "a b")])).count() == 0
    assert decontamination.clean_documents(documents([(1, "a b", "s")]), items(spark, [])).count() == 1
