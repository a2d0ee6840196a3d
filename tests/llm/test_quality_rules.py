import collections

from pyspark.sql import functions as F

from matchlake.llm import decision_list, quality


def by_hand(text):
    text = text or ""
    for c in "\t\x0b\x0c\r":
        text = text.replace(c, " ")
    found = text.replace("\n", " ").split(" ")
    found = [w for w in found if w]
    windows = collections.defaultdict(list)
    for i in range(len(found) - 7):
        windows[tuple(found[i:i + 8])].append(i)
    inside = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_statistics_against_plain_python(documents, words):
    loop = " ".join(words(9, 1))
    texts = [None, "", " \n\t", "one", "a b c d e f g h", loop + " " + loop, "x " * 50, "a\n\na\nb\nb\r\n",
             "é|<b> &amp; $5 " * 4, "   x", " ".join(words(3000, 2)) + " " + loop + " z " + loop]
    got = documents([(i, t, None) for i, t in enumerate(texts)]).select("doc_id", quality.statistics(F.col("text")).alias("s")).collect()
    assert {r["doc_id"]: tuple(r["s"]) for r in got} == {i: by_hand(t) for i, t in enumerate(texts)}


def test_rules_learned_from_labels_hold_on_other_documents(spark, documents, words):
    def text(i):
        found = words(60, i)
        return " ".join(w + "##" if i % 4 == 0 else w for w in found)

    docs = documents([(i, text(i), "s") for i in range(600)] + [(None, None, None), (900, text(1) + " $5", "s")])
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(7, None), (None, 1)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judged(docs, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(600))
    assert kept[900] and not kept[None]
    good = quality.keep_good(docs, labels)
    assert good.columns == docs.columns and good.count() == 451


def test_no_labels_leave_the_base_limits(spark, documents, words):
    docs = documents([(1, " ".join(words(30, 1)), "s"), (2, "short", "s")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["doc_id"]: r["kept"] for r in quality.judged(docs, none).collect()} == {1: True, 2: False}
    assert quality.judged(documents([]), none).count() == 0


def test_counting_sends_as_many_rows_however_many_are_labelled(spark, monkeypatch):
    made, add = [], decision_list.added_up
    monkeypatch.setattr(decision_list, "added_up", lambda *args: made.append(add(*args)) or made[-1])
    data = spark.range(9000).selectExpr("id % 100 / 10D x", "1D y", "id % 100 < 20 positive", "int(id % 3) part")
    rules = decision_list.learn(data, ["x", "y"])
    assert [[t.feature for t in rule] for rule in rules] == [["x"]]
    assert made and all(m.shape[0] == 4 and m[:2].sum() == m[2:].sum() for m in made)


def test_counting_stays_inside_spark(spark, monkeypatch):
    plans, counts = [], decision_list._counts

    def planned(*args):
        made = counts(*args)
        plans.append(made._jdf.queryExecution().executedPlan().toString())
        return made

    monkeypatch.setattr(decision_list, "_counts", planned)
    data = spark.range(900).selectExpr("id % 100 / 10D x", "1D y", "id % 100 < 20 positive", "int(id % 3) part")
    assert decision_list.learn(data, ["x", "y"])
    assert plans and not any(word in plan for plan in plans for word in ("Arrow", "Python", "Generate", "Expand"))


def test_as_many_rules_as_there_are_kinds_of_junk(spark):
    # Made-up shares: twelve narrow bands of values are junk, the last one rare and extreme.
    rows = []
    for i in range(12_000):
        band = i % 25
        value = band + (i * 37 % 100) / 100 if i % 200 else 90.0 + i % 7
        rows.append((value, 1.0, band % 2 == 1 or value >= 90, i // 25 % 3))
    data = spark.createDataFrame(rows, "x double, y double, positive boolean, part int")
    rules = decision_list.learn(data, ["x", "y"])
    judged = data.select("positive", (decision_list.first_match(rules) > 0).alias("rejected")).groupBy("positive", "rejected").count().collect()
    count = {(r.positive, r.rejected): r["count"] for r in judged}
    assert len(rules) > 8 and count.get((True, False), 0) == 0 and count.get((False, True), 0) < 60
