"""Personal data and secrets; all names, numbers and keys here are made up for the tests."""

import random
import re

from matchlake.llm import personal_data, secrets


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(personal_data.KINDS[k], a, b) for a, k, b in sorted(out)]


def test_personal_patterns_equal_plain_expressions():
    rng = random.Random(1)
    parts = ["@", "a", "b.c", ".", "1", "2", "255", "1.2", "+", "+1", " ", "-", "(", ")", "é", "%", "4111111111111111", "_"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal_data.pattern_spans(text) == plain_personal(text)


def test_other_spellings_of_found_entities_are_added(documents):
    text = "Call +1 (499) 555-6503, or 499 555 6503; write ann@mail.example.com, ann (at) mail.example.com. Not 123 456 7890."
    rows = [(1, text, "s"), (2, "Only 499 555 6503 here", "s"), (3, None, "s"), (4, "", None)]
    got = {r["doc_id"]: r for r in personal_data.find(documents(rows)).collect()}
    assert [text[s["start"]:s["end"]] for s in got[1]["spans"]] == [
        "+1 (499) 555-6503", "499 555 6503", "ann@mail.example.com", "ann (at) mail.example.com"]
    assert len(got[1]["base"]) == 2
    assert all(not got[i]["spans"] for i in (2, 3, 4))
    masked = {r["doc_id"]: r["text"] for r in personal_data.masked(documents(rows)).collect()}
    assert masked[1] == "Call <phone>, or <phone>; write <email>, <email>. Not 123 456 7890."
    assert masked[2] == rows[1][1] and masked[3] is None
    assert personal_data.find(documents([])).count() == 0


def test_secret_patterns_equal_plain_expressions():
    rng = random.Random(2)
    parts = ["token", "ToKen", "secret", "api_key", '"', "'", " ", "=", ":", "abcdef012345", "AKIA", "ABCDEFG", "0123456", "é", "ſecret"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        out = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A) if len(m[1]) >= 12]
        out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert secrets.pattern_spans(text) == [(secrets.KINDS[k], a, b) for a, k, b in sorted(out)]


def test_copied_examples_are_told_from_live_values(documents):
    live, example = "ghp_" + "a1B2c3D4e5F6" * 3, "ghp_" + "Z9y8X7w6V5u4" * 3
    rows = [(1, f"export {live}", "one")] + [(i, f"docs say {example}", f"s{i}") for i in range(2, 8)] + [(9, None, None)]
    got = {r["doc_id"]: r for r in secrets.find(documents(rows)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[1]["spans"]] == [("access", 7, 47)] and got[1]["n_live"] == 1
    assert all(not got[i]["spans"] and got[i]["n_live"] == 0 for i in (2, 7, 9))


def test_an_example_copied_within_one_source_is_not_live(documents):
    # Both keys are made up; the first stands in 40 different texts, the second in 40 copies of one text.
    example, live = "ghp_" + "Z9y8X7w6V5u4" * 3, "ghp_" + "a1B2c3D4e5F6" * 3
    rows = [(i, f"page {i} says {example}", "one") for i in range(40)] + [(100 + i, f"export {live}", "one") for i in range(40)]
    for r in secrets.find(documents(rows)).collect():
        assert (len(r["spans"]), r["n_live"]) == ((1, 1) if r["doc_id"] >= 100 else (0, 0))


def test_mentions_are_found_without_a_pattern_match_beside_them(documents):
    texts = ["Write to ann (at) mail.example.com soon", "Please call me at 499 555 6503 or later 499 555 6503",
             "Order 499 555 6503 has shipped", "They call it off on 2024-05-17"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.masked(documents(rows)).collect()}
    assert masked == {0: "Write to <email> soon", 1: "Please call me at <phone> or later <phone>", 2: texts[2], 3: texts[3]}


def test_very_long_runs_take_linear_time():
    import time

    for text in ("a" * 1_000_000 + " (at) b", "f0" * 500_000, "a (at) " * 100_000, "x@" * 300_000, "1-" * 400_000):
        start = time.process_time()
        personal_data.open_mentions(text, personal_data.pattern_spans(text))
        assert time.process_time() - start < 3
    text = "mail " + "a" * 1_000_000 + " (at) mail [dot] example.com"
    assert personal_data.open_mentions(text, []) == [("email", 5, len(text))]
