import collections
import math
import random
import uuid
import zlib

import numpy as np
import pytest

from matchlake.llm import language_model


def test_counts_by_hand_and_gain_on_held_out_text(documents, words):
    # Made-up text in which the second word of each pair depends on the first.
    pair = {w: words(1, 50 + i)[0] for i, w in enumerate(sorted(set(words(60, 1))))}
    heads = sorted(pair)
    rows = [(i, " ".join(f"{heads[(i * k) % len(heads)]} {pair[heads[(i * k) % len(heads)]]}" for k in range(1, 80)), "s") for i in range(300)]
    rows += [(900, None, "s"), (901, "", "s"), (902, "Never seen", "s"), (902, "Never seen", "s")]
    got = language_model.score(documents(rows)).collect()
    counts = collections.Counter()
    tokens = {i: (t or "").lower().split() + ["</end>"] for i, t, _ in rows}
    for i, _, _ in rows:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            counts.update(tokens[i])
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)


def test_a_single_document_of_many_teaches_its_word_order(documents):
    # Made-up text: in each of 30 documents among 20,000 others, a marker word is always followed by the same common word.
    rng = random.Random(3)
    common = [f"c{i}" for i in range(10)]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(21_000)]
    learnt, unseen = (iter([i for i in range(20_000, 21_000) if held[i] == h]) for h in (False, True))
    rows = [(i, " ".join(rng.choices(common, k=8)), "s") for i in range(20_000)]
    pairs = []
    for n in range(30):
        right, wrong = (" ".join([f"marker{n} {common[k % 10]}"] * 40) for k in (n, n + 5))
        pairs.append((next(unseen), next(unseen)))
        rows += [(next(learnt), right, "t"), (pairs[-1][0], right, "t"), (pairs[-1][1], wrong, "t")]
    got = {r["doc_id"]: r["score"] for r in language_model.score(documents(rows)).filter("doc_id >= 20000").collect()}
    assert all(got[a] > got[b] + 5 for a, b in pairs)


def test_empty_table(documents):
    assert language_model.score(documents([])).count() == 0


def test_gradient_steps_equal_a_plain_loop_over_nodes():
    rng = np.random.default_rng(5)
    many = language_model.STEP_TOKENS + 300  # two steps
    features = rng.integers(0, 50, (4, many))
    target = rng.integers(0, language_model.CLASSES, many)
    odds = language_model.corpus_odds(np.bincount(target, minlength=language_model.CLASSES))
    weights = np.zeros((language_model.CLASSES, language_model.FEATURES), dtype=np.float32)
    language_model._fit(weights.reshape(-1), np.ones(language_model.FEATURES), odds, features, target)
    plain, used = collections.Counter(), collections.Counter()
    for step in (range(language_model.STEP_TOKENS), range(language_model.STEP_TOKENS, many)):
        used.update(int(f) for i in step for f in features[:, i])
        change = collections.Counter()
        for i in step:
            place = int(target[i]) + language_model.CLASSES  # leaves follow the inner nodes
            while place > 1:
                node, half = place // 2, 1 - 2 * (place % 2)
                margin = half * (odds[node] + sum(plain[node, int(f)] for f in features[:, i]))
                for f in features[:, i]:
                    change[node, int(f)] += language_model.RATE / math.sqrt(1 + used[int(f)]) * half / (1 + math.exp(margin))
                place = node
        for at, value in change.items():
            plain[at] += value
    assert all(weights[at] == pytest.approx(value, abs=1e-3) for at, value in plain.items())
    assert np.count_nonzero(weights) <= len(plain)


def test_each_text_is_split_into_words_at_most_twice(documents, monkeypatch, tmp_path):
    # Made-up text. Every call leaves a file, since tasks run in other processes.
    find = language_model.tokens_of

    def noted(texts):
        for t in texts:
            (tmp_path / f"{t.split()[0]}-{uuid.uuid4().hex}").touch()
        return find(texts)

    monkeypatch.setattr(language_model, "tokens_of", noted)
    language_model.score(documents([(i, f"t{i} some words", "s") for i in range(20)])).collect()
    calls = collections.Counter(p.name.split("-")[0] for p in tmp_path.iterdir())
    assert len(calls) == 20 and max(calls.values()) == 2  # for the counts and for the stored text
