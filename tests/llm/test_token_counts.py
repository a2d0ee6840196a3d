import os
import random

import pytest

from matchlake.llm import token_counts

sentencepiece = pytest.importorskip("sentencepiece")


def test_counts_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    parts = ["a", "e", "the", " the", " ", "  ", "\n", "\t", "\r", "é", "①", "😀", "<s>", "</s>", "<0x0A>", "▁", "　", "\x00", "ing", "aaaa", "Übung"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(5000)]
    texts += [None, "", " " * 1000, "a" * 3000, " " * 300 + "x", "".join(rng.choice("abcdeinorst") for _ in range(5000))]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in
           token_counts.with_token_counts(documents([(i, t, None) for i, t in enumerate(texts)]), path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
