"""Shingle sets of short texts, alone and beside long ones."""

import pyarrow as pa
import pytest

from marketlens.llm.shingles import shingle_sets


@pytest.mark.parametrize("n", [4, 5])
def test_texts_of_few_words_have_the_shingles_of_a_plain_version(n):
    texts = [" ".join(f"w{i}" for i in range(k)) for k in range(7)] + [None, "a b", "a b"]
    alone = [shingle_sets(pa.array([t], pa.string()), n)[0].tolist() for t in texts]
    assert [s.tolist() for s in shingle_sets(pa.array(texts, pa.string()), n)] == alone
    words = [(t or "").split() for t in texts]
    plain = [len({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))}) if w else 0 for w in words]
    assert [len(s) for s in alone] == plain
    long = "word " * 300_000
    assert [s.tolist() for s in shingle_sets(pa.array([long, "a b", long]), n)][1] == shingle_sets(pa.array(["a b"]), n)[0].tolist()
