"""Repeated passages against a plain Python version, on small rows made up for these tests."""

import pytest

from marketlens.llm.repeats import drop_repeats

BASE = [f"w{i}" for i in range(40)]


def plain(docs, n):
    """Kept words of each row, with windows looked up in a dictionary."""
    words = [(text or "").encode().split() for _, text in docs]
    ids = [-1 if doc_id is None else doc_id for doc_id, _ in docs]
    first = {}
    for doc_id, w in zip(ids, words):
        for s in range(len(w) - n + 1):
            key = tuple(w[s:s + n])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, w in zip(ids, words):
        gone = set()
        for s in range(len(w) - n + 1):
            if first[tuple(w[s:s + n])] < doc_id:
                gone.update(range(s, s + n))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("min_words", [5, 13])
def test_repeats_match_a_plain_search(spark, min_words):
    join = " ".join
    texts = [join(BASE), join(BASE), None, "", " \t\n", "one", join(BASE[5:18]), "x " + join(BASE[5:17]) + " y",
             "x " + join(BASE[3:20]) + " y " + join(BASE[10:30]), join(BASE[20:]) + "\n" + join(BASE[:20]), join(BASE).upper(),
             "the same " * 30, "the same " * 20 + "end", join(["Ä ö", *BASE[:15]]), "long " * 50_000, join(BASE[:12])]
    docs = [*enumerate(texts), (3, join(BASE[2:30])), (7, "x " + join(BASE[5:17]) + " y"), (None, join(BASE[8:26]))]
    frame = spark.createDataFrame([(*d, "a", 1) for d in docs], "doc_id long, text string, digest string, starts int")
    got = [(r.row.doc_id, r.row.text, r.n_words, r.n_removed, r.kept_text) for r in drop_repeats(frame, min_words, min(5, min_words)).collect()]
    want = [(*d, *p) for d, p in zip(docs, plain(docs, min_words))]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_maximal_repeats_are_listed(spark):
    rows = [(1, " ".join(BASE)), (2, "a b " + " ".join(BASE[4:24]) + " c " + " ".join(BASE[:13]))]
    found = {r.row.doc_id: r for r in drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].repeats == [] and [tuple(x) for x in found[2].repeats] == [(2, 20), (23, 13)]
    assert found[2].kept_text == "a b c"


def test_an_empty_table_gives_an_empty_table(spark):
    assert drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
