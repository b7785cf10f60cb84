"""Vector codes against a plain version in Python integers, on small rows made up for these tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.vector_codes import Coding, compress_vectors, decode, exact_product

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, coding):
    """Codebooks and (code, error) per id, one number at a time."""
    rows = sorted(rows, key=lambda r: r[0])
    cut = lambda v: [v[i * len(v) // coding.parts:(i + 1) * len(v) // coding.parts] for i in range(coding.parts)]
    vectors = [cut([math.floor(coding.scale * x) for x in v]) for _, v in rows]
    books = [[v[p] for v in vectors[:coding.entries]] for p in range(coding.parts)]
    near = lambda part, book: min((sum((a - b)**2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))
    for _ in range(coding.rounds):
        for p, book in enumerate(books):
            groups = [[] for _ in book]
            for v in vectors:
                groups[near(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
    found = [[near(part, book) for part, book in zip(v, books)] for v in vectors]
    return books, {r[0]: (bytes(i for _, i in f), sum(e for e, _ in f)) for r, f in zip(rows, found)}


@pytest.mark.parametrize("parts", [1, 4])
def test_codes_match_whole_number_arithmetic(spark, parts):
    rng = np.random.default_rng(5)
    coding = Coding(parts=parts, entries=6, rounds=3)
    good = [(i, [float(np.float32(x)) for x in rng.normal(0, 1 + 999 * (i % 3), 8)]) for i in range(60)]
    good += [(i + 60, good[i][1]) for i in range(10)]
    bad = [(100, None), (101, [None] * 8), (102, [float("nan")] * 8), (-5, [1.0] * 7 + [float("-inf")])]
    frame = spark.createDataFrame([(i, v, i % 2 or None, "x") for i, v in good + bad], SCHEMA).repartition(5)
    coded, books = compress_vectors(frame, coding)
    want_books, want = plain(good, coding)
    assert books.tolist() == want_books
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want


def test_products_are_exact_where_floats_round():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**29, 2**29, (7, 8)), rng.integers(-2**29, 2**29, (5, 8))
    assert exact_product(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]


def test_codes_are_decoded_to_near_vectors(spark):
    rows = [(i, [i / 8 + j for j in range(8)], 0, "x") for i in range(8)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    back = {r.vec_id: r.v for r in coded.select("vec_id", decode(F.col("code"), books).alias("v")).collect()}
    assert all(np.allclose(back[i], v, atol=1 / 4096) for i, v, _, _ in rows)


def test_tables_without_usable_vectors_give_empty_tables(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 0, "x")], SCHEMA))
    assert coded.count() == 0 and books.size == 0


def test_vectors_of_unequal_length_fail(spark):
    with pytest.raises(Exception, match="one length"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 8, 0, "x"), (2, [1.0] * 16, 0, "x")], SCHEMA))[0].count()
