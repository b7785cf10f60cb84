"""Containment of short texts in long ones, on made-up words."""

import pyarrow as pa
from pyspark.sql import functions as F

from marketlens.llm.fingerprints import containment, containment_of, fingerprint, sketch
from marketlens.llm.shingles import shingle_sets


def _sketches(texts):
    return [sketch(s) for s in shingle_sets(pa.array(texts), 5)]


def test_short_texts_are_not_contained_in_an_unrelated_long_one():
    long, none = _sketches([" ".join(f"long{i}" for i in range(30_000)), " "])
    found = [containment_of(s, long) for s in _sketches([" ".join(f"short{k}x{i}" for i in range(14)) for k in range(200)])]
    assert set(found) == {0.0, None} and containment_of(none, long) == 1.0


def test_short_parts_of_a_long_text_are_contained_or_unknown():
    words = [f"long{i}" for i in range(30_000)]
    long, *parts = _sketches([" ".join(words), *[" ".join(words[i:i + 14]) for i in range(0, 2800, 14)]])
    assert {containment_of(p, long) for p in parts} == {1.0, None}


def test_unknown_containment_is_null_in_a_column(spark):
    texts = [(" ".join(f"short{k}x{i}" for i in range(5)), " ".join(f"long{i}" for i in range(9_000))) for k in range(20)]
    rows = spark.createDataFrame(texts, "a string, b string").select(containment(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("c"))
    assert None in {r.c for r in rows.collect()} <= {0.0, None}
