"""Stages of the corpus pipeline on small made-up documents."""

from corpus_pipeline import drop_near_duplicates


def test_near_duplicate_stage_tells_rows_with_one_id_apart(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (4, b + " more"), (None, c), (None, "alone"), (None, "alone"), (5, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    out = drop_near_duplicates(spark, docs, "")
    left = [(r.doc_id, r.text) for r in out.collect()]
    assert out.columns == docs.columns and len(left) == 5
    assert {(1, a), (3, c), (None, "alone"), (5, None)} < set(left) and {(2, b), (4, b + " more")} & set(left)


def test_near_duplicates_go_whatever_else_the_table_holds(spark):
    # Made-up rows; the further columns have the names that the stage uses itself.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, text + " more"), (4, "two words"), (4, "two words"), (4, "other words"), (None, "no id"), (5, None)]
    docs = spark.createDataFrame([(*r, "a", 7, True, "x") for r in rows], "doc_id long, text string, row_id string, first_key int, shared boolean, row string")
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted([(r.doc_id, r.text, r.row) for r in left.collect()], key=repr) == sorted(
        [(d, t, "x") for d, t in [(1, text), (4, "two words"), (4, "other words"), (None, "no id"), (5, None)]], key=repr)
