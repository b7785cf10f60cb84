"""Workflow rows equal the single jobs they combine, and obey their laws."""

import pytest

from marketlens import jobs

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/{FOLDER}"


def test_direction_comparison_rows_match_single_models(spark, tables):
    rows = {r.model: r for r in jobs.direction_model_comparison(spark, tables).collect()}
    assert set(rows) == {"decision_tree", "naive_bayes", "logistic_regression", "knn"}
    for r in rows.values():
        assert r.tn + r.fp + r.fn + r.tp == r.n_test == r.hold_or_buy + r.sell_or_avoid
        assert r.accuracy == pytest.approx((r.tn + r.tp) / r.n_test)
    nb = jobs.naive_bayes_recommendation(spark, tables).first()
    got = rows["naive_bayes"]
    assert (got.n_test, got.hold_or_buy, got.sell_or_avoid, got.fp, got.fn) == (
        nb.n_test, nb.hold_or_buy, nb.sell_or_avoid, nb.fp, nb.fn)
    test_rows = jobs.prepared_rows(spark, tables).filter("split = 'test'").count()
    assert rows["knn"].n_test == test_rows == rows["decision_tree"].n_test


def test_regressor_comparison_and_study_run(spark, tables):
    rows = {r.model: r for r in jobs.close_regressor_comparison(spark, tables).collect()}
    test_rows = jobs.regression_inputs(spark, tables).filter("split = 'test'").count()
    assert set(rows) == {"tree_regressor", "forest_regressor"}
    assert all(r.n_test == test_rows and r.mae <= r.rmse for r in rows.values())
    study = {r.model: r for r in jobs.market_study_run(spark, tables).collect()}
    assert len(study) == 6
    assert {m for m, r in study.items() if r.task == "close"} == {"tree_regressor", "forest_regressor"}
    assert all(r.rmse is None and r.hold_or_buy is not None for r in study.values() if r.task == "direction")


def test_label_index_can_be_written_to_files(spark, tables, work_dir):
    found = jobs.label_index(spark, tables)
    found.write.parquet(work_dir)
    assert found.columns == ["obs_id", "LABEL", "label"]
    assert found.sparkSession.read.parquet(work_dir).count() == found.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
