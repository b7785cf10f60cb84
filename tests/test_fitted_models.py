"""Stored models, their reports and their tuning, against brute force and the laws that the results obey."""

import numpy as np
import pytest

from marketlens import jobs
from marketlens.columns import MEASURES
from marketlens.functions import feature_array

MODELS = {"decision_tree", "naive_bayes", "logistic_regression", "knn"}


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def prepared(spark, tables):
    return jobs.prepared_rows(spark, tables).checkpoint()


def arrays(rows):
    rows = sorted(rows, key=lambda r: r[0])
    return np.array([r[0] for r in rows]), np.array([list(r[1]) for r in rows], float), np.array([r[2] for r in rows], float)


def nearest_labels(x, ids, train, labels, k):
    """Labels of the k nearest rows; squares are added in column order, equal distances go to the smaller id."""
    total = np.zeros(len(train))
    for j in range(train.shape[1]):
        total = total + (x[j] - train[:, j]) ** 2
    return labels[np.lexsort((ids, np.sqrt(total)))[:k]]


def test_every_complete_line_gets_advice(spark, tables, prepared):
    lines = jobs.load_quote_drops(spark, tables).dropna(subset=MEASURES)
    lines = {r.line_id: r for r in lines.select("line_id", "ticker", "trade_date", feature_array(MEASURES).alias("x")).collect()}
    got = {(r.line_id, r.model): r for r in jobs.recommend_from_drops(spark, tables).collect()}
    ids, x, y = arrays(prepared.filter("split = 'train'").select("obs_id", "features", "label").collect())
    kept = (x >= 0).all(axis=1)
    log_prior = np.log([(y[kept] == c).mean() for c in (0, 1)])
    sums = np.array([x[kept & (y == c)].sum(axis=0) + 1 for c in (0, 1)])
    log_theta = np.log(sums / sums.sum(axis=1, keepdims=True))
    assert {k for k in got} == {(i, m) for i, r in lines.items() for m in MODELS if m != "naive_bayes" or min(r.x) >= 0}
    for (line_id, model), r in got.items():
        line = lines[line_id]
        assert (r.ticker, r.trade_date) == (line.ticker, line.trade_date)
        assert sum(r.probability) == pytest.approx(1) and r.recommendation == ("hold_or_buy" if r.prediction == 1 else "sell_or_avoid")
        if model == "knn":
            votes = nearest_labels(line.x, ids, x, y, 2)
            assert r.probability == [1 - votes.mean(), votes.mean()] and r.prediction == float(votes.mean() > 0.5)
        if model == "naive_bayes":
            score = log_prior + log_theta @ np.array(line.x)
            assert r.prediction == float(score[1] > score[0]) or abs(score[1] - score[0]) < 1e-6 * abs(score[0])


def test_report_obeys_its_laws_and_agrees_with_the_comparison(spark, tables):
    rows = {(r.model, r["class"]): r for r in jobs.fitted_classification_report(spark, tables).collect()}
    compared = {r.model: r for r in jobs.direction_model_comparison(spark, tables).collect()}
    assert len(rows) == 20 and {m for m, _ in rows} == MODELS
    for m, c in compared.items():
        accuracy = rows[m, "accuracy"]
        assert accuracy.f1 == pytest.approx(c.accuracy) and accuracy.support == c.n_test and accuracy.precision is None
        assert accuracy.mae == pytest.approx(1 - c.accuracy) and accuracy.rmse ** 2 == pytest.approx(accuracy.mae)
        assert rows[m, "weighted avg"].recall == pytest.approx(c.accuracy)
        assert (rows[m, "UP"].support, rows[m, "DOWN"].support) == (c.fn + c.tp, c.tn + c.fp)
