"""Learned jobs on the smallest tables, checked against brute-force versions and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.columns import MEASURES, PROFILE_COLUMNS

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/{FOLDER}"


def newton_logistic(x, y, iters=100):
    """Unpenalised logistic regression with intercept by Newton's method on standardised columns."""
    mu, sd = x.mean(0), x.std(0)
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    b = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ b))
        w = p * (1 - p)
        b = b + np.linalg.solve(z.T @ (z * w[:, None]), z.T @ (y - p))
    return np.concatenate([[b[0] - (b[1:] * mu / sd).sum()], b[1:] / sd])


def test_logistic_predictions_follow_the_coefficients(spark, tables):
    coef = {r.term: r.coefficient for r in jobs.logistic_coefficients(spark, tables).collect()}
    prepared = {r.obs_id: r.features for r in jobs.prepared_rows(spark, tables).collect()}
    for r in jobs.logistic_direction(spark, tables).collect():
        eta = coef["intercept"] + sum(coef[m] * v for m, v in zip(MEASURES, prepared[r.obs_id]))
        p_up = 1 / (1 + np.exp(-eta))
        assert r.probability[1] == pytest.approx(p_up, rel=1e-9, abs=1e-12)
        assert r.prediction == (1.0 if p_up > 0.5 else 0.0)


def test_pca_matches_numpy_eigenvectors(spark, tables):
    x = np.array([r.features for r in jobs.prepared_rows(spark, tables).collect()])
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(values)[::-1]
    ratio = values[order][:2] / values.sum()
    shares = {r.component: r for r in jobs.pca_explained_variance(spark, tables).collect()}
    assert [shares["PC1"].ratio, shares["PC2"].ratio] == pytest.approx(list(ratio), rel=1e-9)
    v1 = vectors[:, order[0]]
    v1 = v1 if v1[np.argmax(np.abs(v1))] > 0 else -v1
    ids = [r.obs_id for r in jobs.prepared_rows(spark, tables).collect()]
    proj = {r.obs_id: r.PC1 for r in jobs.pca_projection(spark, tables).collect()}
    assert [proj[i] for i in ids] == pytest.approx(list(x @ v1), rel=1e-6)


@pytest.mark.parametrize("job", ["decision_tree_close", "random_forest_close"])
def test_regressor_predictions_stay_within_training_closes(spark, tables, job):
    inputs = jobs.regression_inputs(spark, tables)
    lo, hi = inputs.filter("split = 'train'").agg(F.min("close"), F.max("close")).first()
    pred = getattr(jobs, job)(spark, tables)
    worst = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-9 <= worst[0] and worst[1] <= hi + 1e-9


@pytest.mark.parametrize("job", ["decision_tree_direction", "random_forest_close"])
def test_fitted_jobs_are_repeatable(spark, tables, job):
    first = sorted(tuple(r) for r in getattr(jobs, job)(spark, tables).collect())
    second = sorted(tuple(r) for r in getattr(jobs, job)(spark, tables).collect())
    assert first == second


def test_tree_leaf_shares_sum_to_one_and_equal_rows_agree(spark, tables):
    pred = jobs.decision_tree_direction(spark, tables).collect()
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in pred)
    assert all(r.prediction == (1.0 if r.probability[1] > r.probability[0] else 0.0) for r in pred)


def test_approx_quartiles_respect_the_rank_bound(spark, tables):
    from marketlens.operators.quotes import current_quotes

    current = current_quotes(spark.read.parquet(f"{tables}/quotes.parquet"))
    values = {c: [] for c in PROFILE_COLUMNS}
    for r in current.select(*PROFILE_COLUMNS).collect():
        for c in PROFILE_COLUMNS:
            v = r[c]
            if v is not None and not (isinstance(v, float) and np.isnan(v)):
                values[c].append(float(v))
    for r in jobs.approx_summary_stats(spark, tables).collect():
        vals = np.sort(values[r.column])
        n = len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = np.nonzero(vals == got)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
