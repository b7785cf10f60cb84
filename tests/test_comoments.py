"""Pair moments of wide tables against NumPy, and models that do not depend on how rows are partitioned."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.comoments import pair_moments
from marketlens.operators.regressors import random_forest_close
from marketlens.operators.stats import correlation_matrix


def expected(a, b):
    both = np.isfinite(a) & np.isfinite(b)
    a, b = a[both], b[both]
    return None if len(a) < 2 or np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]


@pytest.mark.parametrize("parts", [1, 7])
def test_correlations_skip_missing_values_by_pair(spark, parts):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(400, 6)) + 1e6
    rows[:, 1] += rows[:, 0]
    rows[draw.random(rows.shape) < 0.3] = np.nan
    rows[5, 0], rows[6, 2] = np.inf, -np.inf
    # Column 3 varies, but not where column 4 is present; column 5 never shares a row with column 0.
    rows[np.isfinite(rows[:, 4]), 3] = 0.1
    rows[np.isfinite(rows[:, 0]), 5] = np.nan
    cols = [f"c{i}" for i in range(6)] + ["empty"]
    data = [(*[None if k % 2 and np.isnan(x) else float(x) for k, x in enumerate(r)], None) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} double" for c in cols)).repartition(parts)
    got = {(r.col_a, r.col_b): r.corr for r in correlation_matrix(df, cols).collect()}
    assert len(got) == 49 and got["empty", "c0"] is None and got["c3", "c4"] is None and got["c0", "c5"] is None
    for i in range(6):
        for j in range(6):
            want = expected(rows[:, i], rows[:, j])
            assert got[cols[i], cols[j]] == (None if want is None else pytest.approx(want, abs=1e-9))
    assert set(r.corr for r in correlation_matrix(df.limit(0), cols).collect()) == {None}


def test_three_hundred_columns(spark):
    values = F.transform(F.sequence(F.lit(1), F.lit(300)), lambda c: F.sin(F.col("id") * c))
    df = spark.range(0, 20_000, 1, 8).select(values.alias("v"))
    found = pair_moments(df, F.col("v"))
    assert found.count() == 45_150 and found.filter("n != 20000 or not varies").isEmpty()


def test_forest_does_not_depend_on_partitions(spark):
    rows = spark.range(600).select(
        F.col("id").alias("obs_id"), F.array(F.sin("id"), F.cos(F.col("id") * 3), F.col("id") % 17.0).alias("features"),
        (F.sin("id") * 5 + F.col("id") % 17).alias("close"), F.when(F.col("id") % 4 == 0, "test").otherwise("train").alias("split"))
    runs = [{r.obs_id: r.prediction for r in random_forest_close(rows.repartition(n)).collect()} for n in (1, 4, 13)]
    assert len(runs[0]) == 150 and runs[0] == pytest.approx(runs[1], abs=1e-9) and runs[0] == pytest.approx(runs[2], abs=1e-9)
