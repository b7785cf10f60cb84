"""Principal components of a feature array, fitted on the whole table.

The sample covariance matrix comes from one distributed aggregation of
co-moments; only the d x d matrix reaches the
Spark driver, where NumPy takes its eigen-decomposition. Projections are plain
column expressions with the loadings as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.comoments import pair_moments


@dataclass
class PrincipalComponents:
    eigenvalues: np.ndarray  # all d eigenvalues, descending
    components: np.ndarray  # d x k loadings, column i is component i + 1
    n_rows: int = 0  # rows the covariance was computed from

    @property
    def explained_ratio(self) -> np.ndarray:
        return self.eigenvalues[: self.components.shape[1]] / self.eigenvalues.sum()


def covariance_matrix(df: DataFrame, features: str = "features", d: int | None = None) -> np.ndarray:
    """Sample covariance of the elements of an array column, as a d x d array."""
    return covariance_and_count(df, features, d)[0]


def covariance_and_count(df: DataFrame, features: str = "features", d: int | None = None) -> tuple[np.ndarray, int]:
    """Sample covariance of an array column's elements and the number of rows.

    Rows are combined on their tasks (:func:`pair_moments`), so d(d+1)/2 small
    results reach the Spark driver.
    """
    if d is None:
        d = df.select(F.size(features)).first()[0]
    cov, n = np.zeros((d, d)), 0
    for r in pair_moments(df, F.col(features)).collect():
        cov[r["i"], r["j"]] = cov[r["j"], r["i"]] = r["joint"] / (r["n"] - 1) if r["n"] > 1 else np.nan
        n = max(n, r["n"])
    return cov, n


def fit_pca(df: DataFrame, features: str = "features", k: int = 2, d: int | None = None) -> PrincipalComponents:
    """Top-k unit eigenvectors of the covariance, each with its largest-magnitude entry positive."""
    cov, n = covariance_and_count(df, features, d)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors[:, :k].copy()
    for i in range(k):
        if comps[np.argmax(np.abs(comps[:, i])), i] < 0:
            comps[:, i] = -comps[:, i]
    return PrincipalComponents(values, comps, n)


def project(df: DataFrame, pcs: PrincipalComponents, features: str = "features", id_col: str = "obs_id",
            prefix: str = "PC") -> DataFrame:
    """(id, PC1..PCk): raw, uncentred rows times the loadings."""
    x = F.col(features)
    cols = []
    for i in range(pcs.components.shape[1]):
        terms = [x[j] * F.lit(float(pcs.components[j, i])) for j in range(pcs.components.shape[0])]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        cols.append(total.alias(f"{prefix}{i + 1}"))
    return df.select(id_col, *cols)


def explained_variance(spark: SparkSession, pcs: PrincipalComponents, prefix: str = "PC") -> DataFrame:
    """(component, ratio, pct, total_ratio): variance share per component.

    pct is 100 * ratio rounded to 2 decimals, halves to even.
    """
    ratios = [float(r) for r in pcs.explained_ratio]
    rows = [(f"{prefix}{i + 1}", r) for i, r in enumerate(ratios)]
    df = spark.createDataFrame(rows, "component string, ratio double")
    total = float(sum(ratios))
    return df.select("component", "ratio", F.bround(F.col("ratio") * 100, 2).alias("pct"), F.lit(total).alias("total_ratio"))
