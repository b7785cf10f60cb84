"""Counts, means and co-moments of every pair of columns, for tables of any width.

Each task reads its rows in batches and turns a batch into a few matrix products, so a row costs
no more than its own values, however many pairs they form. The matrices of two batches merge
without loss of precision, because every sum is taken around the batch's own means; a task
passes on one row per pair. Its memory grows with the square of the columns, never with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PARTIAL = ("i int, j int, n double, mean_i double, mean_j double, spread_i double, spread_j double, joint double, "
           "low_i double, high_i double, low_j double, high_j double")


@dataclass
class Moments:
    """Matrices over the rows where both columns are present; entry [a, b] describes column a, but for ``n`` and ``joint``."""

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray  # sum of squared distances from the mean
    joint: np.ndarray  # sum of products of both columns' distances from their means
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def none(cls, d: int) -> Moments:
        zero = lambda: np.zeros((d, d))
        return cls(zero(), zero(), zero(), zero(), np.full((d, d), np.inf), np.full((d, d), -np.inf))

    def add(self, rows: np.ndarray) -> None:
        """Merges the moments of ``rows``, whose missing values are NaN."""
        there = ~np.isnan(rows)
        seen = there.astype(float)
        centre = np.where(there, rows, 0).sum(0) / np.maximum(seen.sum(0), 1)
        around = np.where(there, rows - centre, 0)
        n, total = seen.T @ seen, around.T @ seen
        some = np.maximum(n, 1)
        mean = total / some + centre[:, None]
        both = self.n + n
        shift, weight = np.where(n > 0, mean - self.mean, 0), self.n * n / np.maximum(both, 1)
        self.joint += around.T @ around - total * total.T / some + shift * shift.T * weight
        self.spread += (around ** 2).T @ seen - total ** 2 / some + shift ** 2 * weight
        self.mean += shift * n / np.maximum(both, 1)
        self.n = both
        self._widen(rows, there)

    def _widen(self, rows: np.ndarray, there: np.ndarray) -> None:
        """Extends the ranges of columns that have not varied yet; those of others are of no further use."""
        for b in np.flatnonzero((self.low >= self.high).any(0)):
            a = np.flatnonzero(self.low[:, b] >= self.high[:, b])
            part, known = rows[there[:, b]][:, a], there[there[:, b]][:, a]
            self.low[a, b] = np.minimum(self.low[a, b], np.where(known, part, np.inf).min(0, initial=np.inf))
            self.high[a, b] = np.maximum(self.high[a, b], np.where(known, part, -np.inf).max(0, initial=-np.inf))

    def pairs(self) -> pa.RecordBatch:
        """One row per pair of columns (i <= j) that share a row."""
        i, j = np.nonzero(np.triu(self.n))
        sides = [m[x, y] for m in (self.mean, self.spread) for x, y in ((i, j), (j, i))]
        ranges = [m[x, y] for x, y in ((i, j), (j, i)) for m in (self.low, self.high)]
        columns = [i.astype(np.int32), j.astype(np.int32), self.n[i, j], *sides, self.joint[i, j], *ranges]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PARTIAL.split(", ")])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        if batch.num_rows:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            found = found or Moments.none(rows.shape[1])
            found.add(np.where(np.isfinite(rows), rows, np.nan))
    if found:
        yield found.pairs()


def pair_moments(df: DataFrame, values: Column) -> DataFrame:
    """``i``, ``j``, ``n``, ``spread_i``, ``spread_j``, ``joint``, ``varies`` for each pair i <= j of elements of ``values``.

    ``values`` is an array of numbers, equally long in every row; null arrays are left out. NaN and infinite
    elements count as missing. Every pair uses the rows where both of its elements are present; pairs without
    such a row are left out, so an empty table gives an empty table. ``varies`` tells whether neither element is
    constant there, which rounding cannot blur.
    """
    partial = df.select(values.cast("array<double>").alias("values")).filter("values is not null").mapInArrow(_moments, PARTIAL)
    pair = W.partitionBy("i", "j")
    off = lambda side: F.col(f"mean_{side}") - F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair) / F.sum("n").over(pair)
    placed = partial.withColumn("off_i", off("i")).withColumn("off_j", off("j"))
    merged = lambda own, a, b: F.sum(F.col(own) + F.col("n") * F.col(a) * F.col(b)).alias(own)
    varies = (F.min("low_i") < F.max("high_i")) & (F.min("low_j") < F.max("high_j"))
    return placed.groupBy("i", "j").agg(
        F.sum("n").cast("bigint").alias("n"), merged("spread_i", "off_i", "off_i"), merged("spread_j", "off_j", "off_j"),
        merged("joint", "off_i", "off_j"), varies.alias("varies"))
