"""Compress vectors to short codes by product quantisation in whole numbers.

Components become fixed-point integers. Vectors are cut into equal parts, each with a codebook of its
own that k-means improves. All distances are exact: integers are broken into limbs so small that a
matrix product of limbs stays below 2^53 in float64, and the products are put together again as 64-bit
integers. Sums are exact too, so the codes are the same however the rows are partitioned.

Only codebooks and one sum per codebook component reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketlens.llm.columns import saved

#: Fixed-point components stay below this, so that squared distances of up to 64 of them fit 64 bits.
LARGEST = 1 << 27


@dataclass(frozen=True)
class Coding:
    """Fixed-point steps per unit, parts per vector, entries per codebook (at most 256) and k-means rounds."""

    scale: int = 4096
    parts: int = 8
    entries: int = 16
    rounds: int = 6


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Floats of at most ``bits - 1`` bits and a sign that add up to ``x`` when each is shifted by ``bits`` more than the last."""
    out, half = [], 1 << bits - 1
    while x.any() or not out:
        low = (x + half & (1 << bits) - 1) - half
        out.append(low.astype(np.float64))
        x = x - low >> bits
    return out


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot products of the rows of two 64-bit integer matrices, without rounding."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest codebook entry, the first of equally near ones, and its squared distance."""
    distance = (vectors**2).sum(axis=1)[:, None] - 2 * exact_product(vectors, book) + (book**2).sum(axis=1)
    code = distance.argmin(axis=1)
    return code, distance[np.arange(len(code)), code]


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """A batch of vectors as an array of parts by vectors by components."""
    flat, lengths = column.flatten().to_numpy().astype(np.int64), np.unique(column.value_lengths())
    if len(lengths) > 1 or lengths.sum() % parts:
        raise ValueError(f"Vectors need one length that is a multiple of {parts}, not {lengths.tolist()}")
    return flat.reshape(len(column), parts, int(lengths.sum()) // parts).swapaxes(0, 1)


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and component sums of the vector parts nearest to each entry, as (cell, total) rows."""
    parts, entries, width = books.shape
    totals = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        for p, vectors in enumerate(_parts(batch.column("v"), parts)):
            code, _ = nearest(vectors, books[p])
            for e in np.unique(code):
                chosen = vectors[code == e]
                totals[p, e] += np.append(chosen.sum(axis=0), len(chosen))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size, dtype=np.int32)), pa.array(totals.ravel())], ["cell", "total"])


def fixed_point(vectors: DataFrame, coding: Coding = Coding(), id_col: str = "vec_id", vector_col: str = "embedding",
                label_col: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the components as whole steps, rounded down.

    Rows whose vector is null or holds null, NaN or infinite components are left out. A component beyond
    ``LARGEST`` steps fails the job.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    step = lambda c: F.floor(c * coding.scale)
    checked = lambda c: F.when(F.abs(step(c)) < LARGEST, step(c)).otherwise(F.raise_error(F.lit("vector component too large")).cast("long"))
    return vectors.filter(x.isNotNull() & usable).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.transform(x, checked).cast("array<int>").alias("v"))


def train_codebooks(fixed: DataFrame, coding: Coding = Coding()) -> np.ndarray:
    """Codebooks (parts by entries by components) after all rounds of k-means on ``fixed`` (``vec_id``, ``v``).

    They start as the parts of the vectors with the smallest ids, equal ids in the order of their components. Entries that no
    part is nearest to stay as they are. Fewer vectors than entries give smaller codebooks.
    """
    starts = [r.v for r in fixed.orderBy(F.asc_nulls_last("vec_id"), "v").limit(coding.entries).collect()]
    books = _parts(pa.array(starts, pa.list_(pa.int32())), coding.parts)
    for _ in range(coding.rounds if starts else 0):
        now = books
        sums = fixed.select("v").mapInArrow(lambda b: _sums(b, now), "cell int, total long")
        cells = sums.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("cell").collect()
        totals = np.array([int(r.total) for r in cells], object).reshape(*books.shape[:2], -1)
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books).astype(np.int64)
    return books


def encode(fixed: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an entry number per part, one byte each) and ``error``, the squared distance to the coded vector."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(vectors, book) for vectors, book in zip(_parts(batch.column("v"), len(books)), books)]
            codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in fixed.schema}
    return fixed.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode(code: Column, books: np.ndarray, coding: Coding = Coding()) -> Column:
    """The vectors that codes stand for, up to half a step per component."""

    def vectors(codes: pa.Array) -> pa.Array:
        return pa.array([None if c is None else ((np.concatenate([b[i] for b, i in zip(books, c)]) + 0.5) / coding.scale).tolist()
                         for c in codes.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(vectors, ArrayType(DoubleType()))(code)


def compress_vectors(vectors: DataFrame, coding: Coding = Coding(), id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """The coded vectors, as ``encode`` returns them, and the codebooks.

    Rows without a usable vector are left out. Repeated rows are coded alike and each counts in k-means.
    Other columns are ignored; an empty table gives an empty table and empty codebooks.
    """
    fixed = saved(fixed_point(vectors, coding, id_col, vector_col, label_col), "fixed_vectors")
    books = train_codebooks(fixed, coding)
    return encode(fixed, books), books
