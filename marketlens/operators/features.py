"""Feature preparation: feature arrays, label and value indexing, encodings, splits.

Splits are functions of the row id alone (an MD5-based hash), so train and test
membership never changes with partitioning, row order or other rows, and every
model of a study shares one split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.columns import LABEL, MEASURES, REGRESSION_FEATURES
from marketlens.functions import feature_array, hash_split, l1_normalized, unit_hash


def model_inputs(df: DataFrame, feature_cols: Sequence[str] = MEASURES, target: str = LABEL,
                 id_col: str = "obs_id") -> DataFrame:
    """(id, features..., target): only the model's columns, as a projection the scan can prune to."""
    return df.select(id_col, *feature_cols, target)


def assemble_features(df: DataFrame, cols: Sequence[str] = MEASURES, id_col: str = "obs_id",
                      out: str = "features") -> DataFrame:
    """(id, features): the raw columns packed in order into an array of doubles."""
    return df.select(id_col, feature_array(cols).alias(out))


def l1_normalize(df: DataFrame, col: str = "features", out: str = "norm_features") -> DataFrame:
    """Adds ``out``: ``col`` divided by the sum of its absolute values."""
    return df.withColumn(out, l1_normalized(col))


def random_split(df: DataFrame, id_col: str = "obs_id", seed: int = 42,
                 train_fraction: float = 0.75, out: str = "split") -> DataFrame:
    """Adds ``out``: 'train' or 'test', independently per row from its id."""
    return df.withColumn(out, hash_split(id_col, seed, train_fraction))


def prepare_dataset(ready: DataFrame, feature_cols: Sequence[str] = MEASURES, label: str = LABEL,
                    id_col: str = "obs_id", seed: int = 42, train_fraction: float = 0.75,
                    normalize: bool = False, split_col: str | None = None) -> DataFrame:
    """Model-ready rows as (id, features[, norm_features], label, split).

    A 0/1 label passes through unchanged as a double, so 1 always means UP.
    ``split_col`` names a caller-supplied train/test column to use in place of
    the hash split, e.g. a time-based backtest split.
    """
    cols = [F.col(id_col), feature_array(feature_cols).alias("features")]
    if normalize:
        cols.append(l1_normalized(feature_array(feature_cols)).alias("norm_features"))
    cols.append(F.col(label).cast("double").alias("label"))
    split = F.col(split_col) if split_col else hash_split(id_col, seed, train_fraction)
    cols.append(split.alias("split"))
    return ready.select(*cols)


def regression_inputs(ready: DataFrame, feature_cols: Sequence[str] = REGRESSION_FEATURES,
                      target: str = "Close", id_col: str = "obs_id", seed: int = 42,
                      train_fraction: float = 0.75, split_col: str | None = None) -> DataFrame:
    """(id, features, close, split): the target never appears among the features."""
    if target in feature_cols:
        raise ValueError(f"target {target!r} must not be a feature")
    split = F.col(split_col) if split_col else hash_split(id_col, seed, train_fraction)
    return ready.select(
        id_col,
        feature_array(feature_cols).alias("features"),
        F.col(target).cast("double").alias(target.lower()),
        split.alias("split"),
    )


def frequency_ranks(df: DataFrame, col: str) -> DataFrame:
    """(value, rank) for each distinct non-null value of ``col``.

    Rank 0 is the most frequent value; equal counts are ordered by the value's
    text ascending, compared as strings (so 10 comes before 2). The distinct
    values are range-sorted across the cluster and ranked with per-partition
    offsets, so no single task holds them all; one task adds up the counts of
    the sorted partitions.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).count()
    ordered = (
        counts.withColumn("_text", F.col(col).cast("string"))
        .orderBy(F.desc("count"), F.asc("_text"))
        .select(col, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint()
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_pid").count()
    offsets = sizes.select("_pid", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ordered.join(offsets, "_pid").select(col, (F.col("_offset") + local).cast("double").alias("rank"))


def frequency_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds ``out``, the frequency rank of ``col``'s value as a double (NULL for NULL).

    ``df`` is read twice, so it should be a stored table. The distinct values
    are joined back on ``col``; Spark's adaptive execution
    broadcasts them when their measured size is small and otherwise shuffles
    both sides, splitting a hot value's partition.
    """
    ranks = frequency_ranks(df, col).withColumnRenamed("rank", "_index")
    joined = df.join(ranks, on=col, how="left")
    # Positional naming lets ``out`` differ from ``col`` only by case (LABEL, label).
    return joined.select(*df.columns, "_index").toDF(*df.columns, out)


def label_index(df: DataFrame, col: str = LABEL, out: str = "label", id_col: str = "obs_id") -> DataFrame:
    """(id, col, out): class indices with the most frequent class as 0.0."""
    return frequency_index(df.select(id_col, col).checkpoint(), col, out)


def value_index(df: DataFrame, col: str = "Volume", out: str | None = None, id_col: str = "obs_id") -> DataFrame:
    """(id, col, out): every distinct value ranked by frequency, as in ``label_index``."""
    out = out or f"{col.lower()}_index"
    return frequency_index(df.select(id_col, col).checkpoint(), col, out)


def one_hot(indexed: DataFrame, col: str, id_col: str = "obs_id") -> DataFrame:
    """(id, col, size, hot): one-hot code of an index with the last category dropped.

    With n distinct indices a code has n - 1 slots; ``hot`` is the slot set to 1,
    NULL for the last index. The code is kept in this compact form rather than
    as a dense vector, whose width would grow with the number of categories.
    A column with a single category cannot be encoded and fails the job.
    """
    indexed = indexed.select(id_col, col).checkpoint()
    n_values = indexed.agg(F.count_distinct(col).alias("n")).scalar()
    size = (n_values - 1).cast("int")
    checked = F.when(n_values <= 1, F.raise_error(F.lit(f"one_hot: column {col} has a single category"))) \
        .otherwise(size)
    hot = F.when(F.col(col) < size, F.col(col).cast("int"))
    return indexed.select(id_col, col, checked.cast("int").alias("size"), hot.alias("hot"))


def exact_split(df: DataFrame, id_col: str = "obs_id", test_size: float = 0.25, seed: int = 0,
                out: str = "split") -> DataFrame:
    """Adds ``out``: exactly ceil(test_size * n) 'test' rows, the rest 'train'.

    The test rows are those with the smallest (hash, id), where the hash is the
    unit hash of the id under ``seed``: a shuffled, unstratified split. The
    cut-off is found without a global sort: counts per 16-bit hash prefix, then
    per full hash inside the boundary prefix, then ids sharing the boundary
    hash. Each step brings at most 65,536 counts to the Spark driver.

    The rows are stored with their hash, so ``df`` is worked out and its ids are
    hashed once, however often the result is read.
    """
    hashed = df.withColumn(out, unit_hash(id_col, seed)).checkpoint()
    h = F.col(out)
    prefix = F.shiftright(h, 16)
    level1 = sorted((r["_b"], r["count"]) for r in hashed.groupBy(prefix.alias("_b")).count().collect())
    n = sum(c for _, c in level1)
    m = math.ceil(test_size * n)
    if m <= 0:
        return hashed.withColumn(out, F.lit("train"))
    if m >= n:
        return hashed.withColumn(out, F.lit("test"))

    def boundary(counts, need):
        seen = 0
        for key, c in counts:
            if seen + c >= need:
                return key, need - seen
            seen += c
        raise AssertionError("count mismatch")

    b_star, need1 = boundary(level1, m)
    level2 = sorted(
        (r["_h"], r["count"])
        for r in hashed.filter(prefix == b_star).groupBy(h.alias("_h")).count().collect()
    )
    h_star, need2 = boundary(level2, need1)
    ids = [r[0] for r in hashed.filter(h == h_star).select(id_col).orderBy(id_col).limit(need2).collect()]
    id_star = ids[-1]
    is_test = (h < F.lit(h_star)) | ((h == F.lit(h_star)) & (F.col(id_col) <= F.lit(id_star)))
    return hashed.withColumn(out, F.when(is_test, "test").otherwise("train"))
