"""Profile statistics: summaries, quartiles, correlations and class balance.

All statistics skip NULL and NaN per column (NaN is mapped to NULL first).
Moments and correlations take a single pass with partial aggregation on every
task. Exact quartiles rank distinct values across
range partitions with per-partition offsets, so even a group holding a large
share of the rows is spread over many tasks; ``approx_summary_stats`` offers a
single pass with bounded-memory sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.columns import CLASS_NAMES, LABEL
from marketlens.functions import finite, round_half_up, unit_hash
from marketlens.functions.expressions import HASH_SPACE
from marketlens.operators.comoments import pair_moments

QUARTILES = (0.25, 0.5, 0.75)
_QNAMES = ("p25", "p50", "p75")


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, value): every present, non-NaN value as a double."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), finite(c).alias("value")) for c in cols])
    return df.select(*keys, F.inline(cells)).filter(F.col("value").isNotNull())


def _moments(values: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys..., column, n, mean, std, min, max) from the long values, one grouped pass."""
    v = F.col("value")
    return values.groupBy(*keys, "column").agg(
        F.count(v).cast("bigint").alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    )


def _all_columns(df: DataFrame, cols: Sequence[str], keys: Sequence[str], stats_df: DataFrame) -> DataFrame:
    """Every (keys..., column), so that a column with no values still gets a row of NULLs."""
    names = F.explode(F.array(*[F.lit(c) for c in cols])).alias("column")
    grid = df.select(*keys).distinct().select(*keys, names) if keys else df.sparkSession.range(1).select(names)
    return grid.join(stats_df, [*keys, "column"], "left")


def value_ranks(values: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group..., value, _c, _start, _end, _n): each distinct value's rank span in its group.

    ``_start`` and ``_end`` are the 0-based ranks of the value's first and last
    copy and ``_n`` the group's value count. The distinct values are
    range-partitioned across the cluster (and checkpointed, so partition ids
    are fixed); running counts are taken inside each partition and offset by
    the counts of the group's earlier partitions. A group with a large share
    of all rows spreads over many partitions, so no task holds a whole group.
    """
    dv = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_c"))
    tagged = dv.repartitionByRange(*group, "value").withColumn("_pid", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_pid", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_lcum", F.sum("_c").over(inside))
    totals = tagged.groupBy("_pid", *group).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group,
        F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*group)).alias("_n"),
    )
    ranked = local.join(offsets, ["_pid", *group])
    cum = F.col("_off") + F.col("_lcum")
    return ranked.select(*group, "value", "_c", (cum - F.col("_c")).alias("_start"), (cum - 1).alias("_end"), "_n")


def exact_quantiles(values: DataFrame, keys: Sequence[str] = (), qs: Sequence[float] = QUARTILES,
                    names: Sequence[str] = _QNAMES) -> DataFrame:
    """(keys..., column, <name per q>) by linear interpolation at q * (n - 1).

    ``values`` is (keys..., column, value). Each distinct value knows the span
    of ranks it covers (:func:`value_ranks`); the two values whose spans hold
    floor(q(n-1)) and ceil(q(n-1)) are picked by one grouped aggregation.
    """
    group = [*keys, "column"]
    ranked = value_ranks(values, group)
    start, end = F.col("_start"), F.col("_end")
    aggs = [F.first("_n").alias("_n")]
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo <= end), F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((start <= hi) & (hi <= end), F.col("value"))).alias(f"_hi{i}"))
    picked = ranked.groupBy(*group).agg(*aggs)
    outs = []
    for i, (q, name) in enumerate(zip(qs, names)):
        pos = (F.col("_n") - 1) * F.lit(q)
        d = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append(F.when(d == 0, lo).otherwise(lo * (1 - d) + hi * d).alias(name))
    return picked.select(*group, *outs)


def approx_quantiles(values: DataFrame, keys: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """(keys..., column, p25, p50, p75) from Greenwald-Khanna sketches.

    Each quartile is a value of the column whose rank is within n / accuracy
    of the exact one; memory per group is bounded by ``accuracy``.
    """
    q = F.percentile_approx("value", list(QUARTILES), accuracy)
    out = values.groupBy(*keys, "column").agg(q.alias("_q"))
    return out.select(*keys, "column", *[F.col("_q")[j].alias(n) for j, n in enumerate(_QNAMES)])


_SUMMARY = ["column", "mean", "std", "min", "p25", "p50", "p75", "max"]


def summary_stats(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), with_n: bool = False) -> DataFrame:
    """(keys..., column, mean, std, min, p25, p50, p75, max[, n]) with exact quartiles.

    std is the sample standard deviation, NULL below two values; a column with
    no values gets NULLs.
    """
    # Moments and quartiles both read these few columns, so what leads up to them runs once.
    stored = df.select(*keys, *[c for c in cols if c not in keys]).checkpoint()
    values = long_values(stored, cols, keys)
    found = _moments(values, cols, keys).join(exact_quantiles(values, keys), [*keys, "column"], "left")
    out = _all_columns(stored, cols, keys, found).withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return out.select(*keys, *_SUMMARY, *(["n"] if with_n else []))


def approx_summary_stats(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                         accuracy: int = 10_000) -> DataFrame:
    """As ``summary_stats`` with sketch quartiles; one pass, bounded memory."""
    values = long_values(df, cols, keys)
    found = _moments(values, cols, keys).join(approx_quantiles(values, keys, accuracy), [*keys, "column"], "left")
    return _all_columns(df, cols, keys, found).select(*keys, *_SUMMARY)


def pair_correlation(a: Column, b: Column) -> tuple[Column, Column]:
    """(r, n) of Pearson r over rows where both are present, and the row count.

    Built on Spark's numerically stable co-moment aggregates; r is NULL below
    two rows or when either side is constant there, and clamped to [-1, 1].
    Constancy is told from minimum and maximum: merging partial co-moments leaves
    a constant column with a tiny spread.
    """
    n = F.regr_count(b, a)
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    # try_divide keeps ANSI mode from failing on a zero spread; greatest/least skip
    # NULLs, so the clamp stays inside the defined branch.
    r = F.try_divide(sxy, F.sqrt(sxx) * F.sqrt(syy))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    x, y = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when((n >= 2) & varies, clamped), n


def target_cells(df: DataFrame, cols: Sequence[str], target: str, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., _i, _a, _b): per row, one cell for each column (_a) paired with the target (_b).

    The cells are generated inside the scan's code-generated stage and
    aggregated map-side, so they are never shuffled or stored.
    """
    cells = F.posexplode(F.array(*[finite(c) for c in cols])).alias("_i", "_a")
    return df.select(*keys, finite(target).alias("_b"), cells)


def _names(cols: Sequence[str], idx: str) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in cols]), F.col(idx) + 1)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, corr) for every ordered pair, the diagonal included.

    r is taken over the rows where both columns hold a finite number. It is NULL
    below two such rows or when either column is constant there, and clamped to
    [-1, 1]. Each unordered pair is computed once and emitted in both orders, so
    the matrix is exactly symmetric. A defined diagonal is 1.
    """
    r = F.try_divide(F.col("joint"), F.sqrt("spread_i") * F.sqrt("spread_j"))
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    pairs = pair_moments(df, F.array(*[finite(c) for c in cols])).select(
        "i", "j", F.when((F.col("n") >= 2) & F.col("varies"), r).alias("corr"))
    a, b = _names(cols, "i"), _names(cols, "j")
    fwd = F.struct(a.alias("col_a"), b.alias("col_b"), F.col("corr"))
    rev = F.struct(b.alias("col_a"), a.alias("col_b"), F.col("corr"))
    found = pairs.select(F.inline(F.when(F.col("i") == F.col("j"), F.array(fwd)).otherwise(F.array(fwd, rev))))
    names = df.sparkSession.createDataFrame([(list(cols),)], "names array<string>")
    grid = names.select("names", F.explode("names").alias("col_a")).select("col_a", F.explode("names").alias("col_b"))
    return grid.join(found, ["col_a", "col_b"], "left")


def correlation_triangle(corr: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose col_a comes at or after col_b in ``cols``: the lower triangle."""
    order = F.array(*[F.lit(c) for c in cols])
    return corr.filter(F.array_position(order, F.col("col_a")) >= F.array_position(order, F.col("col_b")))


def target_correlation_rank(corr: DataFrame, target: str = LABEL) -> DataFrame:
    """(rank, column, corr): columns by signed r with ``target`` descending.

    NULL correlations rank last, ties by column name; the target's own row is
    included. The input has one row per column, so the ordering is tiny.
    """
    rows = corr.filter(F.col("col_b") == target).select(F.col("col_a").alias("column"), "corr")
    order = Window.orderBy(F.desc_nulls_last("corr"), F.asc("column"))
    return rows.select(F.row_number().over(order).alias("rank"), "column", "corr")


def correlation_with(df: DataFrame, cols: Sequence[str], target: str, keys: Sequence[str]) -> DataFrame:
    """(keys..., column, corr, n): r of each column with ``target`` per group."""
    r, n = pair_correlation(F.col("_a"), F.col("_b"))
    found = target_cells(df, cols, target, keys).groupBy(*keys, "_i").agg(r.alias("corr"), n.cast("bigint").alias("n"))
    return found.select(*keys, _names(cols, "_i").alias("column"), "corr", "n")


def class_distribution(df: DataFrame, label: str = LABEL, names: dict[int, str] = CLASS_NAMES) -> DataFrame:
    """(label, name, n, pct): rows per label value and share in percent (1 decimal)."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    name = F.lit(None).cast("string")
    for value, text in names.items():
        name = F.when(F.col("label") == value, F.lit(text)).otherwise(name)
    # One row per class: the total is a window over a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", name.alias("name"), "n", round_half_up(F.try_divide(F.col("n") * 100.0, total), 1).alias("pct"))


def class_counts_by(df: DataFrame, keys: Sequence[str], label: str = LABEL) -> DataFrame:
    """(keys..., n_down, n_up, n_null, up_share) of label values per group."""
    lab = F.col(label)
    down = F.count_if(F.coalesce(lab == 0, F.lit(False))).cast("bigint")
    up = F.count_if(F.coalesce(lab == 1, F.lit(False))).cast("bigint")
    other = F.count_if(lab.isNull() | ~lab.isin(0, 1)).cast("bigint")
    out = df.groupBy(*keys).agg(down.alias("n_down"), up.alias("n_up"), other.alias("n_null"))
    both = F.col("n_up") + F.col("n_down")
    return out.withColumn("up_share", F.when(both > 0, F.try_divide(F.col("n_up"), both)))


def class_scatter(df: DataFrame, x: str = "InterestRate", y: str = "ExchangeRate", label: str = LABEL,
                  fraction: float = 1.0, id_col: str = "obs_id", seed: int = 42) -> DataFrame:
    """(id, x, y, label) of rows with all three present; ``fraction`` thins by id hash."""
    rows = df.filter(finite(x).isNotNull() & finite(y).isNotNull() & F.col(label).isNotNull())
    if fraction < 1.0:
        rows = rows.filter(unit_hash(id_col, seed) < F.lit(int(fraction * HASH_SPACE)))
    return rows.select(id_col, F.col(x).alias("x"), F.col(y).alias("y"), F.col(label).alias("label"))
