"""Column expressions used across the library.

Everything here builds a ``Column`` from built-in Spark SQL functions, so the
expressions stay inside whole-stage code generation and never call Python per
row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A hash split compares the first 32 bits of an MD5 digest with a threshold.
HASH_SPACE = 1 << 32


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL.

    Spark orders NaN above every number and lets it spread through sums, so
    statistics and comparisons first map it to NULL, which they skip.
    """
    v = _col(c).cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def ticker_key(c: str | Column = "ticker") -> Column:
    """Instrument key: the symbol with surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def unit_hash(id_col: str | Column, seed: int) -> Column:
    """First 8 hex digits of MD5('<seed>:<id>') read as an unsigned number.

    The value depends only on the id, so it does not change with partitioning,
    row order or other rows.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_split(id_col: str | Column, seed: int = 42, train_fraction: float = 0.75) -> Column:
    """'train' when the id's unit hash is below train_fraction * 2^32, else 'test'."""
    threshold = int(train_fraction * HASH_SPACE)
    return F.when(unit_hash(id_col, seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def feature_array(cols: Sequence[str]) -> Column:
    """The given numeric columns packed, in order, into an array of doubles."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def l1_normalized(arr: str | Column) -> Column:
    """Each element divided by the sum of absolute values; a zero vector stays zero."""
    a = _col(arr)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(total == 0, a).otherwise(F.transform(a, lambda x: F.try_divide(x, total)))


def squared_distance(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of squared differences, added left to right in feature order."""
    terms = [(x - y) * (x - y) for x, y in zip(a, b)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def round_half_up(c: str | Column, scale: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round``)."""
    return F.round(_col(c), scale)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)
