"""Delivered quotes: current bars, validation, model-ready rows and preview.

Quotes arrive dirty: exact repeats, restatements of a bar under a new
``obs_id``, late rows, untidy tickers, nulls and NaN. The current bar table
keeps, per (ticker key, bar_ts), the row with the latest ``loaded_at`` (ties to
the larger ``obs_id``); everything downstream starts from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.columns import LABEL, MEASURES, PRICES, QUOTE_COLUMNS
from marketlens.functions import finite, ticker_key, utc_date

# Fields carried along with the winning version of a bar.
_PAYLOAD = [c for c in QUOTE_COLUMNS if c not in ("obs_id", "ticker", "bar_ts", "loaded_at")]

# Validation rules, in the order they are reported.
RULES = [
    "null_value", "nan_value", "high_below_low", "nonpositive_price", "zero_volume",
    "negative_value", "bad_label", "untidy_ticker", "late_arrival",
]

LATE_AFTER_MICROS = 86_400_000_000  # a row is late when it arrives over a day after its bar


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the row with the largest (loaded_at, obs_id).

    A row number per key, of which Spark keeps the first already before the
    shuffle. Columns that nobody asks for are not read, and the key is a
    single bar, so no group grows with a hot ticker.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.col("loaded_at").desc(), F.col("obs_id").desc())
    return df.withColumn("_version", F.row_number().over(latest_first)).filter("_version = 1").drop("_version")


def _keyed(quotes: DataFrame) -> DataFrame:
    return quotes.select(ticker_key("ticker").alias("ticker"), "bar_ts", "loaded_at", "obs_id", *_PAYLOAD)


def current_quotes(quotes: DataFrame) -> DataFrame:
    """The current bar table: one row per (ticker key, bar_ts), latest version.

    ``ticker`` holds the key (trimmed, upper case); every other column is
    copied unchanged from the chosen row, nulls and NaN included.
    """
    return latest_version(_keyed(quotes), ["ticker", "bar_ts"]).select(*QUOTE_COLUMNS)


def daily_versions(quotes: DataFrame) -> DataFrame:
    """The latest version of each bar on every day it arrived, with that UTC day as ``arrival_day``."""
    dated = _keyed(quotes).withColumn("arrival_day", utc_date("loaded_at"))
    return latest_version(dated, ["arrival_day", "ticker", "bar_ts"]).select(*QUOTE_COLUMNS, "arrival_day")


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and UTC day: first Open, highest High, lowest Low, last Close, summed Volume.

    The other measures and the label are the last of the day. Null and NaN
    values are skipped column by column; ``n_bars`` counts all bars. Each value
    is combined map-side, so a ticker with many bars forms no hot task.
    """
    value = lambda c: F.col(c) if c in ("Volume", LABEL) else finite(c)
    at = lambda c: F.when(value(c).isNotNull(), F.col("bar_ts"))
    pick = {"Open": lambda c: F.min_by(value(c), at(c)), "High": lambda c: F.max(value(c)),
            "Low": lambda c: F.min(value(c)), "Volume": lambda c: F.sum(value(c))}
    last = lambda c: F.max_by(value(c), at(c))
    return bars.groupBy("ticker", utc_date("bar_ts").alias("day")).agg(
        *[pick.get(c, last)(c).alias(c) for c in [*MEASURES, LABEL]], F.count("*").alias("n_bars"))


def next_returns(bars: DataFrame) -> DataFrame:
    """(ticker, bar_ts, return): price change from each bar's Close to the ticker's next usable Close.

    A Close is usable when it is present, finite and above 0. Bars are put in
    order within a ticker's month; the last bar of a month takes the first of
    the next month that has any, so a ticker with many bars spreads over many tasks.
    """
    close = finite("Close")
    usable = bars.filter((close > 0) & (close < float("inf"))).select(
        "ticker", "bar_ts", close.alias("close"), F.date_trunc("month", "bar_ts").alias("month"))
    firsts = usable.groupBy("ticker", "month").agg(F.min_by("close", "bar_ts").alias("first"))
    later = firsts.select("ticker", "month", F.lead("first").over(Window.partitionBy("ticker").orderBy("month")).alias("later"))
    inside = F.lead("close").over(Window.partitionBy("ticker", "month").orderBy("bar_ts"))
    following = usable.withColumn("next", inside).join(later, ["ticker", "month"])
    return following.select("ticker", "bar_ts", (F.coalesce("next", "later") / F.col("close") - 1).alias("return")).dropna()


def complete_measures(df: DataFrame) -> Column:
    """True when the twelve measures and the label are all present and not NaN."""
    conds = [finite(c).isNotNull() for c in MEASURES] + [F.col(LABEL).isNotNull()]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def model_ready_quotes(current: DataFrame) -> DataFrame:
    """Current bars whose twelve measures and label are all present.

    Values are copied unchanged: negative values, zero prices and High < Low
    stay, as the study feeds them to its models.
    """
    return current.filter(complete_measures(current)).select("obs_id", "ticker", "bar_ts", *MEASURES, LABEL)


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def rule_checks(quotes: DataFrame) -> dict[str, Column]:
    """Each validation rule as a boolean column; NULL or NaN operands never break one."""
    measures = [finite(c) for c in MEASURES]
    late = (F.unix_micros("loaded_at") - F.unix_micros("bar_ts")) > F.lit(LATE_AFTER_MICROS)
    return {
        "null_value": _any([F.col(c).isNull() for c in MEASURES + [LABEL]]),
        "nan_value": _any([F.isnan(F.col(c)) for c in MEASURES if dict(quotes.dtypes)[c] in ("double", "float")]),
        "high_below_low": _any([finite("High") < finite("Low")]),
        "nonpositive_price": _any([finite(c) <= 0 for c in PRICES]),
        "zero_volume": _any([F.col("Volume") == 0]),
        "negative_value": _any([m < 0 for m in measures]),
        "bad_label": _any([~F.col(LABEL).isin(0, 1)]),
        "untidy_ticker": _any([F.col("ticker") != ticker_key("ticker")]),
        "late_arrival": _any([late]),
    }


def quote_rule_breaks(quotes: DataFrame) -> DataFrame:
    """(obs_id, rule) for every rule a delivered row breaks, before de-duplication."""
    checks = rule_checks(quotes)
    broken = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    return quotes.select("obs_id", F.explode(broken).alias("rule"))


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (obs_id, rule) broken by a delivered row; repeats count once.

    Only flagged pairs are shuffled for the de-duplication, never whole rows.
    """
    return quote_rule_breaks(quotes).distinct()


def preview(df: DataFrame, id_col: str = "obs_id", n: int = 10) -> DataFrame:
    """The rows with the ``n`` smallest ids, exact repeats (same id) once.

    ``dense_rank() <= n`` lets Spark keep only each partition's first ``n`` ids
    before the single final ordering step, so the final task sees a handful of
    rows whatever the table size.
    """
    rank = F.dense_rank().over(Window.orderBy(id_col))
    head = df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")
    return head.dropDuplicates([id_col]).select(*df.columns)


def preview_quotes(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` delivered quote rows with the smallest ``obs_id``."""
    return preview(quotes, "obs_id", n)
