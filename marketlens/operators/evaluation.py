"""Evaluation of predictions: counts, recommendations, accuracy, reports, errors.

Every metric is one grouped aggregation over a predictions DataFrame, grouped by
``keys`` (e.g. run and model; none for a single model's test rows). Spark
combines partial counts map-side, so only one small row per group and task is
shuffled, and a hot group costs no more than a cold one.

Predictions hold an ``actual`` column (the label) and a ``prediction`` column.
A direction prediction of 1 means "hold or buy"; anything else, including no
prediction, means "sell or don't buy".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.columns import CLASS_NAMES
from marketlens.functions import round_half_up, ticker_key


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def _scored(actual: str = "actual", prediction: str = "prediction") -> Column:
    return F.col(actual).isNotNull() & F.col(prediction).isNotNull()


def distinct_scores(scores: DataFrame, task: str | None, cols: Sequence[str]) -> DataFrame:
    """Delivered predictions of ``task`` with exact repeats folded.

    Repeats share a score_id and are identical, so a distinct over the needed
    columns (score_id first) folds them with a hash aggregate.
    """
    rows = scores if task is None else scores.filter(F.col("task") == task)
    return rows.select("score_id", *[c for c in cols if c != "score_id"]).distinct()


def false_positives(pred: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Rows predicted UP (1) whose actual label is DOWN (0)."""
    return pred.filter((F.col(actual) == 0) & (F.col(prediction) == 1))


def false_negatives(pred: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Rows predicted DOWN (0) whose actual label is UP (1)."""
    return pred.filter((F.col(actual) == 1) & (F.col(prediction) == 0))


def class_support(pred: DataFrame, keys: Sequence[str] = (), actual: str = "actual") -> DataFrame:
    """(keys..., n_up, n_down): rows whose actual label is 1 and 0."""
    return pred.groupBy(*keys).agg(
        _count_if(F.col(actual) == 1).alias("n_up"), _count_if(F.col(actual) == 0).alias("n_down")
    )


def recommendation_aggs(prediction: str = "prediction") -> list[Column]:
    hold = _count_if(F.col(prediction) == 1)
    return [hold.alias("hold_or_buy"), (F.count(F.lit(1)) - hold).cast("bigint").alias("sell_or_avoid")]


def recommendation_counts(pred: DataFrame, keys: Sequence[str] = (), prediction: str = "prediction") -> DataFrame:
    """(keys..., hold_or_buy, sell_or_avoid): prediction 1 versus every other row."""
    return pred.groupBy(*keys).agg(*recommendation_aggs(prediction))


def confusion_aggs(actual: str = "actual", prediction: str = "prediction") -> list[Column]:
    a, p = F.col(actual), F.col(prediction)
    return [
        _count_if((a == 0) & (p == 0)).alias("tn"),
        _count_if((a == 0) & (p == 1)).alias("fp"),
        _count_if((a == 1) & (p == 0)).alias("fn"),
        _count_if((a == 1) & (p == 1)).alias("tp"),
    ]


def error_counts(pred: DataFrame, keys: Sequence[str] = (), actual: str = "actual",
                 prediction: str = "prediction") -> DataFrame:
    """(keys..., fp, fn): false positives and false negatives."""
    a, p = F.col(actual), F.col(prediction)
    return pred.groupBy(*keys).agg(
        _count_if((a == 0) & (p == 1)).alias("fp"), _count_if((a == 1) & (p == 0)).alias("fn")
    )


def accuracy(pred: DataFrame, keys: Sequence[str] = (), actual: str = "actual",
             prediction: str = "prediction") -> DataFrame:
    """(keys..., n, accuracy, accuracy_pct) over rows with both values present.

    accuracy_pct is the percentage rounded to one decimal, halves away from zero.
    """
    counted = pred.filter(_scored(actual, prediction))
    n = F.count(F.lit(1))
    hits = _count_if(F.col(actual) == F.col(prediction))
    return counted.groupBy(*keys).agg(
        n.cast("bigint").alias("n"), F.try_divide(hits, n).alias("accuracy"),
        round_half_up(F.try_divide(hits * 100.0, n), 1).alias("accuracy_pct"))


def confusion_matrix(pred: DataFrame, keys: Sequence[str] = (), actual: str = "actual",
                     prediction: str = "prediction") -> DataFrame:
    """(keys..., actual, predicted, n) for every pair of classes seen, zeros included.

    The classes of a group are the values seen in either column; the grid is
    built from the aggregated counts, so it costs classes^2 rows per group.
    """
    keys = list(keys)
    counts = (
        pred.filter(_scored(actual, prediction))
        .groupBy(*keys, F.col(actual).alias("actual"), F.col(prediction).alias("predicted"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    classes = counts.groupBy(*keys).agg(
        F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias("_classes")
    )
    grid = classes.select(
        *keys,
        F.explode(F.flatten(F.transform("_classes", lambda a: F.transform(
            "_classes", lambda b: F.struct(a.alias("actual"), b.alias("predicted")))))).alias("_cell"),
    ).select(*keys, "_cell.actual", "_cell.predicted")
    return grid.join(counts, [*keys, "actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def _safe_div(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def classification_report(pred: DataFrame, keys: Sequence[str] = (), actual: str = "actual",
                          prediction: str = "prediction", names: dict[int, str] = CLASS_NAMES) -> DataFrame:
    """(keys..., class, precision, recall, f1, support) per class plus summary rows.

    One row per named class; 'accuracy' (f1 holds the accuracy, support all
    rows); 'macro avg' and 'weighted avg' (by class support). A zero
    denominator gives 0. Rows of other classes count only in accuracy and
    support.
    """
    keys = list(keys)
    a, p = F.col(actual), F.col(prediction)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_n"), _count_if(a == p).alias("_hits")]
    for c in names:
        aggs += [
            _count_if((a == c) & (p == c)).alias(f"_tp{c}"),
            _count_if(p == c).alias(f"_pred{c}"),
            _count_if(a == c).alias(f"_act{c}"),
        ]
    base = pred.filter(_scored(actual, prediction)).groupBy(*keys).agg(*aggs)
    cols = {}
    for c in names:
        prec = _safe_div(F.col(f"_tp{c}"), F.col(f"_pred{c}"))
        rec = _safe_div(F.col(f"_tp{c}"), F.col(f"_act{c}"))
        f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
        cols[c] = (prec, rec, f1, F.col(f"_act{c}"))
    total_support = sum((cols[c][3] for c in names), F.lit(0))

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("class"), precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    k = len(names)
    rows = [row(names[c], *cols[c]) for c in names]
    rows.append(row("accuracy", F.lit(None), F.lit(None), F.try_divide(F.col("_hits"), F.col("_n")), F.col("_n")))
    macro = [sum((cols[c][i] for c in names), F.lit(0.0)) / k for i in range(3)]
    rows.append(row("macro avg", *macro, F.col("_n")))
    weighted = [
        _safe_div(sum((cols[c][i] * cols[c][3] for c in names), F.lit(0.0)), total_support) for i in range(3)
    ]
    rows.append(row("weighted avg", *weighted, F.col("_n")))
    return base.select(*keys, F.inline(F.array(*rows)))


def error_aggs(actual: str = "actual", prediction: str = "prediction") -> list[Column]:
    diff = F.col(actual) - F.col(prediction)
    return [F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(F.abs(diff)).alias("mae")]


def regression_errors(pred: DataFrame, keys: Sequence[str] = (), actual: str = "actual",
                      prediction: str = "prediction") -> DataFrame:
    """(keys..., n, rmse, mae) over rows with both values present."""
    counted = pred.filter(_scored(actual, prediction))
    return counted.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"), *error_aggs(actual, prediction))


def actual_vs_predicted(pred: DataFrame, id_cols: Sequence[str], actual: str = "actual",
                        prediction: str = "prediction") -> DataFrame:
    """The aligned actual and predicted series behind the study's overlay chart."""
    return pred.filter(_scored(actual, prediction)).select(
        *id_cols, F.col(actual).alias("actual"), F.col(prediction).alias("predicted")
    )


def evaluation_report(scores: DataFrame) -> DataFrame:
    """One row per (run_id, model) of delivered predictions, direction or close.

    Direction runs get recommendation counts over all their rows and fp, fn and
    accuracy over scored rows (rows with both values); close runs get rmse and
    mae. A metric over zero rows is NULL.
    """
    rows = distinct_scores(scores, None, ["run_id", "model", "task", "actual", "prediction"])
    a, p = F.col("actual"), F.col("prediction")
    scored = a.isNotNull() & p.isNotNull()
    n_scored = _count_if(scored)
    diff = F.when(scored, a - p)
    # A model belongs to one task, so grouping by it as well keeps one row per
    # (run_id, model) and lets Spark use a hash aggregation.
    base = rows.groupBy("run_id", "model", "task").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        n_scored.alias("n_scored"),
        _count_if(p == 1).alias("_hold"),
        _count_if(scored & (a == 0) & (p == 1)).alias("_fp"),
        _count_if(scored & (a == 1) & (p == 0)).alias("_fn"),
        _count_if(scored & (a == p)).alias("_hits"),
        F.avg(diff * diff).alias("_mse"),
        F.avg(F.abs(diff)).alias("_mae"),
    )
    d = F.col("task") == "direction"
    c = F.col("task") == "close"
    has_scored = F.col("n_scored") > 0
    return base.select(
        "run_id", "model", "task", "n", "n_scored",
        F.when(d, F.col("_hold")).alias("hold_or_buy"),
        F.when(d, F.col("n") - F.col("_hold")).cast("bigint").alias("sell_or_avoid"),
        F.when(d & has_scored, F.col("_fp")).alias("fp"),
        F.when(d & has_scored, F.col("_fn")).alias("fn"),
        F.when(d & has_scored, F.try_divide(F.col("_hits"), F.col("n_scored"))).alias("accuracy"),
        F.when(c & has_scored, F.sqrt("_mse")).alias("rmse"),
        F.when(c & has_scored, F.col("_mae")).alias("mae"),
    )


def daily_recommendations(scores: DataFrame) -> DataFrame:
    """(day, run_id, model, hold_or_buy, sell_or_avoid) per UTC scoring day."""
    from marketlens.functions import utc_date

    rows = distinct_scores(scores, "direction", ["run_id", "model", "scored_at", "prediction"])
    return rows.groupBy(utc_date("scored_at").alias("day"), "run_id", "model").agg(*recommendation_aggs())


def quote_tickers(quotes: DataFrame) -> DataFrame:
    """(obs_id, ticker key) of delivered quotes, repeats folded."""
    return quotes.select("obs_id", ticker_key("ticker").alias("ticker")).distinct()


def with_ticker(scored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Scores joined to the ticker of the quote each one scored; unmatched rows drop.

    Both sides are keyed by obs_id, a near-unique key, so the shuffle join is
    even; the later per-ticker aggregation combines map-side, so a ticker that
    holds a large share of rows does not form one oversized task.
    """
    return scored.join(quote_tickers(quotes), "obs_id", "inner")


def ticker_direction_accuracy(scores: DataFrame, quotes: DataFrame) -> DataFrame:
    """(ticker, model, n, accuracy) of direction predictions, runs pooled."""
    rows = distinct_scores(scores, "direction", ["model", "obs_id", "actual", "prediction"])
    rows = with_ticker(rows.filter(_scored()), quotes)
    n = F.count(F.lit(1))
    return rows.groupBy("ticker", "model").agg(
        n.cast("bigint").alias("n"), F.try_divide(_count_if(F.col("actual") == F.col("prediction")), n).alias("accuracy")
    )


def close_error_by_ticker(scores: DataFrame, quotes: DataFrame) -> DataFrame:
    """(ticker, model, n, rmse, mae) of closing-price predictions, runs pooled."""
    rows = distinct_scores(scores, "close", ["model", "obs_id", "actual", "prediction"])
    rows = with_ticker(rows.filter(_scored()), quotes)
    return rows.groupBy("ticker", "model").agg(F.count(F.lit(1)).cast("bigint").alias("n"), *error_aggs())


def recommendation_returns(scores: DataFrame, quotes: DataFrame, returns: DataFrame) -> DataFrame:
    """Mean price change to the next bar after each kind of advice, per run and model.

    ``returns`` holds (ticker, bar_ts, return). A score belongs to the bar of
    the quote it scored; scores without a return are counted as unpriced.
    """
    rows = distinct_scores(scores, "direction", ["run_id", "model", "obs_id", "prediction"])
    bars = quotes.select("obs_id", ticker_key("ticker").alias("ticker"), "bar_ts").distinct()
    priced = rows.join(bars, "obs_id", "left").join(returns, ["ticker", "bar_ts"], "left")
    buy, has = F.coalesce(F.col("prediction") == 1, F.lit(False)), F.col("return").isNotNull()
    return priced.groupBy("run_id", "model").agg(
        _count_if(buy & has).alias("n_hold_or_buy"), _count_if(~buy & has).alias("n_sell_or_avoid"),
        _count_if(~has).alias("n_unpriced"), F.avg(F.when(buy, F.col("return"))).alias("hold_or_buy_return"),
        F.avg(F.when(~buy, F.col("return"))).alias("sell_or_avoid_return"))


def probability_quality(scores: DataFrame, bins: int = 4096) -> DataFrame:
    """Area under the ROC curve and Brier score of the UP probabilities, per run and model.

    Rows count if their label is 0 or 1 and P(UP) is present. Labels are first
    counted per distinct probability. The number of DOWN rows below each one is
    then summed within equal ranges of probability and over the ranges, so no
    task sorts all the probabilities of a run.
    """
    keys = ["run_id", "model"]
    rows = distinct_scores(scores, "direction", [*keys, "actual", "probability"])
    p = F.get("probability", F.lit(1))
    rows = rows.withColumn("p", F.nanvl(p, F.lit(None).cast("double"))).filter(F.col("actual").isin(0, 1) & F.col("p").isNotNull())
    part = F.floor(F.least(F.greatest("p", F.lit(0.0)), F.lit(1.0)) * bins)
    counts = rows.groupBy(*keys, "p").agg(_count_if(F.col("actual") == 1).alias("up"), _count_if(F.col("actual") == 0).alias("down")).withColumn("bin", part)
    before = lambda *by: Window.partitionBy(*keys, *by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("down").over(before("bin", "p")), F.lit(0))
    error = F.col("up") * (F.col("p") - 1) ** 2 + F.col("down") * F.col("p") ** 2
    binned = counts.withColumn("wins", F.col("up") * (below + F.col("down") / 2)).withColumn("error", error).groupBy(*keys, "bin").agg(
        *[F.sum(c).alias(c) for c in ("up", "down", "wins", "error")])
    wins = F.col("wins") + F.col("up").cast("double") * F.coalesce(F.sum("down").over(before("bin")), F.lit(0))
    total = F.sum("up") + F.sum("down")
    return binned.withColumn("wins", wins).groupBy(*keys).agg(
        total.alias("n"), F.try_divide(F.sum("wins"), F.sum("up").cast("double") * F.sum("down")).alias("auc"),
        (F.sum("error") / total).alias("brier"))
