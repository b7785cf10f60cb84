"""The market study as workflows: profile, network, PCA, classifiers, regressors.

Workflows share one prepared table and one split across all models. The
prepared rows are checkpointed once to the session's checkpoint folder, so
every model reads the same materialised rows, lineage stays short, and a lost
executor costs a re-read rather than a recomputation of the bar table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.columns import LABEL, MEASURES, PROFILE_COLUMNS, REGRESSION_FEATURES
from marketlens.operators import classifiers as clf
from marketlens.operators import evaluation as ev
from marketlens.operators import features as feat
from marketlens.operators import network as net
from marketlens.operators import pca
from marketlens.operators import quotes as q
from marketlens.operators import regressors as reg
from marketlens.operators import stats
from marketlens.operators.fitting import sized_for_fitting
from marketlens.operators.neighbors import knn_classify
from marketlens.sources.sinks import write_result_table

DIRECTION_MODELS = ("decision_tree", "naive_bayes", "logistic_regression", "knn")
CLOSE_MODELS = ("tree_regressor", "forest_regressor")


@dataclass
class Outputs:
    """Where a workflow writes its side tables; ``None`` writes nothing."""

    root: str | None = None
    written: dict[str, str] = field(default_factory=dict)

    def write(self, name: str, df: DataFrame) -> None:
        if self.root is not None:
            self.written[name] = write_result_table(df, f"{self.root}/{name}")


def time_split(df: DataFrame, ts_col: str = "bar_ts", train_share: float = 0.75) -> DataFrame:
    """Adds ``split``: 'train' before the point ``train_share`` through the span of ``ts_col``.

    The span comes from one min/max aggregation; the split is then a plain
    comparison, so it needs no sort and no shuffle.
    """
    micros = F.unix_micros(F.col(ts_col))
    lo, hi = df.agg(F.min(micros), F.max(micros)).first()
    if lo is None:
        return df.withColumn("split", F.lit("train"))
    cut = lo + int((hi - lo) * train_share)
    return df.withColumn("split", F.when(micros < F.lit(cut), "train").otherwise("test"))


def direction_predictions(prepared: DataFrame, model: str) -> DataFrame:
    """(obs_id, label, prediction, probability) of one classifier on the test rows of a table stored by :func:`sized_for_fitting`."""
    if model == "decision_tree":
        return clf.decision_tree_direction(prepared, sized=True)
    if model == "naive_bayes":
        return clf.naive_bayes_direction(prepared)
    if model == "logistic_regression":
        return clf.logistic_direction(prepared, sized=True)
    if model == "knn":
        train = prepared.filter(F.col("split") == "train")
        test = prepared.filter(F.col("split") == "test")
        return knn_classify(test, train, k=2)
    raise ValueError(f"unknown direction model {model!r}")


def direction_summary(pred: DataFrame, model: str) -> DataFrame:
    """One row: model, n_test, recommendations, confusion counts and accuracy."""
    n = F.count(F.lit(1))
    row = pred.agg(
        n.cast("bigint").alias("n_test"), *ev.recommendation_aggs(), *ev.confusion_aggs("label", "prediction")
    )
    return row.select(
        F.lit(model).alias("model"), "n_test", "hold_or_buy", "sell_or_avoid", "tn", "fp", "fn", "tp",
        F.try_divide(F.col("tn") + F.col("tp"), F.col("n_test")).alias("accuracy"),
    )


def direction_model_comparison(spark: SparkSession, prepared: DataFrame, models=DIRECTION_MODELS,
                               out: Outputs | None = None, sized: bool = False) -> DataFrame:
    """One summary row per classifier, all trained and tested on one split.

    ``sized`` says that ``prepared`` was stored by :func:`sized_for_fitting`.
    """
    out = out or Outputs()
    prepared = prepared if sized else sized_for_fitting(prepared.checkpoint())
    rows = []
    for m in models:
        pred = direction_predictions(prepared, m)
        if out.root is not None:
            out.write(f"predictions_{m}", pred)
            pred = spark.read.parquet(out.written[f"predictions_{m}"])
            out.write(f"confusion_{m}", ev.confusion_matrix(pred, actual="label"))
        rows.append(direction_summary(pred, m))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def close_predictions(prepared: DataFrame, model: str) -> DataFrame:
    if model == "tree_regressor":
        return reg.decision_tree_close(prepared, sized=True)
    if model == "forest_regressor":
        return reg.random_forest_close(prepared, sized=True)
    raise ValueError(f"unknown close model {model!r}")


def close_regressor_comparison(spark: SparkSession, prepared: DataFrame, models=CLOSE_MODELS,
                               out: Outputs | None = None, sized: bool = False) -> DataFrame:
    """(model, n_test, rmse, mae) per regressor on one split; ``sized`` as in :func:`direction_model_comparison`."""
    out = out or Outputs()
    prepared = prepared if sized else sized_for_fitting(prepared.checkpoint())
    rows = []
    for m in models:
        pred = close_predictions(prepared, m)
        if out.root is not None:
            out.write(f"predictions_{m}", pred)
            pred = spark.read.parquet(out.written[f"predictions_{m}"])
        rows.append(pred.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"), *ev.error_aggs()).select(
            F.lit(m).alias("model"), "n_test", "rmse", "mae"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def profile_tables(spark: SparkSession, current: DataFrame, cols=PROFILE_COLUMNS) -> dict[str, DataFrame]:
    """The study's profile: summary, correlations, label ranking, class shares, scatter."""
    corr = stats.correlation_matrix(current, cols)
    return {
        "summary": stats.summary_stats(current, cols),
        "correlation": corr,
        "triangle": stats.correlation_triangle(corr, cols),
        "label_rank": stats.target_correlation_rank(corr, LABEL),
        "class_distribution": stats.class_distribution(current),
        "scatter": stats.class_scatter(current),
    }


def profile_market_table(spark: SparkSession, current: DataFrame, out: Outputs | None = None) -> DataFrame:
    """Write the profile side tables and return the summary statistics."""
    out = out or Outputs()
    tables = profile_tables(spark, current)
    for name, df in tables.items():
        out.write(name, df)
    if "summary" in out.written:
        return spark.read.parquet(out.written["summary"])
    return tables["summary"]


def correlation_network(spark: SparkSession, df: DataFrame, cols, out: Outputs | None = None,
                        min_correlation: float = net.MIN_CORRELATION) -> DataFrame:
    """Write edges, degrees and strength ranges of both graphs; return the edges."""
    out = out or Outputs()
    corr = stats.correlation_matrix(df, cols)
    if out.root is not None:
        out.write("correlation", corr)
        corr = spark.read.parquet(out.written["correlation"])
    edges = net.signed_networks(corr, min_correlation)
    out.write("edges", edges)
    if out.root is not None:
        edges = spark.read.parquet(out.written["edges"])
    out.write("degrees", net.network_degrees(spark, cols, edges))
    out.write("strength_range", net.strength_range(edges))
    return edges


def market_study_run(spark: SparkSession, quotes: DataFrame, out: Outputs | None = None,
                     split_col: str | None = None) -> DataFrame:
    """The whole study; returns one evaluation row per model (six rows).

    Writes the current bar table, the profile, the indicator network, the PCA
    projection and variance shares, and per-model predictions and confusion
    counts. ``split_col`` names a train/test column on ``quotes`` to use in
    place of the hash split (e.g. a backtest by date).
    """
    out = out or Outputs()
    current = q.current_quotes(quotes if split_col is None else quotes.drop(split_col))
    if out.root is not None:
        out.write("current_bars", current)
        current = spark.read.parquet(out.written["current_bars"])
    else:
        current = current.checkpoint()
    profile_market_table(spark, current, Outputs(f"{out.root}/profile" if out.root else None))
    correlation_network(spark, current, PROFILE_COLUMNS, Outputs(f"{out.root}/network" if out.root else None))
    ready = q.model_ready_quotes(current)
    if split_col is not None:
        splits = quotes.select("obs_id", split_col).distinct()
        ready = ready.join(splits, "obs_id", "inner")
    if split_col is None:
        ready, split_col = feat.random_split(ready), "split"
    ready = sized_for_fitting(ready, width=len(MEASURES))  # one stored table for all models
    prepared = feat.prepare_dataset(ready, split_col=split_col)
    pcs = pca.fit_pca(prepared, "features", k=2, d=len(MEASURES))
    out.write("pca_projection", pca.project(prepared, pcs))
    out.write("pca_variance", pca.explained_variance(spark, pcs))
    direction = direction_model_comparison(
        spark, prepared, out=Outputs(f"{out.root}/direction" if out.root else None), sized=True
    )
    reg_inputs = feat.regression_inputs(ready, REGRESSION_FEATURES, split_col=split_col)
    close = close_regressor_comparison(spark, reg_inputs, out=Outputs(f"{out.root}/close" if out.root else None), sized=True)
    d = direction.select(
        "model", F.lit("direction").alias("task"), "n_test", "hold_or_buy", "sell_or_avoid", "accuracy",
        F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("mae"),
    )
    c = close.select(
        "model", F.lit("close").alias("task"), "n_test", F.lit(None).cast("bigint").alias("hold_or_buy"),
        F.lit(None).cast("bigint").alias("sell_or_avoid"), F.lit(None).cast("double").alias("accuracy"), "rmse", "mae",
    )
    return d.unionByName(c)
