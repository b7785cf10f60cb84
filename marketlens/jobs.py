"""Runnable jobs: each reads the study tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the Parquet
tables ``quotes``, ``quote_lines``, ``price_panel`` and ``model_scores``. Jobs
whose work includes persisting tables (the current bar table, quarantine,
predictions, side tables) write them below a fresh folder under the session's
checkpoint folder and return the main result, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.columns import MEASURES, PROFILE_COLUMNS
from marketlens.functions import feature_array
from marketlens.operators import classifiers as clf
from marketlens.operators import evaluation as ev
from marketlens.operators import features as feat
from marketlens.operators import neighbors
from marketlens.operators import network as net
from marketlens.operators import pca
from marketlens.operators import quotes as q
from marketlens.operators import regressors as reg
from marketlens.operators import stats
from marketlens.operators.fitting import sized_for_fitting
from marketlens.plans import study
from marketlens.plans.advice import advise, fit_direction_models
from marketlens.plans.tuning import tune_direction_models as tuned
from marketlens.plans.upsert import upsert_by_arrival_day
from marketlens.sources import quote_drops as drops
from marketlens.sources.sinks import write_result_table
from marketlens.storage import is_folder
from marketlens.sources.tables import read_table
from marketlens.streaming import jobs as streams
from marketlens.workspace import case_sensitive_session, new_work_dir

SCORE_COLUMNS = ["score_id", "run_id", "model", "obs_id", "actual", "prediction", "probability"]


# --- inputs -----------------------------------------------------------------

def quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quotes")


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.current_quotes(quotes(spark, tables_dir))


def ready_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.model_ready_quotes(current_bars(spark, tables_dir))


def prepared_rows(spark: SparkSession, tables_dir: str, normalize: bool = False) -> DataFrame:
    return feat.prepare_dataset(ready_rows(spark, tables_dir), normalize=normalize)


def _persisted(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = write_result_table(df, f"{new_work_dir(spark, job)}/{name}")
    return spark.read.parquet(path)


# --- quotes -----------------------------------------------------------------

def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return one bar per ticker and trading day."""
    return _persisted(spark, q.daily_bars(current_bars(spark, tables_dir)), "daily_bars", "daily_bars")


def current_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the current bar table: latest version of every bar."""
    return _persisted(spark, current_bars(spark, tables_dir), "current_quotes", "bars")


def model_ready_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with all twelve measures and the label present."""
    return ready_rows(spark, tables_dir)


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the quarantine list of (obs_id, rule) breaks."""
    return _persisted(spark, q.validate_quotes(quotes(spark, tables_dir)), "validate_quotes", "quarantine")


def preview_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten delivered rows by obs_id."""
    return q.preview_quotes(quotes(spark, tables_dir), 10)


# --- features and splits ----------------------------------------------------

def prepare_model_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return model rows: features, label and the seed-42 hash split."""
    return _persisted(spark, prepared_rows(spark, tables_dir), "prepare_model_dataset", "prepared")


def prepare_normalized_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return model rows with L1-normalised features added."""
    df = prepared_rows(spark, tables_dir, normalize=True).select(
        "obs_id", "features", "norm_features", "label", "split"
    )
    return _persisted(spark, df, "prepare_normalized_dataset", "prepared")


def regression_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven features without Close, the Close target and the shared split."""
    return feat.regression_inputs(ready_rows(spark, tables_dir))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction label indexed by frequency, most frequent class 0.0.

    The columns ``LABEL`` and ``label`` differ only by case, so the result
    belongs to a session that tells them apart and can be written to files.
    """
    return feat.label_index(ready_rows(case_sensitive_session(spark), tables_dir), "LABEL", "label")


def value_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded volume indexed by frequency of each distinct value."""
    return feat.value_index(ready_rows(spark, tables_dir), "Volume", "volume_index")


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot code of the volume index with the last category dropped."""
    indexed = feat.value_index(ready_rows(spark, tables_dir), "Volume", "volume_index")
    return feat.one_hot(indexed, "volume_index")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve raw measures of each model-ready row as one array."""
    return feat.assemble_features(ready_rows(spark, tables_dir))


def l1_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature arrays scaled to unit L1 norm."""
    df = feat.l1_normalize(feat.assemble_features(ready_rows(spark, tables_dir)))
    return df.select("obs_id", "norm_features")


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 75/25 train/test assignment from each row's id."""
    return feat.random_split(ready_rows(spark, tables_dir).select("obs_id"))


def exact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly a quarter of the model-ready rows as test rows, shuffled by hash."""
    return feat.exact_split(ready_rows(spark, tables_dir).select("obs_id"), "obs_id", 0.25, 0)


def test_class_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UP and DOWN counts per split of the prepared rows."""
    return ev.class_support(prepared_rows(spark, tables_dir), ["split"], actual="label")


# --- direction classifiers --------------------------------------------------

def _write_with_confusion(spark: SparkSession, pred: DataFrame, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    path = write_result_table(pred, f"{work}/predictions")
    out = spark.read.parquet(path)
    write_result_table(ev.confusion_matrix(out, actual="label"), f"{work}/confusion")
    return out


def decision_tree_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini tree predictions for the test rows; also writes their confusion counts."""
    pred = clf.decision_tree_direction(prepared_rows(spark, tables_dir).checkpoint())
    return _write_with_confusion(spark, pred, "decision_tree_direction")


def normalized_tree_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same tree trained and scored on L1-normalised features."""
    prepared = prepared_rows(spark, tables_dir, normalize=True).checkpoint()
    return clf.decision_tree_direction(prepared, features="norm_features")


def naive_bayes_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes predictions for kept test rows; also lists left-out rows."""
    prepared = prepared_rows(spark, tables_dir)
    work = new_work_dir(spark, "naive_bayes_direction")
    write_result_table(clf.negative_feature_rows(prepared), f"{work}/left_out")
    path = write_result_table(clf.naive_bayes_direction(prepared), f"{work}/predictions")
    return spark.read.parquet(path)


def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts, priors and feature probabilities of the fitted model."""
    return clf.naive_bayes_model(prepared_rows(spark, tables_dir))


def logistic_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression predictions for the test rows at threshold 0.5."""
    return clf.logistic_direction(prepared_rows(spark, tables_dir).checkpoint())


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the fitted logistic regression."""
    return clf.logistic_coefficients(prepared_rows(spark, tables_dir).checkpoint())


def score_all_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return naive Bayes scores for every kept model-ready row."""
    return _persisted(spark, clf.naive_bayes_scores(prepared_rows(spark, tables_dir)), "score_all_quotes", "scored")


def naive_bayes_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often naive Bayes says buy or sell on held-out rows, and how often it is right."""
    pred = clf.naive_bayes_direction(prepared_rows(spark, tables_dir))
    return recommendation_summary(pred)


def recommendation_summary(pred: DataFrame) -> DataFrame:
    """One row: n_test, hold_or_buy, sell_or_avoid, fp, fn, accuracy."""
    label, p = F.col("label"), F.col("prediction")
    n = F.count(F.lit(1))
    hold = F.count_if(p == 1)
    return pred.agg(
        n.cast("bigint").alias("n_test"),
        hold.cast("bigint").alias("hold_or_buy"),
        (n - hold).cast("bigint").alias("sell_or_avoid"),
        F.count_if((label == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((label == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.try_divide(F.count_if(label == p), n).alias("accuracy"),
    )


# --- delivered predictions --------------------------------------------------

def _direction_scores(spark: SparkSession, tables_dir: str, cols=("run_id", "model", "actual", "prediction")):
    return ev.distinct_scores(scores(spark, tables_dir), "direction", list(cols))


def _close_scores(spark: SparkSession, tables_dir: str, cols=("run_id", "model", "actual", "prediction")):
    return ev.distinct_scores(scores(spark, tables_dir), "close", list(cols))


def false_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered direction predictions of UP whose actual label is DOWN."""
    rows = ev.false_positives(scores(spark, tables_dir).filter(F.col("task") == "direction"))
    return rows.select(*SCORE_COLUMNS).distinct()


def false_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered direction predictions of DOWN whose actual label is UP."""
    rows = ev.false_negatives(scores(spark, tables_dir).filter(F.col("task") == "direction"))
    return rows.select(*SCORE_COLUMNS).distinct()


def class_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual UP and DOWN counts per run and model."""
    return ev.class_support(_direction_scores(spark, tables_dir), ["run_id", "model"])


def recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-or-buy and sell-or-avoid counts per run and model."""
    return ev.recommendation_counts(_direction_scores(spark, tables_dir), ["run_id", "model"])


def error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False positives and negatives per run and model."""
    return ev.error_counts(_direction_scores(spark, tables_dir), ["run_id", "model"])


def direction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per run and model, as a fraction and a percentage."""
    return ev.accuracy(_direction_scores(spark, tables_dir), ["run_id", "model"])


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per run and model, zero cells included."""
    return ev.confusion_matrix(_direction_scores(spark, tables_dir), ["run_id", "model"])


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with summary rows, per run and model."""
    return ev.classification_report(_direction_scores(spark, tables_dir), ["run_id", "model"])


def close_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of closing-price predictions per run and model."""
    return ev.regression_errors(_close_scores(spark, tables_dir), ["run_id", "model"]).select(
        "run_id", "model", "n", "rmse"
    )


def close_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of closing-price predictions per run and model."""
    return ev.regression_errors(_close_scores(spark, tables_dir), ["run_id", "model"]).select(
        "run_id", "model", "n", "mae"
    )


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned actual and predicted closes of every scored row."""
    rows = _close_scores(spark, tables_dir, ("run_id", "model", "obs_id", "actual", "prediction"))
    return ev.actual_vs_predicted(rows, ["score_id", "run_id", "model", "obs_id"])


def evaluation_report_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return one evaluation row per scoring run and model."""
    return _persisted(spark, ev.evaluation_report(scores(spark, tables_dir)), "evaluation_report_by_run", "report")


def daily_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-or-buy and sell-or-avoid counts per scoring day, run and model."""
    return ev.daily_recommendations(scores(spark, tables_dir))


def ticker_direction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction accuracy per ticker and model."""
    return ev.ticker_direction_accuracy(scores(spark, tables_dir), quotes(spark, tables_dir))


def close_error_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing-price error per ticker and model."""
    return ev.close_error_by_ticker(scores(spark, tables_dir), quotes(spark, tables_dir))


def recommendation_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether following the delivered advice would have paid, per run and model."""
    delivered = quotes(spark, tables_dir)
    return ev.recommendation_returns(scores(spark, tables_dir), delivered, q.next_returns(q.current_quotes(delivered)))


def direction_probability_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the delivered UP probabilities rank and fit the labels, per run and model."""
    return ev.probability_quality(scores(spark, tables_dir))


# --- profile and statistics --------------------------------------------------

def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, std, min, exact quartiles and max of each numeric column of the current bars."""
    return stats.summary_stats(current_bars(spark, tables_dir), PROFILE_COLUMNS)


def approx_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As summary_stats with sketch quartiles for very large tables."""
    return stats.approx_summary_stats(current_bars(spark, tables_dir), PROFILE_COLUMNS)


def per_ticker_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column per ticker."""
    return stats.summary_stats(current_bars(spark, tables_dir), PROFILE_COLUMNS, keys=["ticker"], with_n=True)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r of every ordered pair of numeric columns."""
    return stats.correlation_matrix(current_bars(spark, tables_dir), PROFILE_COLUMNS)


def correlation_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower triangle of the correlation matrix, diagonal included."""
    corr = stats.correlation_matrix(current_bars(spark, tables_dir), PROFILE_COLUMNS)
    return stats.correlation_triangle(corr, PROFILE_COLUMNS)


def target_correlation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns ranked by signed correlation with the label."""
    corr = stats.correlation_matrix(current_bars(spark, tables_dir), PROFILE_COLUMNS)
    return stats.target_correlation_rank(corr, "LABEL")


def per_ticker_label_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each measure with the label within every ticker."""
    return stats.correlation_with(current_bars(spark, tables_dir), MEASURES, "LABEL", ["ticker"])


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars per label value with their share of the total."""
    return stats.class_distribution(current_bars(spark, tables_dir))


def per_ticker_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UP, DOWN and other-label counts per ticker with the UP share."""
    return stats.class_counts_by(current_bars(spark, tables_dir), ["ticker"])


def class_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest rate and exchange rate pairs tagged with the label."""
    return stats.class_scatter(current_bars(spark, tables_dir))


def profile_market_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full profile side tables and return the summary statistics."""
    out = study.Outputs(new_work_dir(spark, "profile_market_table"))
    current = spark.read.parquet(write_result_table(current_bars(spark, tables_dir), f"{out.root}/current_bars"))
    return study.profile_market_table(spark, current, out)


# --- correlation networks -----------------------------------------------------

def panel(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """The wide price table and its price columns (every column but row_id and snap_ts)."""
    df = read_table(spark, tables_dir, "price_panel")
    cols = [c for c in df.columns if c not in ("row_id", "snap_ts")]
    return df, cols


def wide_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of price columns."""
    df, cols = panel(spark, tables_dir)
    return stats.correlation_matrix(df, cols)


def correlation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected weighted edges of the price correlation matrix, self-loops included."""
    df, cols = panel(spark, tables_dir)
    return net.correlation_edges(stats.correlation_matrix(df, cols))


def positive_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price correlation edges at or above 0.5."""
    return net.positive_edges(correlation_edges(spark, tables_dir), 0.5)


def negative_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative price correlation edges under the signed +0.5 threshold (all of them)."""
    return net.negative_edges(correlation_edges(spark, tables_dir), 0.5)


def strong_negative_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price correlation edges at or below -0.5."""
    return net.negative_edges(correlation_edges(spark, tables_dir), -0.5)


def edge_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive edges with drawing strength and the strength range."""
    return net.edge_strength(positive_edges(spark, tables_dir))


def node_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and size of every price column in the positive network."""
    _, cols = panel(spark, tables_dir)
    return net.node_degree(net.node_table(spark, cols), positive_edges(spark, tables_dir))


def panel_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative networks of the price table, with degrees and ranges written."""
    df, cols = panel(spark, tables_dir)
    out = study.Outputs(new_work_dir(spark, "panel_network"))
    return study.correlation_network(spark, df, cols, out)


def indicator_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative networks of the study's numeric columns, label included."""
    out = study.Outputs(new_work_dir(spark, "indicator_network"))
    return study.correlation_network(spark, current_bars(spark, tables_dir), PROFILE_COLUMNS, out)


# --- PCA ----------------------------------------------------------------------

def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every model-ready row projected on the top two components."""
    prepared = prepared_rows(spark, tables_dir).checkpoint()
    pcs = pca.fit_pca(prepared, "features", k=2, d=len(MEASURES))
    return _persisted(spark, pca.project(prepared, pcs), "pca_projection", "projection")


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance shares of the top two principal components."""
    pcs = pca.fit_pca(prepared_rows(spark, tables_dir), "features", k=2, d=len(MEASURES))
    return pca.explained_variance(spark, pcs)


# --- neighbours -----------------------------------------------------------------

def _knn_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows with raw features, label and the exact quarter test split."""
    ready = ready_rows(spark, tables_dir)
    rows = ready.select("obs_id", feature_array(MEASURES).alias("features"), F.col("LABEL").cast("double").alias("label"))
    return feat.exact_split(rows, "obs_id", 0.25, 0)


def knn_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact two nearest training rows of every held-out row."""
    rows = _knn_rows(spark, tables_dir)
    return neighbors.knn_join(rows.filter(F.col("split") == "test"), rows.filter(F.col("split") == "train"), k=2)


def knn_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-neighbour vote for the held-out quarter; also writes confusion counts."""
    rows = _knn_rows(spark, tables_dir)
    pred = neighbors.knn_classify(rows.filter(F.col("split") == "test"), rows.filter(F.col("split") == "train"), k=2)
    return _write_with_confusion(spark, pred, "knn_direction")


def approx_knn_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-neighbour vote among nearby training rows only (bounded work per row)."""
    rows = _knn_rows(spark, tables_dir)
    return neighbors.knn_classify(
        rows.filter(F.col("split") == "test"), rows.filter(F.col("split") == "train"), k=2, exact=False
    )


# --- closing-price regressors -------------------------------------------------------

def _regression_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.regression_inputs(ready_rows(spark, tables_dir))


def decision_tree_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression-tree predictions of the close for test rows; also writes rmse and mae."""
    pred = reg.decision_tree_close(_regression_rows(spark, tables_dir).checkpoint())
    return _write_with_errors(spark, pred, "decision_tree_close")


def random_forest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions of the close for test rows; also writes rmse and mae."""
    pred = reg.random_forest_close(_regression_rows(spark, tables_dir).checkpoint())
    return _write_with_errors(spark, pred, "random_forest_close")


def _write_with_errors(spark: SparkSession, pred: DataFrame, job: str) -> DataFrame:
    work = new_work_dir(spark, job)
    out = spark.read.parquet(write_result_table(pred, f"{work}/predictions"))
    write_result_table(ev.regression_errors(out), f"{work}/errors")
    return out


# --- workflows ----------------------------------------------------------------------

def direction_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four classifiers on one shared split, one summary row each."""
    out = study.Outputs(new_work_dir(spark, "direction_model_comparison"))
    return study.direction_model_comparison(spark, prepared_rows(spark, tables_dir), out=out)


def close_regressor_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree and forest regressors on one split, one error row each."""
    out = study.Outputs(new_work_dir(spark, "close_regressor_comparison"))
    return study.close_regressor_comparison(spark, _regression_rows(spark, tables_dir), out=out)


def market_study_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study end to end; one evaluation row per model."""
    out = study.Outputs(new_work_dir(spark, "market_study_run"))
    return study.market_study_run(spark, quotes(spark, tables_dir), out)


def write_result_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the current bar table as Parquet and return what was written."""
    path = write_result_table(current_bars(spark, tables_dir), f"{new_work_dir(spark, 'write_result_table')}/bars")
    return spark.read.parquet(path)


# --- raw CSV drops --------------------------------------------------------------

def _parsed_drops(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    """Parse every drop line once, persist all three outputs, return the parsed table."""
    work = new_work_dir(spark, job)
    parsed = drops.load_quote_drops(read_table(spark, tables_dir, "quote_lines"))
    parsed = spark.read.parquet(write_result_table(parsed, f"{work}/parsed"))
    write_result_table(drops.accepted_rows(parsed), f"{work}/accepted")
    write_result_table(drops.rejected_lines(parsed), f"{work}/quarantine")
    write_result_table(drops.line_counts(parsed), f"{work}/line_counts")
    return parsed, work


def load_quote_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quote rows of accepted drop lines; quarantine and per-file counts are written."""
    _, work = _parsed_drops(spark, tables_dir, "load_quote_drops")
    return spark.read.parquet(f"{work}/accepted")


def quarantine_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected drop line with the reason."""
    _, work = _parsed_drops(spark, tables_dir, "quarantine_quote_lines")
    return spark.read.parquet(f"{work}/quarantine")


# --- arrival-day merges and streams -------------------------------------------------

def upsert_quotes_by_arrival_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge quotes into the bar table one arrival day at a time; returns the final table."""
    work = new_work_dir(spark, "upsert_quotes_by_arrival_day")
    return upsert_by_arrival_day(spark, quotes(spark, tables_dir), work).read()


def _table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder to watch and the file names to match for a table kept as one file or as a folder of files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return (path, "*.parquet") if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def stream_quote_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the drop lines as a stream; returns the accepted typed rows."""
    work = new_work_dir(spark, "stream_quote_drops")
    folder, pattern = _table_files(spark, tables_dir, "quote_lines")
    return streams.stream_quote_drops(spark, folder, work, pattern=pattern)


def stream_current_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the current bar table from quotes read as a stream."""
    work = new_work_dir(spark, "stream_current_quotes")
    folder, pattern = _table_files(spark, tables_dir, "quotes")
    return streams.stream_current_quotes(spark, folder, work, pattern=pattern)


def stream_recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running hold-or-buy and sell-or-avoid counts from streamed predictions."""
    work = new_work_dir(spark, "stream_recommendation_counts")
    folder, pattern = _table_files(spark, tables_dir, "model_scores")
    return streams.stream_recommendation_counts(spark, folder, work, pattern=pattern)


def stream_score_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running confusion counts and accuracy from streamed predictions."""
    work = new_work_dir(spark, "stream_score_evaluation")
    folder, pattern = _table_files(spark, tables_dir, "model_scores")
    return streams.stream_score_evaluation(spark, folder, work, pattern=pattern)


def stream_quote_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of rule breaks from streamed quotes."""
    work = new_work_dir(spark, "stream_quote_validation_counts")
    folder, pattern = _table_files(spark, tables_dir, "quotes")
    return streams.stream_quote_validation_counts(spark, folder, work, pattern=pattern)


# --- further reports ------------------------------------------------------------------

def drop_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, skipped and rejected line counts per drop file."""
    _, work = _parsed_drops(spark, tables_dir, "drop_line_counts")
    return spark.read.parquet(f"{work}/line_counts")


def naive_bayes_left_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready rows that naive Bayes leaves out because a feature is negative."""
    return clf.negative_feature_rows(prepared_rows(spark, tables_dir))


def indicator_network_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and size of each study column in the positive and negative networks."""
    corr = stats.correlation_matrix(current_bars(spark, tables_dir), PROFILE_COLUMNS)
    return net.network_degrees(spark, PROFILE_COLUMNS, net.signed_networks(corr))


def panel_network_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree and size of each price column in the positive and negative networks."""
    df, cols = panel(spark, tables_dir)
    return net.network_degrees(spark, cols, net.signed_networks(stats.correlation_matrix(df, cols)))


def backtest_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four classifiers trained on earlier bars and tested on later ones.

    The cut-off is three quarters of the way through the span of bar times:
    bars before it train, bars at or after it test, so no model sees a bar
    later than those it is tested on.
    """
    ready = ready_rows(spark, tables_dir)
    split = study.time_split(ready, "bar_ts", 0.75)
    prepared = feat.prepare_dataset(split, split_col="split")
    out = study.Outputs(new_work_dir(spark, "backtest_model_comparison"))
    return study.direction_model_comparison(spark, prepared, out=out)


def approx_knn_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the exact two nearest training rows that the approximate search finds."""
    rows = _knn_rows(spark, tables_dir)
    test, train = rows.filter(F.col("split") == "test"), rows.filter(F.col("split") == "train")
    index = neighbors.build_index(train, new_work_dir(spark, "approx_knn_recall"), 2)
    return neighbors.neighbour_recall(neighbors.approx_knn_join(test, index, 2), neighbors.knn_join(test, index, 2))


# --- models applied and judged --------------------------------------------------------

def recommend_from_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advice of the four direction classifiers on every complete line of the CSV drops.

    The models are fitted on the bar history, stored, and opened again to score
    the lines. Recommendations, their counts per model and the rejected lines are written.
    """
    parsed, work = _parsed_drops(spark, tables_dir, "recommend_from_drops")
    fit_direction_models(prepared_rows(spark, tables_dir), f"{work}/models")
    lines = drops.accepted_rows(parsed).dropna(subset=MEASURES).withColumn("features", feature_array(MEASURES))
    found = advise(spark, f"{work}/models", lines, "line_id").join(lines.select("line_id", "trade_date", "ticker"), "line_id")
    out = spark.read.parquet(write_result_table(
        found.select("line_id", "model", "trade_date", "ticker", "prediction", "probability", "recommendation"), f"{work}/recommendations"))
    write_result_table(ev.recommendation_counts(out, ["model"]), f"{work}/recommendation_counts")
    return out


def fitted_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the four classifiers on the test rows, with their errors."""
    prepared = sized_for_fitting(prepared_rows(spark, tables_dir).checkpoint())
    work = new_work_dir(spark, "fitted_classification_report")
    for model in study.DIRECTION_MODELS:
        pred = study.direction_predictions(prepared, model).select("label", "prediction")
        write_result_table(pred, f"{work}/predictions/model={model}")
    scored = spark.read.parquet(f"{work}/predictions")
    errors = ev.regression_errors(scored, ["model"], actual="label").select("model", "rmse", "mae")
    return ev.classification_report(scored, ["model"], actual="label").join(errors, "model")


def tune_direction_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree depth and number of neighbours chosen by cross-validation, and how the choice does on the test rows."""
    return tuned(prepared_rows(spark, tables_dir))
