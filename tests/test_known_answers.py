"""Small cases with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import evaluation as ev
from marketlens.operators import features as feat
from marketlens.operators import network as net
from marketlens.operators import pca
from marketlens.operators import regressors as reg
from marketlens.operators import stats


def by_id(df, col):
    return {r[0]: r[col] for r in df.collect()}


def test_label_index_most_frequent_first(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "obs_id long, LABEL int")
    out = feat.label_index(df)
    assert out.columns == ["obs_id", "LABEL", "label"]
    assert by_id(out, 2) == {1: 0.0, 2: 0.0, 3: 1.0}


def test_value_index_ties_compare_as_text_and_one_hot_drops_last(spark):
    df = spark.createDataFrame([(1, 10), (2, 9), (3, 2)], "obs_id long, Volume long")
    idx = feat.value_index(df)
    assert by_id(idx, 2) == {1: 0.0, 2: 2.0, 3: 1.0}
    hot = feat.one_hot(idx, "volume_index").collect()
    assert {r.obs_id: (r.size, r.hot) for r in hot} == {1: (2, 0), 2: (2, None), 3: (2, 1)}


def test_one_hot_of_a_single_category_fails(spark):
    df = spark.createDataFrame([(1, 5), (2, 5)], "obs_id long, Volume long")
    with pytest.raises(Exception):
        feat.one_hot(feat.value_index(df), "volume_index").collect()


def test_l1_normalize(spark):
    df = spark.createDataFrame([(1, [1.0, -3.0]), (2, [0.0, 0.0])], "obs_id long, features array<double>")
    assert by_id(feat.l1_normalize(df), 2) == {1: [0.25, -0.75], 2: [0.0, 0.0]}


def test_exact_split_takes_ceil_of_quarter(spark):
    df = spark.range(10).withColumnRenamed("id", "obs_id")
    out = feat.exact_split(df, "obs_id", 0.25, 0)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"test": 3, "train": 7}


def test_exact_split_hashes_ids_once_not_in_every_pass(spark):
    df = spark.range(10).withColumnRenamed("id", "obs_id")
    test = feat.exact_split(df, "obs_id", 0.25, 0).filter("split = 'test'")
    assert test.count() == 3
    assert "md5" not in test._jdf.queryExecution().executedPlan().toString()


def test_summary_stats_interpolates_quartiles_and_skips_nulls(spark):
    df = spark.createDataFrame([(2.0,), (4.0,), (None,), (8.0,), (7.0,)], "b double")
    r = stats.summary_stats(df, ["b"]).first()
    assert r.mean == pytest.approx(5.25)
    assert r.std == pytest.approx(2.753785, abs=1e-6)
    assert (r.min, r.p25, r.p50, r.p75, r.max) == (2.0, 3.5, 5.5, 7.25, 8.0)


def test_summary_stats_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, float("nan"))], "a double, e double")
    rows = {r.column: r for r in stats.summary_stats(df, ["a", "e"]).collect()}
    assert rows["e"].mean is None and rows["e"].p50 is None and rows["a"].std == pytest.approx(math.sqrt(0.5))


def test_approx_quartiles_stay_within_rank_bound(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("v"))
    r = stats.approx_summary_stats(df, ["v"]).first()
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert abs(got - q * 1000) <= 0.01 * 1000 + 1


def test_correlation_pairwise_complete_and_undefined_for_constants(spark):
    rows = [(1.0, 2.0, 5.0, 8.0), (2.0, 4.0, 5.0, 6.0), (3.0, None, 5.0, 4.0), (4.0, 8.0, 5.0, 2.0), (10.0, 7.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, k double, d double")
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["a", "b", "k", "d"]).collect()}
    assert len(corr) == 16
    assert corr[("a", "b")] == pytest.approx(0.683130, abs=1e-6) and corr[("b", "a")] == corr[("a", "b")]
    assert corr[("a", "d")] == pytest.approx(-1.0) and corr[("b", "d")] == pytest.approx(-1.0)
    assert all(corr[(x, "k")] is None and corr[("k", x)] is None for x in "abkd")
    assert corr[("a", "a")] == 1.0


def _toy_edges(spark):
    rows = [("A", "A", 1.0), ("B", "B", 1.0), ("C", "C", 1.0), ("D", "D", 1.0), ("A", "B", 0.8), ("A", "C", 0.5),
            ("B", "C", 0.3), ("A", "D", -0.7), ("B", "D", -0.2)]
    return spark.createDataFrame(rows, "src string, dst string, weight double")


def test_positive_network_degrees_count_self_loops_twice(spark):
    nodes = net.node_table(spark, list("ABCD"))
    edges = _toy_edges(spark)
    deg = by_id(net.node_degree(nodes, net.positive_edges(edges, 0.5)), 1)
    assert deg == {"A": 4, "B": 3, "C": 3, "D": 2}
    no_loops = edges.filter(F.col("src") != F.col("dst"))
    assert by_id(net.node_degree(nodes, net.positive_edges(no_loops, 0.5)), 1) == {"A": 2, "B": 1, "C": 1, "D": 0}


def test_negative_network_threshold_is_signed(spark):
    nodes = net.node_table(spark, list("ABCD"))
    neg = net.negative_edges(_toy_edges(spark), 0.5)
    assert by_id(net.node_degree(nodes, neg), 1) == {"A": 1, "B": 1, "C": 0, "D": 2}
    strengths = sorted(r.strength for r in net.edge_strength(neg).collect())
    assert strengths == pytest.approx([1.44, 2.89])
    strong = net.negative_edges(_toy_edges(spark), -0.5)
    assert by_id(net.node_degree(nodes, strong), 1) == {"A": 1, "B": 0, "C": 0, "D": 1}


def _prepared(spark, xs, labels):
    rows = [(i, [float(x)], float(y), "train") for i, (x, y) in enumerate(zip(xs, labels))]
    rows += [(100 + i, [float(x)], float(y), "test") for i, (x, y) in enumerate(zip(xs, labels))]
    return spark.createDataFrame(rows, "obs_id long, features array<double>, label double, split string")


def test_regression_tree_fits_two_levels(spark):
    rows = [(i, [float(x)], float(t), s) for s in ("train", "test") for i, (x, t) in enumerate(zip([1, 2, 8, 9], [10, 10, 30, 30]))]
    prepared = spark.createDataFrame(rows, "obs_id long, features array<double>, close double, split string")
    pred = reg.decision_tree_close(prepared).collect()
    assert all(r.prediction == r.actual for r in pred)


def test_pca_shares_and_uncentred_projection(spark):
    rows = [(1, [12.0, 5.0]), (2, [8.0, 5.0]), (3, [10.0, 6.0]), (4, [10.0, 4.0])]
    df = spark.createDataFrame(rows, "obs_id long, features array<double>")
    pcs = pca.fit_pca(df, "features", k=2, d=2)
    shares = {r.component: r for r in pca.explained_variance(spark, pcs).collect()}
    assert shares["PC1"].pct == 80.0 and shares["PC2"].pct == 20.0 and shares["PC1"].total_ratio == pytest.approx(1.0)
    proj = {r.obs_id: (r.PC1, r.PC2) for r in pca.project(df, pcs).collect()}
    assert proj[1] == pytest.approx((12.0, 5.0)) and proj[4] == pytest.approx((10.0, 4.0))


def _predictions(spark, pairs):
    return spark.createDataFrame([(float(a), float(p)) for a, p in pairs], "actual double, prediction double")


def test_recommendations_errors_and_accuracy(spark):
    pairs = [(0, 0)] * 4 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)] * 3
    pred = _predictions(spark, pairs)
    rec = ev.recommendation_counts(pred).first()
    assert (rec.hold_or_buy, rec.sell_or_avoid) == (5, 5)
    err = ev.error_counts(pred).first()
    assert (err.fp, err.fn) == (2, 1)
    assert ev.accuracy(pred).first().accuracy == pytest.approx(0.7)
    cells = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(pred).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}
    rep = {r["class"]: r for r in ev.classification_report(pred).collect()}
    assert (rep["DOWN"].precision, rep["DOWN"].recall, rep["DOWN"].f1) == pytest.approx((0.8, 2 / 3, 0.727273), abs=1e-6)
    assert (rep["UP"].precision, rep["UP"].recall, rep["UP"].f1) == pytest.approx((0.6, 0.75, 0.666667), abs=1e-6)
    w = rep["weighted avg"]
    assert (w.precision, w.recall, w.f1) == pytest.approx((0.72, 0.7, 0.703030), abs=1e-6)
    assert rep["accuracy"].f1 == pytest.approx(0.7) and rep["accuracy"].precision is None


def test_confusion_keeps_zero_cells_and_report_zero_denominators(spark):
    pred = _predictions(spark, [(0, 0), (1, 0)])
    cells = {(r.actual, r.predicted): r.n for r in ev.confusion_matrix(pred).collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 1.0): 0, (1.0, 0.0): 1, (1.0, 1.0): 0}
    rep = {r["class"]: r for r in ev.classification_report(pred).collect()}
    assert rep["UP"].precision == 0.0 and rep["UP"].f1 == 0.0


def test_rmse_and_mae(spark):
    pred = _predictions(spark, [(10, 11), (20, 18), (30, 30), (40, 45)])
    r = ev.regression_errors(pred).first()
    assert r.rmse == pytest.approx(2.738613, abs=1e-6) and r.mae == pytest.approx(2.0)


def test_csv_scan_with_and_without_schema(spark, work_dir):
    from marketlens.sources.sinks import write_result_table
    from marketlens.sources.tables import csv_scan

    df = spark.createDataFrame([(1, 2.5, "x"), (2, None, "y")], "Volume long, Close double, ticker string")
    path = write_result_table(df, f"{work_dir}/csv", "csv")
    inferred = csv_scan(spark, path)
    assert dict(inferred.dtypes) == {"Volume": "int", "Close": "double", "ticker": "string"}
    typed = csv_scan(spark, path, "Volume long, Close double, ticker string")
    assert sorted(typed.collect()) == sorted(df.collect())


def test_time_split_trains_only_on_earlier_bars(spark):
    import datetime as dt

    from marketlens.plans.study import time_split

    base = dt.datetime(2020, 1, 1)
    rows = [(i, base + dt.timedelta(days=i)) for i in range(40)]
    df = time_split(spark.createDataFrame(rows, "obs_id long, bar_ts timestamp"), "bar_ts", 0.75)
    agg = {r.split: (r.lo, r.hi, r.n) for r in df.groupBy("split").agg(
        F.min("bar_ts").alias("lo"), F.max("bar_ts").alias("hi"), F.count("*").alias("n")).collect()}
    assert agg["train"][1] < agg["test"][0] and agg["train"][2] + agg["test"][2] == 40


def test_preview_keeps_smallest_ids_once(spark):
    from marketlens.operators.quotes import preview

    rows = [(i % 7, f"r{i % 7}") for i in range(30)]
    out = preview(spark.createDataFrame(rows, "obs_id long, v string").repartition(4), "obs_id", 3)
    assert sorted(r.obs_id for r in out.collect()) == [0, 1, 2]


def test_quartiles_of_a_hot_group_spread_over_partitions(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    hot = rng.integers(0, 500, 3000).astype(float)
    cold = rng.normal(10, 2, 40).round(2)
    rows = [("HOT", float(v)) for v in hot] + [("COLD", float(v)) for v in cold]
    df = spark.createDataFrame(rows, "ticker string, x double").repartition(6)
    out = {r.ticker: r for r in stats.summary_stats(df, ["x"], keys=["ticker"], with_n=True).collect()}
    for name, vals in (("HOT", hot), ("COLD", cold)):
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        got = out[name]
        assert (got.p25, got.p50, got.p75) == pytest.approx(tuple(want), rel=1e-12)
        assert got.n == len(vals)


def test_accuracy_percentage_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.0, 1.0 if i < 23 else 0.0) for i in range(80)], "actual double, prediction double")
    assert ev.accuracy(df).first().accuracy_pct == 28.8


@pytest.mark.parametrize("partitions", [1, 3, 13])
def test_constant_columns_have_no_correlation_however_rows_are_spread(spark, partitions):
    df = spark.range(200).select((F.col("id") % 17 + 0.1).alias("x"), F.lit(101.37).alias("flat")).repartition(partitions)
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["x", "flat"]).collect()}
    assert corr == {("x", "x"): 1.0, ("x", "flat"): None, ("flat", "x"): None, ("flat", "flat"): None}


def test_class_distribution_reads_only_the_columns_it_needs(spark, data_root):
    plan = jobs.class_distribution(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "LABEL" in plan and "source_file" not in plan and "Open" not in plan


@pytest.mark.parametrize("job", [jobs.stream_current_quotes, jobs.stream_quote_validation_counts])
def test_streams_read_tables_kept_as_folders(spark, data_root, work_dir, job):
    spark.read.parquet(f"{data_root}/sf0.001/quotes.parquet").repartition(3).write.parquet(f"{work_dir}/quotes.parquet")
    assert sorted(map(str, job(spark, work_dir).collect())) == sorted(map(str, job(spark, f"{data_root}/sf0.001").collect()))
