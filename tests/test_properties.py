"""Laws that hold for any input: splits, correlations, normalisation, graphs, errors."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.operators import evaluation as ev
from marketlens.operators import features as feat
from marketlens.operators import network as net
from marketlens.operators import stats

SETTINGS = settings(max_examples=8, deadline=None)
values = st.one_of(st.none(), st.floats(-1e4, 1e4, allow_nan=False), st.just(float("nan")))


@SETTINGS
@given(st.sets(st.integers(0, 10**12), min_size=1, max_size=60), st.integers(1, 7))
def test_splits_are_disjoint_complete_and_independent_of_partitioning(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "obs_id long")
    a = {r.obs_id: r.split for r in feat.random_split(df).collect()}
    b = {r.obs_id: r.split for r in feat.random_split(df.repartition(parts)).collect()}
    assert a == b and set(a) == set(ids) and set(a.values()) <= {"train", "test"}
    e1 = {r.obs_id: r.split for r in feat.exact_split(df).collect()}
    e2 = {r.obs_id: r.split for r in feat.exact_split(df.repartition(parts)).collect()}
    assert e1 == e2 and sum(v == "test" for v in e1.values()) == -(-len(ids) // 4)


@SETTINGS
@given(st.lists(st.tuples(values, values, values), min_size=0, max_size=30))
def test_correlation_is_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    corr = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(corr) == 9
    for (x, y), r in corr.items():
        assert r == corr[(y, x)]
        assert r is None or -1.0 <= r <= 1.0


@SETTINGS
@given(st.lists(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=3, max_size=3), min_size=1, max_size=20))
def test_l1_rows_sum_to_one_and_keep_signs(spark, vecs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], "obs_id long, features array<double>")
    for r in feat.l1_normalize(df).collect():
        v = vecs[r.obs_id]
        if any(x != 0 for x in v):
            assert abs(sum(abs(x) for x in r.norm_features) - 1) < 1e-9
            assert all((x > 0) == (y > 0) for x, y in zip(v, r.norm_features) if x != 0)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([0.0, 1.0, 2.0, None]), st.sampled_from([0.0, 1.0, None])), min_size=1, max_size=40))
def test_confusion_cells_sum_to_scored_rows(spark, pairs):
    df = spark.createDataFrame(pairs, "actual double, prediction double")
    scored = sum(1 for a, p in pairs if a is not None and p is not None)
    total = sum(r.n for r in ev.confusion_matrix(df).collect())
    assert total == scored
    rec = ev.recommendation_counts(df).first()
    assert rec.hold_or_buy + rec.sell_or_avoid == len(pairs)


@SETTINGS
@given(st.lists(st.tuples(st.floats(-100, 100, allow_nan=False), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=30))
def test_rmse_is_at_least_mae(spark, pairs):
    df = spark.createDataFrame(pairs, "actual double, prediction double")
    r = ev.regression_errors(df).first()
    assert r.rmse >= r.mae - 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.floats(-5, 5, allow_nan=False), st.floats(-5, 5, allow_nan=False),
                          st.floats(-5, 5, allow_nan=False)), min_size=3, max_size=25))
def test_degrees_sum_to_twice_the_edges(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double")
    edges = net.positive_edges(net.correlation_edges(stats.correlation_matrix(df, ["a", "b", "c"])), 0.5)
    deg = net.node_degree(net.node_table(spark, ["a", "b", "c"]), edges)
    assert deg.agg(F.sum("degree")).first()[0] == 2 * edges.count()
