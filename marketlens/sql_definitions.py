"""What the exact jobs return, stated as DuckDB SQL over the study tables.

Each entry of ``ORACLES`` is the full result of one job, over views named
after the tables (quotes, quote_lines, price_panel, model_scores). Tests run
them with DuckDB and compare with the Spark jobs. Learned models (trees,
logistic regression, forests) and PCA have no entry: their results are
checked by known-answer tests instead.
"""

from marketlens.columns import MEASURES, PRICES, PROFILE_COLUMNS, REGRESSION_FEATURES

_M = ", ".join(MEASURES)


def _q(name: str) -> str:
    return f'"{name}"'


def _nn(x: str) -> str:
    """NaN as NULL."""
    return f"(CASE WHEN isnan({x}::DOUBLE) THEN NULL ELSE {x}::DOUBLE END)"


def _list(cols) -> str:
    return "[" + ", ".join(f"{c}::DOUBLE" for c in cols) + "]"


def _hash(seed: int) -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST(obs_id AS VARCHAR)), 1, 8))::BIGINT"


_SPLIT = f"CASE WHEN {_hash(42)} < 3221225472 THEN 'train' ELSE 'test' END"
_DAY = "(DATE '1970-01-01' + CAST(epoch_us({}) // 86400000000 AS INTEGER))"

CURRENT_CTE = f"""cur AS (
  SELECT obs_id, upper(trim(ticker)) AS ticker, bar_ts, {_M}, LABEL, loaded_at, source_file
  FROM quotes
  QUALIFY row_number() OVER (PARTITION BY upper(trim(ticker)), bar_ts ORDER BY loaded_at DESC, obs_id DESC) = 1
)"""

READY_CTE = CURRENT_CTE + """, ready AS (
  SELECT obs_id, ticker, bar_ts, """ + _M + """, LABEL FROM cur
  WHERE """ + " AND ".join(f"{_nn(c)} IS NOT NULL" for c in MEASURES) + """ AND LABEL IS NOT NULL
)"""

PREPARED_CTE = READY_CTE + f""", prep AS (
  SELECT obs_id, {_list(MEASURES)} AS features, LABEL::DOUBLE AS label, {_SPLIT} AS split FROM ready
)"""

CURRENT_QUOTES = f"WITH {CURRENT_CTE} SELECT * FROM cur"
MODEL_READY_QUOTES = f"WITH {READY_CTE} SELECT * FROM ready"


def _rules() -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in MEASURES + ["LABEL"])
    any_nan = " OR ".join(f"isnan({c})" for c in MEASURES if c != "Volume")
    neg = " OR ".join(f"{_nn(c)} < 0" for c in MEASURES)
    nonpos = " OR ".join(f"{_nn(c)} <= 0" for c in PRICES)
    rules = [
        ("null_value", any_null), ("nan_value", any_nan), ("high_below_low", f"{_nn('High')} < {_nn('Low')}"),
        ("nonpositive_price", nonpos), ("zero_volume", "Volume = 0"), ("negative_value", neg),
        ("bad_label", "NOT (LABEL IN (0, 1))"), ("untidy_ticker", "ticker <> upper(trim(ticker))"),
        ("late_arrival", "epoch_us(loaded_at) - epoch_us(bar_ts) > 86400000000"),
    ]
    return "[" + ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in rules) + "]"


FLAGS_CTE = f"flags AS (SELECT DISTINCT obs_id, r AS rule FROM (SELECT obs_id, unnest({_rules()}) AS r FROM quotes) WHERE r IS NOT NULL)"
VALIDATE_QUOTES = f"WITH {FLAGS_CTE} SELECT obs_id, rule FROM flags"
STREAM_QUOTE_VALIDATION_COUNTS = f"WITH {FLAGS_CTE} SELECT rule, count(*)::BIGINT AS n FROM flags GROUP BY rule"

PREVIEW_QUOTES = "SELECT * FROM (SELECT DISTINCT * FROM quotes) ORDER BY obs_id LIMIT 10"

PREPARE_MODEL_DATASET = f"WITH {PREPARED_CTE} SELECT obs_id, features, label, split FROM prep"

_NORM = ("CASE WHEN list_sum(list_transform(features, lambda x: abs(x))) = 0 THEN features "
         "ELSE list_transform(features, lambda x: x / list_sum(list_transform(features, lambda y: abs(y)))) END")
PREPARE_NORMALIZED_DATASET = f"WITH {PREPARED_CTE} SELECT obs_id, features, {_NORM} AS norm_features, label, split FROM prep"
REGRESSION_INPUTS = f"WITH {READY_CTE} SELECT obs_id, {_list(REGRESSION_FEATURES)} AS features, Close::DOUBLE AS close, {_SPLIT} AS split FROM ready"
ASSEMBLE_FEATURES = f"WITH {PREPARED_CTE} SELECT obs_id, features FROM prep"
L1_NORMALIZE = f"WITH {PREPARED_CTE} SELECT obs_id, {_NORM} AS norm_features FROM prep"
RANDOM_SPLIT = f"WITH {PREPARED_CTE} SELECT obs_id, split FROM prep"
TEST_CLASS_SUPPORT = (f"WITH {PREPARED_CTE} SELECT split, count(CASE WHEN label = 1 THEN 1 END)::BIGINT AS n_up, "
                      "count(CASE WHEN label = 0 THEN 1 END)::BIGINT AS n_down FROM prep GROUP BY split")

LABEL_INDEX = f"""WITH {READY_CTE}, cnt AS (SELECT LABEL, count(*) AS c FROM ready GROUP BY LABEL),
rk AS (SELECT LABEL, (row_number() OVER (ORDER BY c DESC, CAST(LABEL AS VARCHAR)) - 1)::DOUBLE AS idx FROM cnt)
SELECT r.obs_id, r.LABEL, k.idx AS label FROM ready r JOIN rk k ON r.LABEL = k.LABEL"""

_VALUE_INDEX_CTE = f"""{READY_CTE}, cnt AS (SELECT Volume, count(*) AS c FROM ready GROUP BY Volume),
rk AS (SELECT Volume, (row_number() OVER (ORDER BY c DESC, CAST(Volume AS VARCHAR)) - 1)::DOUBLE AS volume_index FROM cnt),
vi AS (SELECT r.obs_id, r.Volume, k.volume_index FROM ready r JOIN rk k ON r.Volume = k.Volume)"""
VALUE_INDEX = f"WITH {_VALUE_INDEX_CTE} SELECT * FROM vi"
ONE_HOT = f"""WITH {_VALUE_INDEX_CTE}, n AS (SELECT count(DISTINCT volume_index) AS n FROM vi)
SELECT obs_id, volume_index, (n - 1)::INTEGER AS size,
       CASE WHEN volume_index < n - 1 THEN volume_index::INTEGER END AS hot
FROM vi, n"""

EXACT_SPLIT = f"""WITH {READY_CTE}, h AS (SELECT obs_id, {_hash(0)} AS h FROM ready),
o AS (SELECT obs_id, row_number() OVER (ORDER BY h, obs_id) AS rn, count(*) OVER () AS n FROM h)
SELECT obs_id, CASE WHEN rn <= ceil(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM o"""

# --- delivered predictions -----------------------------------------------------

_DIR = ("s AS (SELECT DISTINCT score_id, run_id, model, obs_id, scored_at, actual, prediction "
        "FROM model_scores WHERE task = 'direction')")
_CLOSE = ("s AS (SELECT DISTINCT score_id, run_id, model, obs_id, actual, prediction "
          "FROM model_scores WHERE task = 'close')")
_SCORE_COLS = "score_id, run_id, model, obs_id, actual, prediction, probability"

FALSE_POSITIVES = (f"SELECT DISTINCT {_SCORE_COLS} FROM model_scores "
                   "WHERE task = 'direction' AND actual = 0 AND prediction = 1")
FALSE_NEGATIVES = (f"SELECT DISTINCT {_SCORE_COLS} FROM model_scores "
                   "WHERE task = 'direction' AND actual = 1 AND prediction = 0")
CLASS_SUPPORT = (f"WITH {_DIR} SELECT run_id, model, count(CASE WHEN actual = 1 THEN 1 END)::BIGINT AS n_up, "
                 "count(CASE WHEN actual = 0 THEN 1 END)::BIGINT AS n_down FROM s GROUP BY run_id, model")
RECOMMENDATION_COUNTS = (f"WITH {_DIR} SELECT run_id, model, count(CASE WHEN prediction = 1 THEN 1 END)::BIGINT AS hold_or_buy, "
                         "(count(*) - count(CASE WHEN prediction = 1 THEN 1 END))::BIGINT AS sell_or_avoid FROM s GROUP BY run_id, model")
ERROR_COUNTS = (f"WITH {_DIR} SELECT run_id, model, count(CASE WHEN actual = 0 AND prediction = 1 THEN 1 END)::BIGINT AS fp, "
                "count(CASE WHEN actual = 1 AND prediction = 0 THEN 1 END)::BIGINT AS fn FROM s GROUP BY run_id, model")
DIRECTION_ACCURACY = f"""WITH {_DIR}, a AS (
  SELECT run_id, model, count(*)::BIGINT AS n, count(CASE WHEN actual = prediction THEN 1 END) AS hits
  FROM s WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, model)
SELECT run_id, model, n, hits / n AS accuracy, round(100.0 * hits / n, 1)::DOUBLE AS accuracy_pct FROM a"""
CONFUSION_MATRIX = f"""WITH {_DIR}, k AS (SELECT * FROM s WHERE actual IS NOT NULL AND prediction IS NOT NULL),
cls AS (SELECT run_id, model, actual AS c FROM k UNION SELECT run_id, model, prediction AS c FROM k),
cnt AS (SELECT run_id, model, actual, prediction AS predicted, count(*) AS n FROM k GROUP BY ALL)
SELECT a.run_id, a.model, a.c AS actual, b.c AS predicted, coalesce(cnt.n, 0)::BIGINT AS n
FROM cls a JOIN cls b ON a.run_id = b.run_id AND a.model = b.model
LEFT JOIN cnt ON cnt.run_id = a.run_id AND cnt.model = a.model AND cnt.actual = a.c AND cnt.predicted = b.c"""


def _report() -> str:
    per_class = []
    for c, name in ((0, "DOWN"), (1, "UP")):
        p = f"CASE WHEN pred{c} = 0 THEN 0.0 ELSE tp{c} / pred{c} END"
        r = f"CASE WHEN act{c} = 0 THEN 0.0 ELSE tp{c} / act{c} END"
        per_class.append((name, p, r, c))
    rows = []
    for name, p, r, c in per_class:
        f1 = f"CASE WHEN ({p}) + ({r}) = 0 THEN 0.0 ELSE 2 * ({p}) * ({r}) / (({p}) + ({r})) END"
        rows.append((name, p, r, f1, f"act{c}"))
    body = [f"SELECT run_id, model, '{n}' AS class, ({p})::DOUBLE AS precision, ({r})::DOUBLE AS recall, "
            f"({f})::DOUBLE AS f1, {s}::BIGINT AS support FROM g" for n, p, r, f, s in rows]
    body.append("SELECT run_id, model, 'accuracy', NULL, NULL, hits / n, n::BIGINT FROM g")
    macro = [f"(({rows[0][i]}) + ({rows[1][i]})) / 2" for i in (1, 2, 3)]
    body.append(f"SELECT run_id, model, 'macro avg', {macro[0]}, {macro[1]}, {macro[2]}, n::BIGINT FROM g")
    wsum = "(act0 + act1)"
    weighted = [f"CASE WHEN {wsum} = 0 THEN 0.0 ELSE (({rows[0][i]}) * act0 + ({rows[1][i]}) * act1) / {wsum} END"
                for i in (1, 2, 3)]
    body.append(f"SELECT run_id, model, 'weighted avg', {weighted[0]}, {weighted[1]}, {weighted[2]}, n::BIGINT FROM g")
    aggs = ["count(*) AS n", "count(CASE WHEN actual = prediction THEN 1 END) AS hits"]
    for c in (0, 1):
        aggs += [f"count(CASE WHEN actual = {c} AND prediction = {c} THEN 1 END) AS tp{c}", f"count(CASE WHEN prediction = {c} THEN 1 END) AS pred{c}",
                 f"count(CASE WHEN actual = {c} THEN 1 END) AS act{c}"]
    g = (f"g AS (SELECT run_id, model, {', '.join(aggs)} FROM s "
         "WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, model)")
    return f"WITH {_DIR}, {g} " + " UNION ALL ".join(body)


CLASSIFICATION_REPORT = _report()
_ERR = "sqrt(avg((actual - prediction) * (actual - prediction)))"
CLOSE_RMSE = (f"WITH {_CLOSE} SELECT run_id, model, count(*)::BIGINT AS n, {_ERR} AS rmse FROM s "
              "WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, model")
CLOSE_MAE = (f"WITH {_CLOSE} SELECT run_id, model, count(*)::BIGINT AS n, avg(abs(actual - prediction)) AS mae FROM s "
             "WHERE actual IS NOT NULL AND prediction IS NOT NULL GROUP BY run_id, model")
ACTUAL_VS_PREDICTED = (f"WITH {_CLOSE} SELECT score_id, run_id, model, obs_id, actual, prediction AS predicted FROM s "
                       "WHERE actual IS NOT NULL AND prediction IS NOT NULL")
EVALUATION_REPORT_BY_RUN = """WITH s AS (SELECT DISTINCT score_id, run_id, model, task, actual, prediction FROM model_scores),
g AS (SELECT run_id, model, first(task) AS task, count(*) AS n,
        count(CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN 1 END) AS n_scored,
        count(CASE WHEN prediction = 1 THEN 1 END) AS hold,
        count(CASE WHEN actual = 0 AND prediction = 1 THEN 1 END) AS fp, count(CASE WHEN actual = 1 AND prediction = 0 THEN 1 END) AS fn,
        count(CASE WHEN actual = prediction THEN 1 END) AS hits,
        avg((actual - prediction) * (actual - prediction)) AS mse, avg(abs(actual - prediction)) AS mae
      FROM s GROUP BY run_id, model)
SELECT run_id, model, task, n::BIGINT AS n, n_scored::BIGINT AS n_scored,
  CASE WHEN task = 'direction' THEN hold END::BIGINT AS hold_or_buy,
  CASE WHEN task = 'direction' THEN n - hold END::BIGINT AS sell_or_avoid,
  CASE WHEN task = 'direction' AND n_scored > 0 THEN fp END::BIGINT AS fp,
  CASE WHEN task = 'direction' AND n_scored > 0 THEN fn END::BIGINT AS fn,
  CASE WHEN task = 'direction' AND n_scored > 0 THEN hits / n_scored END AS accuracy,
  CASE WHEN task = 'close' AND n_scored > 0 THEN sqrt(mse) END AS rmse,
  CASE WHEN task = 'close' AND n_scored > 0 THEN mae END AS mae
FROM g"""
DAILY_RECOMMENDATIONS = (f"WITH {_DIR} SELECT {_DAY.format('scored_at')} AS day, run_id, model, "
                         "count(CASE WHEN prediction = 1 THEN 1 END)::BIGINT AS hold_or_buy, "
                         "(count(*) - count(CASE WHEN prediction = 1 THEN 1 END))::BIGINT AS sell_or_avoid FROM s GROUP BY ALL")
_TICKERS = "t AS (SELECT DISTINCT obs_id, upper(trim(ticker)) AS ticker FROM quotes)"
TICKER_DIRECTION_ACCURACY = f"""WITH {_DIR}, {_TICKERS}
SELECT t.ticker, s.model, count(*)::BIGINT AS n, count(CASE WHEN s.actual = s.prediction THEN 1 END) / count(*) AS accuracy
FROM s JOIN t ON s.obs_id = t.obs_id WHERE s.actual IS NOT NULL AND s.prediction IS NOT NULL GROUP BY t.ticker, s.model"""
CLOSE_ERROR_BY_TICKER = f"""WITH {_CLOSE}, {_TICKERS}
SELECT t.ticker, s.model, count(*)::BIGINT AS n, {_ERR} AS rmse, avg(abs(actual - prediction)) AS mae
FROM s JOIN t ON s.obs_id = t.obs_id WHERE s.actual IS NOT NULL AND s.prediction IS NOT NULL GROUP BY t.ticker, s.model"""
STREAM_SCORE_EVALUATION = f"""WITH {_DIR}, k AS (SELECT * FROM s WHERE actual IS NOT NULL AND prediction IS NOT NULL)
SELECT run_id, model, count(CASE WHEN actual = 0 AND prediction = 0 THEN 1 END)::BIGINT AS tn, count(CASE WHEN actual = 0 AND prediction = 1 THEN 1 END)::BIGINT AS fp,
       count(CASE WHEN actual = 1 AND prediction = 0 THEN 1 END)::BIGINT AS fn, count(CASE WHEN actual = 1 AND prediction = 1 THEN 1 END)::BIGINT AS tp,
       count(CASE WHEN actual = prediction THEN 1 END) / count(*) AS accuracy
FROM k GROUP BY run_id, model"""

# --- profile ----------------------------------------------------------------------

_NAMES13 = "[" + ", ".join(f"'{c}'" for c in PROFILE_COLUMNS) + "]"


def _long(source: str, keys: str = "") -> str:
    cols = ", ".join(f"{_nn(c)} AS {_q(c)}" for c in PROFILE_COLUMNS)
    k = f"{keys}, " if keys else ""
    return (f"v AS (SELECT * FROM (UNPIVOT (SELECT {k}{cols} FROM {source}) "
            f"ON {', '.join(_q(c) for c in PROFILE_COLUMNS)} INTO NAME \"column\" VALUE value))")


_STATS = ('avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS p25, '
          'quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max')
SUMMARY_STATS = f"""WITH {CURRENT_CTE}, {_long('cur')},
st AS (SELECT "column", {_STATS} FROM v GROUP BY "column"),
names AS (SELECT unnest({_NAMES13}) AS "column")
SELECT names."column", mean, std, min, p25, p50, p75, max FROM names LEFT JOIN st ON names."column" = st."column" """
PER_TICKER_SUMMARY_STATS = f"""WITH {CURRENT_CTE}, {_long('cur', 'ticker')},
st AS (SELECT ticker, "column", {_STATS}, count(*)::BIGINT AS n FROM v GROUP BY ticker, "column"),
grid AS (SELECT ticker, unnest({_NAMES13}) AS "column" FROM (SELECT DISTINCT ticker FROM cur))
SELECT grid.ticker, grid."column", mean, std, min, p25, p50, p75, max, coalesce(n, 0)::BIGINT AS n
FROM grid LEFT JOIN st ON grid.ticker = st.ticker AND grid."column" = st."column" """


def _corr(a: str, b: str) -> str:
    """Pairwise-complete Pearson r, NULL when undefined, clamped; 1 on a defined diagonal."""
    x, y = _nn(a), _nn(b)
    n = f"count(CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN 1 END)"
    r = f"corr({y}, {x})"
    sane = f"CASE WHEN {n} < 2 OR isnan({r}) OR var_pop(CASE WHEN {y} IS NOT NULL THEN {x} END) = 0 OR var_pop(CASE WHEN {x} IS NOT NULL THEN {y} END) = 0 THEN NULL ELSE greatest(-1.0, least(1.0, {r})) END"
    if a == b:
        return f"CASE WHEN ({sane}) IS NULL THEN NULL ELSE 1.0 END"
    return sane


def correlation_matrix_sql(source_cte: str, source: str, cols) -> str:
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    exprs = ", ".join(f"{_corr(a, b)} AS {_q(a + '|' + b)}" for a, b in pairs)
    names = ", ".join(f"'{a}|{b}'" for a, b in pairs)
    values = ", ".join(_q(f"{a}|{b}") for a, b in pairs)
    return f"""WITH {source_cte}agg AS (SELECT {exprs} FROM {source}),
u AS (SELECT unnest([{names}]) AS pair, unnest([{values}]) AS r FROM agg),
p AS (SELECT split_part(pair, '|', 1) AS a, split_part(pair, '|', 2) AS b, r FROM u)
SELECT a AS col_a, b AS col_b, r::DOUBLE AS corr FROM p UNION ALL SELECT b, a, r::DOUBLE FROM p WHERE a <> b"""


CORRELATION_MATRIX = correlation_matrix_sql(CURRENT_CTE + ", ", "cur", PROFILE_COLUMNS)
_ORDER13 = "[" + ", ".join(f"'{c}'" for c in PROFILE_COLUMNS) + "]"
CORRELATION_TRIANGLE = (f"SELECT * FROM ({CORRELATION_MATRIX}) WHERE list_position({_ORDER13}, col_a) "
                        f">= list_position({_ORDER13}, col_b)")
TARGET_CORRELATION_RANK = f"""SELECT row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a)::INTEGER AS rank, col_a AS "column", corr
FROM ({CORRELATION_MATRIX}) WHERE col_b = 'LABEL'"""

PANEL_COLUMNS = [f"{n}_px" for n in (
    "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg olive poplar "
    "quince rowan spruce tamarind umbrella vetch willow xylem yew zelkova flat sparse").split()]
WIDE_CORRELATION_MATRIX = correlation_matrix_sql("", "price_panel", PANEL_COLUMNS)
CORRELATION_EDGES = (f"SELECT col_a AS src, col_b AS dst, corr AS weight FROM ({WIDE_CORRELATION_MATRIX}) "
                     "WHERE col_a <= col_b AND corr IS NOT NULL AND corr <> 0")
POSITIVE_EDGES = f"SELECT * FROM ({CORRELATION_EDGES}) WHERE weight >= 0 AND weight >= 0.5"
NEGATIVE_EDGES = f"SELECT * FROM ({CORRELATION_EDGES}) WHERE weight < 0 AND weight <= 0.5"
STRONG_NEGATIVE_EDGES = f"SELECT * FROM ({CORRELATION_EDGES}) WHERE weight < 0 AND weight <= -0.5"
EDGE_STRENGTH = f"""WITH e AS (SELECT *, (1 + abs(weight)) * (1 + abs(weight)) AS strength FROM ({POSITIVE_EDGES}))
SELECT src, dst, weight, strength, min(strength) OVER () AS strength_min, max(strength) OVER () AS strength_max FROM e"""
NODE_DEGREE = f"""WITH e AS ({POSITIVE_EDGES}), ends AS (SELECT src AS node FROM e UNION ALL SELECT dst FROM e),
nodes AS (SELECT unnest([{", ".join(f"'{c}'" for c in PANEL_COLUMNS)}]) AS node),
d AS (SELECT node, count(*) AS degree FROM ends GROUP BY node)
SELECT nodes.node, coalesce(degree, 0)::BIGINT AS degree, (coalesce(degree, 0) * coalesce(degree, 0) * coalesce(degree, 0))::BIGINT AS size
FROM nodes LEFT JOIN d ON nodes.node = d.node"""


def _networks(matrix_sql: str) -> str:
    edges = f"SELECT col_a AS src, col_b AS dst, corr AS weight FROM ({matrix_sql}) WHERE col_a <= col_b AND corr IS NOT NULL AND corr <> 0"
    return f"""WITH e AS ({edges})
SELECT 'positive' AS graph, src, dst, weight, (1 + abs(weight)) * (1 + abs(weight)) AS strength FROM e WHERE weight >= 0 AND weight >= 0.5
UNION ALL
SELECT 'negative', src, dst, weight, (1 + abs(weight)) * (1 + abs(weight)) FROM e WHERE weight < 0 AND weight <= 0.5"""


PANEL_NETWORK = _networks(WIDE_CORRELATION_MATRIX)
INDICATOR_NETWORK = _networks(CORRELATION_MATRIX)

PER_TICKER_LABEL_CORRELATION = f"""WITH {CURRENT_CTE}, g AS (SELECT ticker, {", ".join(
    f"{_corr(c, 'LABEL')} AS {_q('r|' + c)}, count(CASE WHEN {_nn(c)} IS NOT NULL AND LABEL IS NOT NULL THEN 1 END) AS {_q('n|' + c)}"
    for c in MEASURES)} FROM cur GROUP BY ticker)
{" UNION ALL ".join(f"SELECT ticker, '{c}' AS \"column\", {_q('r|' + c)}::DOUBLE AS corr, {_q('n|' + c)}::BIGINT AS n FROM g" for c in MEASURES)}"""

CLASS_DISTRIBUTION = f"""WITH {CURRENT_CTE}, c AS (SELECT LABEL AS label, count(*) AS n FROM cur WHERE LABEL IS NOT NULL GROUP BY LABEL)
SELECT label, CASE WHEN label = 0 THEN 'DOWN' WHEN label = 1 THEN 'UP' END AS name, n::BIGINT AS n,
       round(100.0 * n / sum(n) OVER (), 1)::DOUBLE AS pct FROM c"""
PER_TICKER_CLASS_DISTRIBUTION = f"""WITH {CURRENT_CTE}, c AS (
  SELECT ticker, count(CASE WHEN LABEL = 0 THEN 1 END)::BIGINT AS n_down, count(CASE WHEN LABEL = 1 THEN 1 END)::BIGINT AS n_up,
         count(CASE WHEN LABEL IS NULL OR LABEL NOT IN (0, 1) THEN 1 END)::BIGINT AS n_null FROM cur GROUP BY ticker)
SELECT *, CASE WHEN n_up + n_down > 0 THEN n_up / (n_up + n_down) END AS up_share FROM c"""
CLASS_SCATTER = (f"WITH {CURRENT_CTE} SELECT obs_id, InterestRate AS x, ExchangeRate AS y, LABEL AS label FROM cur "
                 f"WHERE {_nn('InterestRate')} IS NOT NULL AND {_nn('ExchangeRate')} IS NOT NULL AND LABEL IS NOT NULL")

# --- naive Bayes in closed form ---------------------------------------------------------

_NB_CTE = PREPARED_CTE + """, kept AS (SELECT * FROM prep WHERE list_min(features) >= 0),
tr AS (SELECT * FROM kept WHERE split = 'train'),
cls AS (SELECT label, count(*) AS n_c, [""" + ", ".join(f"sum(features[{j}])" for j in range(1, 13)) + """] AS s FROM tr GROUP BY label),
tot AS (SELECT count(*) AS n FROM tr),
model AS (SELECT label, n_c, ln((n_c + 1) / (n + 2)) AS lp,
          list_transform(s, lambda x: ln((x + 1) / (list_sum(s) + 12))) AS lt FROM cls, tot),
m0 AS (SELECT lp AS lp0, lt AS lt0 FROM model WHERE label = 0),
m1 AS (SELECT lp AS lp1, lt AS lt1 FROM model WHERE label = 1),
sc AS (SELECT k.*, lp0 + list_sum(list_transform(range(1, 13), lambda j: features[j] * lt0[j])) AS s0,
              lp1 + list_sum(list_transform(range(1, 13), lambda j: features[j] * lt1[j])) AS s1 FROM kept k, m0, m1),
pr AS (SELECT *, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction,
         [1 / (1 + exp(s1 - s0)), 1 / (1 + exp(s0 - s1))] AS probability FROM sc)"""
NAIVE_BAYES_DIRECTION = f"WITH {_NB_CTE} SELECT obs_id, label, prediction, probability FROM pr WHERE split = 'test'"
SCORE_ALL_QUOTES = f"WITH {_NB_CTE} SELECT obs_id, split, prediction, probability FROM pr"
NAIVE_BAYES_MODEL = f"""WITH {_NB_CTE} SELECT label, n_c::BIGINT AS n, exp(lp) AS prior,
  list_transform(lt, lambda x: exp(x)) AS feature_probs FROM model"""
NAIVE_BAYES_RECOMMENDATION = f"""WITH {_NB_CTE}, t AS (SELECT * FROM pr WHERE split = 'test')
SELECT count(*)::BIGINT AS n_test, count(CASE WHEN prediction = 1 THEN 1 END)::BIGINT AS hold_or_buy,
       (count(*) - count(CASE WHEN prediction = 1 THEN 1 END))::BIGINT AS sell_or_avoid,
       count(CASE WHEN label = 0 AND prediction = 1 THEN 1 END)::BIGINT AS fp, count(CASE WHEN label = 1 AND prediction = 0 THEN 1 END)::BIGINT AS fn,
       count(CASE WHEN label = prediction THEN 1 END) / count(*) AS accuracy FROM t"""

# --- exact neighbours by brute force ------------------------------------------------------

_KNN_CTE = f"""{READY_CTE}, h AS (SELECT *, {_hash(0)} AS h FROM ready),
o AS (SELECT *, row_number() OVER (ORDER BY h, obs_id) AS rn, count(*) OVER () AS n FROM h),
te AS (SELECT * FROM o WHERE rn <= ceil(0.25 * n)), trn AS (SELECT * FROM o WHERE rn > ceil(0.25 * n)),
pairs AS (SELECT te.obs_id, trn.obs_id AS neighbor_id, trn.LABEL AS nl, sqrt({" + ".join(
    f"(te.{c}::DOUBLE - trn.{c}::DOUBLE) * (te.{c}::DOUBLE - trn.{c}::DOUBLE)" for c in MEASURES)}) AS distance
  FROM te, trn),
nb AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY distance, neighbor_id) <= 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY distance, neighbor_id)::INTEGER AS rank FROM nb)"""
KNN_NEIGHBORS = f"WITH {_KNN_CTE} SELECT obs_id, rank, neighbor_id, distance FROM rk"
KNN_DIRECTION = f"""WITH {_KNN_CTE}, v AS (SELECT obs_id, count(*) AS k, count(CASE WHEN nl = 1 THEN 1 END) AS up, count(CASE WHEN nl = 0 THEN 1 END) AS down FROM rk GROUP BY obs_id)
SELECT te.obs_id, te.LABEL::DOUBLE AS label, CASE WHEN up > down THEN 1.0 ELSE 0.0 END AS prediction,
       [down / k, up / k] AS probability FROM te JOIN v ON te.obs_id = v.obs_id"""

# --- raw CSV drops ---------------------------------------------------------------------------

_DROP_COLS = ["Date", "Ticker", *MEASURES, "LABEL"]
_CANON = "MAP {" + ", ".join(f"'{c.lower()}': '{c}'" for c in _DROP_COLS) + "}"
_FIELD = "(CASE WHEN lower(regexp_replace(trim(x), '^\"(.*)\"$', '\\1')) IN ('', 'na', 'n/a', 'null', '-') THEN NULL ELSE regexp_replace(trim(x), '^\"(.*)\"$', '\\1') END)"


def _raw(c: str) -> str:
    return f"(CASE WHEN list_position(names, '{c}') > 0 THEN f[list_position(names, '{c}')] END)"


def _drops() -> str:
    checks = [
        f"({_raw('Date')} IS NULL OR (regexp_full_match({_raw('Date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({_raw('Date')}, '%Y-%m-%d') IS NOT NULL))",
        f"({_raw('Volume')} IS NULL OR (regexp_full_match({_raw('Volume')}, '[+-]?[0-9]+') AND TRY_CAST({_raw('Volume')} AS BIGINT) IS NOT NULL))",
        f"({_raw('LABEL')} IS NULL OR regexp_full_match({_raw('LABEL')}, '[01]'))",
    ] + [f"({_raw(c)} IS NULL OR regexp_full_match({_raw(c)}, '[+-]?[0-9]+(\\.[0-9]+)?'))" for c in MEASURES if c != "Volume"]
    return f"""WITH hdr AS (
  SELECT file_name, list_transform(string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', ''), ','),
         lambda x: {_CANON}[lower(trim(x))]) AS names FROM quote_lines WHERE line_no = 1),
hv AS (SELECT file_name, names, len(list_distinct(names)) = len(names)
         AND NOT list_contains(list_transform(names, lambda n: n IS NULL), true) AS ok FROM hdr),
d AS (SELECT line_id, file_name, line_no, line, regexp_replace(line, '\\r$', '') AS clean FROM quote_lines WHERE line_no <> 1),
p AS (SELECT d.*, hv.names, coalesce(hv.ok, false) AS ok, list_transform(string_split(clean, ','), lambda x: {_FIELD}) AS f,
        (trim(clean) = '' OR starts_with(clean, '#')) AS skip FROM d LEFT JOIN hv ON d.file_name = hv.file_name),
q AS (SELECT *, CASE WHEN skip THEN NULL WHEN NOT ok THEN 'bad_header' WHEN len(f) <> len(names) THEN 'field_count'
        WHEN NOT ({" AND ".join(checks)}) THEN 'bad_value' END AS reason FROM p)
"""


_DROPS_CTE = _drops()
def _drops_typed_sql() -> str:
    typed = ", ".join(
        [f"CAST(try_strptime({_raw('Date')}, '%Y-%m-%d') AS DATE) AS trade_date", f"upper(trim({_raw('Ticker')})) AS ticker"]
        + [f"TRY_CAST({_raw(c)} AS {'BIGINT' if c == 'Volume' else 'DOUBLE'}) AS {c}" for c in MEASURES]
        + [f"TRY_CAST({_raw('LABEL')} AS INTEGER) AS LABEL"]
    )
    return _DROPS_CTE + f"SELECT line_id, file_name, {typed} FROM q WHERE NOT skip AND reason IS NULL"


LOAD_QUOTE_DROPS = _drops_typed_sql()
QUARANTINE_QUOTE_LINES = _DROPS_CTE + "SELECT line_id, file_name, line_no, reason, line FROM q WHERE NOT skip AND reason IS NOT NULL"

DROP_LINE_COUNTS = _DROPS_CTE + """SELECT file_name,
  count(CASE WHEN NOT skip AND reason IS NULL THEN 1 END)::BIGINT AS accepted,
  count(CASE WHEN skip THEN 1 END)::BIGINT AS skipped,
  count(CASE WHEN NOT skip AND reason IS NOT NULL THEN 1 END)::BIGINT AS rejected
FROM q GROUP BY file_name"""
NAIVE_BAYES_LEFT_OUT = f"WITH {PREPARED_CTE} SELECT obs_id, split, features FROM prep WHERE list_min(features) < 0"


def _degrees(networks_sql: str, cols) -> str:
    names = ", ".join(f"'{c}'" for c in cols)
    return f"""WITH e AS ({networks_sql}), ends AS (SELECT graph, src AS node FROM e UNION ALL SELECT graph, dst FROM e),
d AS (SELECT graph, node, count(*) AS degree FROM ends GROUP BY graph, node),
nodes AS (SELECT g.graph, n.node FROM (SELECT unnest(['positive', 'negative']) AS graph) g, (SELECT unnest([{names}]) AS node) n)
SELECT nodes.graph, nodes.node, coalesce(degree, 0)::BIGINT AS degree,
       (coalesce(degree, 0) * coalesce(degree, 0) * coalesce(degree, 0))::BIGINT AS size
FROM nodes LEFT JOIN d ON nodes.graph = d.graph AND nodes.node = d.node"""


INDICATOR_NETWORK_DEGREES = _degrees(INDICATOR_NETWORK, PROFILE_COLUMNS)
PANEL_NETWORK_DEGREES = _degrees(PANEL_NETWORK, PANEL_COLUMNS)

_LAST = ", ".join(f"arg_max({_nn(c)}, bar_ts) FILTER ({_nn(c)} IS NOT NULL) AS {c}"
                  for c in MEASURES if c not in ("Open", "High", "Low", "Volume"))
DAILY_BARS = f"""WITH {CURRENT_CTE}, days AS (
SELECT ticker, {_DAY.format('bar_ts')} AS day, arg_min({_nn('Open')}, bar_ts) FILTER ({_nn('Open')} IS NOT NULL) AS Open,
max({_nn('High')}) AS High, min({_nn('Low')}) AS Low, sum(Volume)::BIGINT AS Volume, {_LAST},
arg_max(LABEL, bar_ts) FILTER (LABEL IS NOT NULL) AS LABEL, count(*)::BIGINT AS n_bars FROM cur GROUP BY ALL)
SELECT ticker, day, {', '.join(MEASURES)}, LABEL, n_bars FROM days"""
RECOMMENDATION_RETURNS = f"""WITH {CURRENT_CTE},
usable AS (SELECT ticker, bar_ts, lead(Close) OVER (PARTITION BY ticker ORDER BY bar_ts) / Close - 1 AS r
           FROM cur WHERE Close > 0 AND isfinite(Close)),
s AS (SELECT DISTINCT score_id, run_id, model, obs_id, coalesce(prediction = 1, false) AS buy FROM model_scores WHERE task = 'direction'),
t AS (SELECT DISTINCT obs_id, upper(trim(ticker)) AS ticker, bar_ts FROM quotes)
SELECT run_id, model, count(CASE WHEN buy THEN r END)::BIGINT AS n_hold_or_buy, count(CASE WHEN NOT buy THEN r END)::BIGINT AS n_sell_or_avoid,
(count(*) - count(r))::BIGINT AS n_unpriced, avg(CASE WHEN buy THEN r END) AS hold_or_buy_return, avg(CASE WHEN NOT buy THEN r END) AS sell_or_avoid_return
FROM s LEFT JOIN t USING (obs_id) LEFT JOIN usable USING (ticker, bar_ts) GROUP BY ALL"""
DIRECTION_PROBABILITY_QUALITY = """WITH s AS (SELECT DISTINCT score_id, run_id, model, actual, probability[2] AS p FROM model_scores
  WHERE task = 'direction' AND actual IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])),
r AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, model, p) - 1) / 2 AS place FROM s WINDOW w AS (PARTITION BY run_id, model ORDER BY p)),
g AS (SELECT run_id, model, count(*) AS n, sum(actual) AS up, sum(place * actual) AS places, avg((p - actual) ** 2) AS brier FROM r GROUP BY ALL)
SELECT run_id, model, n::BIGINT AS n, CASE WHEN up > 0 AND up < n THEN (places - up * (up + 1) / 2) / (up * (n - up)) END AS auc, brier FROM g"""

ORACLES: dict[str, str] = {
    "daily_bars": DAILY_BARS,
    "recommendation_returns": RECOMMENDATION_RETURNS,
    "direction_probability_quality": DIRECTION_PROBABILITY_QUALITY,
    "current_quotes": CURRENT_QUOTES,
    "model_ready_quotes": MODEL_READY_QUOTES,
    "validate_quotes": VALIDATE_QUOTES,
    "preview_quotes": PREVIEW_QUOTES,
    "prepare_model_dataset": PREPARE_MODEL_DATASET,
    "prepare_normalized_dataset": PREPARE_NORMALIZED_DATASET,
    "regression_inputs": REGRESSION_INPUTS,
    "label_index": LABEL_INDEX,
    "value_index": VALUE_INDEX,
    "one_hot": ONE_HOT,
    "assemble_features": ASSEMBLE_FEATURES,
    "l1_normalize": L1_NORMALIZE,
    "random_split": RANDOM_SPLIT,
    "exact_split": EXACT_SPLIT,
    "test_class_support": TEST_CLASS_SUPPORT,
    "false_positives": FALSE_POSITIVES,
    "false_negatives": FALSE_NEGATIVES,
    "class_support": CLASS_SUPPORT,
    "recommendation_counts": RECOMMENDATION_COUNTS,
    "error_counts": ERROR_COUNTS,
    "direction_accuracy": DIRECTION_ACCURACY,
    "confusion_matrix": CONFUSION_MATRIX,
    "classification_report": CLASSIFICATION_REPORT,
    "close_rmse": CLOSE_RMSE,
    "close_mae": CLOSE_MAE,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED,
    "evaluation_report_by_run": EVALUATION_REPORT_BY_RUN,
    "daily_recommendations": DAILY_RECOMMENDATIONS,
    "ticker_direction_accuracy": TICKER_DIRECTION_ACCURACY,
    "close_error_by_ticker": CLOSE_ERROR_BY_TICKER,
    "summary_stats": SUMMARY_STATS,
    "profile_market_table": SUMMARY_STATS,
    "per_ticker_summary_stats": PER_TICKER_SUMMARY_STATS,
    "correlation_matrix": CORRELATION_MATRIX,
    "correlation_triangle": CORRELATION_TRIANGLE,
    "target_correlation_rank": TARGET_CORRELATION_RANK,
    "per_ticker_label_correlation": PER_TICKER_LABEL_CORRELATION,
    "class_distribution": CLASS_DISTRIBUTION,
    "per_ticker_class_distribution": PER_TICKER_CLASS_DISTRIBUTION,
    "class_scatter": CLASS_SCATTER,
    "wide_correlation_matrix": WIDE_CORRELATION_MATRIX,
    "correlation_edges": CORRELATION_EDGES,
    "positive_edges": POSITIVE_EDGES,
    "negative_edges": NEGATIVE_EDGES,
    "strong_negative_edges": STRONG_NEGATIVE_EDGES,
    "edge_strength": EDGE_STRENGTH,
    "node_degree": NODE_DEGREE,
    "panel_network": PANEL_NETWORK,
    "indicator_network": INDICATOR_NETWORK,
    "naive_bayes_direction": NAIVE_BAYES_DIRECTION,
    "naive_bayes_model": NAIVE_BAYES_MODEL,
    "score_all_quotes": SCORE_ALL_QUOTES,
    "naive_bayes_recommendation": NAIVE_BAYES_RECOMMENDATION,
    "knn_neighbors": KNN_NEIGHBORS,
    "knn_direction": KNN_DIRECTION,
    "load_quote_drops": LOAD_QUOTE_DROPS,
    "quarantine_quote_lines": QUARANTINE_QUOTE_LINES,
    "stream_quote_drops": LOAD_QUOTE_DROPS,
    "upsert_quotes_by_arrival_day": CURRENT_QUOTES,
    "stream_current_quotes": CURRENT_QUOTES,
    "stream_recommendation_counts": RECOMMENDATION_COUNTS,
    "stream_score_evaluation": STREAM_SCORE_EVALUATION,
    "stream_quote_validation_counts": STREAM_QUOTE_VALIDATION_COUNTS,
    "drop_line_counts": DROP_LINE_COUNTS,
    "naive_bayes_left_out": NAIVE_BAYES_LEFT_OUT,
    "indicator_network_degrees": INDICATOR_NETWORK_DEGREES,
    "panel_network_degrees": PANEL_NETWORK_DEGREES,
}
