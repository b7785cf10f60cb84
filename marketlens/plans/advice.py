"""The study's direction classifiers as stored models that advise on rows of any table.

Models are fitted once, written to a folder and opened again for each table to
score, so advice on new rows needs neither the bar history nor a new fit.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, NaiveBayesModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import classifiers as clf
from marketlens.operators.fitting import sized_for_fitting
from marketlens.operators.neighbors import NeighbourIndex, build_index, knn_vote

# Neighbours that vote, as in the study.
VOTERS = 2


def fit_direction_models(prepared: DataFrame, path: str) -> None:
    """Fit the four classifiers on the train rows of ``prepared`` and write them below ``path``."""
    train = sized_for_fitting(clf.train_rows(prepared).checkpoint())
    clf.fit_decision_tree(train, sized=True).write().save(f"{path}/decision_tree")
    clf.fit_naive_bayes(train).write().save(f"{path}/naive_bayes")
    clf.fit_logistic_regression(train, sized=True).write().save(f"{path}/logistic_regression")
    build_index(train, f"{path}/knn", VOTERS, label="label")


def advise(spark: SparkSession, path: str, rows: DataFrame, id_col: str = "obs_id") -> DataFrame:
    """(id, model, prediction, probability, recommendation) of every row by every model stored in ``path``.

    ``rows`` has an id and ``features``. Naive Bayes leaves out rows with a
    negative feature. No row's advice depends on the other rows.
    """
    rows = rows.select(id_col, "features").checkpoint()
    tree = clf.batch_score(DecisionTreeClassificationModel.load(f"{path}/decision_tree"), rows)
    bayes = clf.batch_score(NaiveBayesModel.load(f"{path}/naive_bayes"), rows.filter(clf.nonnegative()))
    logistic = clf.logistic_scores(GeneralizedLinearRegressionModel.load(f"{path}/logistic_regression"), rows, id_col, keep=[])
    index = NeighbourIndex(spark, f"{path}/knn")
    votes = knn_vote(index.nearest(rows, VOTERS, id_col), index.labels(id_col), id_col)
    scored = {"decision_tree": tree, "naive_bayes": bayes, "logistic_regression": logistic, "knn": votes}
    advice = F.when(F.col("prediction") == 1, "hold_or_buy").otherwise("sell_or_avoid")
    parts = [df.select(id_col, F.lit(name).alias("model"), "prediction", "probability", advice.alias("recommendation"))
             for name, df in scored.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
