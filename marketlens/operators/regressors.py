"""Closing-price regressors on prepared regression rows, fitted with Spark MLlib."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.fitting import sized_for_fitting

SEED = 42


def _vectors(df: DataFrame, features: str) -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features)))


def tree_regressor(target: str = "close", max_depth: int = 5, max_bins: int = 32, seed: int = SEED):
    """Variance-reduction tree, depth <= 5, <= 32 thresholds per feature."""
    return DecisionTreeRegressor(
        featuresCol="_vec", labelCol=target, impurity="variance", maxDepth=max_depth, maxBins=max_bins,
        minInstancesPerNode=1, seed=seed,
    )


def forest_regressor(target: str = "close", num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                     seed: int = SEED):
    """20 bootstrapped variance trees of depth <= 5, a third of the features per split."""
    return RandomForestRegressor(
        featuresCol="_vec", labelCol=target, impurity="variance", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, minInstancesPerNode=1, featureSubsetStrategy="onethird", bootstrap=True,
        subsamplingRate=1.0, seed=seed,
    )


def fit_and_score(estimator, prepared: DataFrame, features: str = "features", target: str = "close",
                  id_col: str = "obs_id", sized: bool = False) -> DataFrame:
    """(id, actual, prediction) for test rows of a model fitted on train rows.

    ``sized`` says that ``prepared`` was stored by :func:`sized_for_fitting`.
    """
    train = prepared.filter(F.col("split") == "train")
    test = prepared.filter(F.col("split") == "test")
    model = estimator.fit(_vectors(train if sized else sized_for_fitting(train, features), features))
    scored = model.transform(_vectors(test, features))
    return scored.select(id_col, F.col(target).alias("actual"), "prediction")


def decision_tree_close(prepared: DataFrame, features: str = "features", target: str = "close", sized: bool = False) -> DataFrame:
    return fit_and_score(tree_regressor(target), prepared, features, target, sized=sized)


def random_forest_close(prepared: DataFrame, features: str = "features", target: str = "close", sized: bool = False) -> DataFrame:
    return fit_and_score(forest_regressor(target), prepared, features, target, sized=sized)
