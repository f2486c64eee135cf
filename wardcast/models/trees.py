"""Helpers for MLlib tree model functionality that is available in the JVM but not exposed by PySpark."""

from collections import Counter
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.sources.workspace import new_scratch_path


def truncate_trees(model: GBTRegressionModel, num_trees: int) -> GBTRegressionModel:
    """Return a copy of the model with only its first ``num_trees`` trees, without retraining."""
    return _with_tree_weights(model, model.treeWeights[:num_trees])


def with_first_tree_weight(
    model: GBTRegressionModel, weight: float
) -> GBTRegressionModel:
    """Return a copy of the model with the first tree's weight set to ``weight``."""
    return _with_tree_weights(model, [weight, *model.treeWeights[1:]])


def _with_tree_weights(
    model: GBTRegressionModel, weights: Sequence[float]
) -> GBTRegressionModel:
    gateway = SparkContext.getOrCreate()._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(weights))
    gateway.jvm.System.arraycopy(
        model._java_obj.trees(), 0, java_trees, 0, len(weights)
    )
    java_weights = gateway.new_array(gateway.jvm.double, len(weights))
    java_weights[:] = [float(weight) for weight in weights]
    java_model = regression.GBTRegressionModel(
        model.uid, java_trees, java_weights, model.numFeatures
    )
    java_model_with_params = java_model.copy(model._java_obj.extractParamMap())
    return GBTRegressionModel(java_model_with_params).setPredictionCol(
        model.getPredictionCol()
    )


def compute_split_gains(models: Sequence[GBTRegressionModel]) -> Counter[int]:
    """Return the reduction in squared training loss from each feature's splits, keyed by feature index.

    MLlib's ``featureImportances`` is not used because it ignores shrinkage (the tree weights).
    """
    gains: Counter[int] = Counter()
    for model in models:
        weights = model.treeWeights
        for tree_index, feature_index, gain in sorted(_gains_by_tree(model).collect()):
            weight = weights[tree_index]
            # Trees after the first fit twice the residual, so a weight of w yields a fraction w - w**2 of the gain.
            gain_fraction = (
                2 * weight - weight**2 if tree_index == 0 else weight - weight**2
            )
            gains[feature_index] += gain_fraction * gain
    return gains


def _gains_by_tree(model: GBTRegressionModel) -> DataFrame:
    """Aggregate gain by tree and feature. Reads the saved model's node data to avoid many JVM calls per node."""
    spark = SparkSession.active()
    model_path = new_scratch_path(spark)
    model.save(model_path)
    splits_df = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .filter(col("leftChild") >= 0)
    )
    node_weight = col("impurityStats")[0]
    return splits_df.groupBy("treeID", "split.featureIndex").agg(
        F.sum(col("gain") * node_weight)
    )
