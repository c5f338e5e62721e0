"""The trainable scoring model: an MLlib pipeline of the four feature stages
and a random forest, fitted on the training part only.

Stages: frequency indexes of type and fromTo with a bucket for null and
unseen values; one-hot blocks that drop that bucket (an unknown value is all
zeros); the vector step, amount, oldbalanceOrg, newbalanceOrig,
newbalanceDest, oldbalanceDest, HourOfDay, type block, fromTo block (rows
with a null or NaN number are skipped); min-max scaling; a 100-tree forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42


def build_pipeline(settings: ForestSettings = ForestSettings(), more_numbers: Sequence[str] = ()) -> Pipeline:
    """The unfitted five-stage pipeline; ``more_numbers`` join the vector behind the others."""
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=[f"{c}_index" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_ohe" for c in CATEGORICAL_FEATURES],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"{c}_ohe" for c in CATEGORICAL_FEATURES] + list(more_numbers),
        outputCol="features",
        handleInvalid="skip",
    )
    scaler = MinMaxScaler(inputCol="features", outputCol="scaledFeatures")
    forest = RandomForestClassifier(
        labelCol="label",
        featuresCol="scaledFeatures",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        impurity="gini",
        seed=settings.seed,
    )
    return Pipeline(stages=[indexer, encoder, assembler, scaler, forest])


def require_two_classes(n0: int, n1: int) -> None:
    """Refuse to fit when a class is empty: the probability vector would have
    one element and serving could not read the class-1 probability."""
    if n0 == 0 or n1 == 0:
        raise ValueError(f"cannot fit a fraud model on one class (n0={n0}, n1={n1})")


def fit(train: DataFrame, settings: ForestSettings = ForestSettings(), more_numbers: Sequence[str] = ()) -> PipelineModel:
    return build_pipeline(settings, more_numbers).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; adds fraud_probability (class 1) and
    fraud_prediction. Rows with a null or NaN number are dropped."""
    out = model.transform(df)
    return out.withColumns(
        {
            "fraud_probability": vector_to_array("probability")[1],
            "fraud_prediction": F.col("prediction"),
        }
    )


def save(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing a model already at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def forest_stage(model: PipelineModel) -> RandomForestClassificationModel:
    for stage in model.stages:
        if isinstance(stage, RandomForestClassificationModel):
            return stage
    raise ValueError("pipeline has no random forest stage")


def forest_node_table(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    """The fitted trees as one row per node (tree_id, node_id, prediction,
    impurity_stats, left_child, right_child, feature_index, threshold).

    The forest stage is saved with MLlib's writer and its node data read
    back with Spark, so the export is a distributed read of the saved model.
    """
    forest_stage(model).write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    leaf = F.col("nodeData.leftChild") < 0
    return nodes.select(
        F.col("treeID").cast("int").alias("tree_id"),
        F.col("nodeData.id").cast("int").alias("node_id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats").alias("impurity_stats"),
        F.col("nodeData.leftChild").cast("int").alias("left_child"),
        F.col("nodeData.rightChild").cast("int").alias("right_child"),
        F.when(leaf, F.lit(-1)).otherwise(F.col("nodeData.split.featureIndex")).cast("int").alias("feature_index"),
        F.when(~leaf, F.col("nodeData.split.leftCategoriesOrThreshold")[0]).alias("threshold"),
    )


def slot_names(model: PipelineModel) -> list[str]:
    """Names of the fitted vector slots: the numbers, then one per known
    category label of each one-hot block."""
    from pyspark.ml.feature import StringIndexerModel

    names = list(NUMERIC_FEATURES)
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            for column, labels in zip(CATEGORICAL_FEATURES, stage.labelsArray):
                names += [f"{column}={v}" for v in labels]
    return names


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The forest's normalised feature importances, one row per vector slot."""
    weights = forest_stage(model).featureImportances.toArray().tolist()
    names = slot_names(model)
    rows = [(i, names[i] if i < len(names) else f"slot{i}", float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "slot int, name string, importance double")
