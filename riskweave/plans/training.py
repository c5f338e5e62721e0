"""The training job: labelled history to a saved, evaluated scoring model.

Steps: read the history (explicit schema); add fromTo, HourOfDay and label;
count the classes (one aggregation) and refuse a single class; keep every
fraud row and about n1/n0 of the others; split about 80/20; fit the feature
stages and the 100-tree forest on the training part only; score the test
part for weighted F1 and accuracy; save the model (overwriting) and export
a fraud sample as JSON lines.

The balanced, split rows are laid out by ``txn_id`` in a fixed number of
partitions and written as a reliable checkpoint below the shared work
folder. That fixes the fit's input (the forest is repeatable for a seed)
and keeps MLlib's several passes from re-reading the full history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import metrics, sampling
from riskweave.operators import model as forest_model
from riskweave.operators.model import ForestSettings
from riskweave.operators.transactions import training_features
from riskweave.plans.features import TRAINING_COLUMNS
from riskweave.plans.replay import write_fraud_sample
from riskweave.session import new_run_dir, work_dir
from riskweave.schemas import LABELLED_SCHEMA
from riskweave.sources.labelled_csv import read_labelled_csv
from riskweave.sources.tables import table_path

SEED = 42
TRAIN_SHARE = 0.8
# Rows per partition of the balanced training set; sets the fixed layout
# the fit reads, so partitions stay a few hundred MB at any input size.
ROWS_PER_FIT_PARTITION = 1_000_000
# The seeded fit draws per partition, so the count must not follow the cluster.
MIN_FIT_PARTITIONS = 8


@dataclass
class TrainingRun:
    model: PipelineModel
    counts: sampling.ClassCounts
    split: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("part") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("part") == "test")


def balanced_split(labelled: DataFrame, counts: sampling.ClassCounts, repeatable: bool = True, seed: int = SEED) -> DataFrame:
    """Balanced rows with a ``part`` column: keyed-hash forms when
    ``repeatable``, else Spark's seeded sampling."""
    if repeatable:
        balanced = sampling.undersample_by_hash(labelled, seed=seed, counts=counts)
        part = sampling.hash_part("txn_id", TRAIN_SHARE, seed)
    else:
        balanced = sampling.undersample_random(labelled, seed=seed, counts=counts)
        part = sampling.random_part(TRAIN_SHARE, seed)
    return balanced.withColumn("part", part)


def fit_layout(df: DataFrame, partitions: int) -> DataFrame:
    """A fixed partitioning and order, so a seeded fit sees the same input."""
    return df.repartition(partitions, "txn_id").sortWithinPartitions("txn_id")


def fit_input(rows: DataFrame, counts: sampling.ClassCounts, partitions: int | None = None) -> DataFrame:
    """Balanced rows as a reliable checkpoint in a layout that repeats.

    The balanced set holds about n1 + min(n0, n1) rows; the counts are
    deterministic, so the layout (and with it the seeded forest) repeats.
    """
    work_dir(rows.sparkSession)
    expected = counts.n1 + min(counts.n0, counts.n1)
    return fit_layout(rows, partitions or max(MIN_FIT_PARTITIONS, -(-expected // ROWS_PER_FIT_PARTITION))).checkpoint(eager=True)


def train(
    spark: SparkSession,
    history: DataFrame,
    settings: ForestSettings = ForestSettings(),
    repeatable: bool = True,
    partitions: int | None = None,
) -> TrainingRun:
    """Balance, split and fit; the fit sees the training part only."""
    labelled = training_features(history).select(*TRAINING_COLUMNS)
    counts = sampling.class_counts(labelled)
    forest_model.require_two_classes(counts.n0, counts.n1)
    split = fit_input(balanced_split(labelled, counts, repeatable, settings.seed), counts, partitions)
    # One small aggregate gives both part sizes and the training classes.
    cells = {
        (r["part"], r["label"]): r["n"]
        for r in split.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    n_train = sum(n for (part, _), n in cells.items() if part == "train")
    n_test = sum(n for (part, _), n in cells.items() if part == "test")
    forest_model.require_two_classes(cells.get(("train", 0.0), 0), cells.get(("train", 1.0), 0))
    train_rows = split.where(F.col("part") == "train")
    fitted = forest_model.fit(train_rows, settings)
    return TrainingRun(fitted, counts, split, n_train, n_test)


def holdout_predictions(run: TrainingRun) -> DataFrame:
    return forest_model.score(run.model, run.test)


def evaluate(run: TrainingRun) -> DataFrame:
    """n_train, n_test, n_scored, f1 (support-weighted) and accuracy on the test part."""
    scored = holdout_predictions(run)
    m = metrics.binary_metrics(scored, "label", "fraud_prediction")
    return m.select(
        F.lit(run.n_train).cast("long").alias("n_train"),
        F.lit(run.n_test).cast("long").alias("n_test"),
        F.col("n").alias("n_scored"),
        "f1",
        "accuracy",
    )


def run_training_job(
    spark: SparkSession,
    history: DataFrame,
    model_path: str,
    sample_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """The training job end to end; returns its metrics as a one-row table.

    Saves the fitted model to ``model_path`` (overwriting) and writes the
    fraud sample to ``sample_path`` as JSON lines.
    """
    run = train(spark, history, settings)
    forest_model.save(run.model, model_path)
    write_fraud_sample(history, sample_path)
    m = evaluate(run).first()
    return spark.createDataFrame(
        [(run.counts.n0, run.counts.n1, run.n_train, run.n_test, m["f1"], m["accuracy"])],
        "n_class0 long, n_class1 long, n_train long, n_test long, f1 double, accuracy double",
    )


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled history, read with the explicit labelled schema."""
    return spark.read.schema(LABELLED_SCHEMA).parquet(table_path(base_dir, "txn_log"))


def train_from_csv(
    spark: SparkSession, csv_path: str, model_path: str, sample_path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """The training job over labelled CSV files with a header (checked
    against the labelled schema); returns the metrics table."""
    return run_training_job(spark, read_labelled_csv(spark, csv_path), model_path, sample_path, settings)


def train_fraud_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training job: metrics of a model fitted on the labelled history, saved
    with a fraud sample below the shared work folder."""
    out = new_run_dir(spark, "training")
    return run_training_job(spark, _history(spark, base_dir), f"{out}/model", f"{out}/fraud_sample")


def train_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash-balanced, hash-split fit with holdout weighted F1 and accuracy."""
    return evaluate(train(spark, _history(spark, base_dir)))


def holdout_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the trained model on the held-out part, all four cells."""
    scored = holdout_predictions(train(spark, _history(spark, base_dir)))
    return metrics.full_confusion(scored, "label", "fraud_prediction")


def forest_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted 100-tree forest as a node table."""
    run = train(spark, _history(spark, base_dir))
    return forest_model.forest_node_table(spark, run.model, new_run_dir(spark, "forest"))


def batch_score_trained_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every assemblable transaction scored by a freshly trained model."""
    history = _history(spark, base_dir)
    run = train(spark, history)
    features = training_features(history)
    scored = forest_model.score(run.model, features)
    return scored.select("txn_id", "label", "fraud_probability", "fraud_prediction")


def model_save_and_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores from the fitted model and from its saved-and-reloaded copy, side by side.

    The model is saved with overwrite and loaded by a fresh read of the
    folder. Each row passes through both models in one plan, so the two
    scores are compared without a join.
    """
    history = _history(spark, base_dir)
    run = train(spark, history)
    path = f"{new_run_dir(spark, 'model')}/model"
    forest_model.save(run.model, path)
    reloaded = forest_model.load(path)
    first = forest_model.score(run.model, training_features(history)).select(
        *TRAINING_COLUMNS,
        F.col("fraud_probability").alias("p_before"),
        F.col("fraud_prediction").alias("pred_before"),
    )
    return forest_model.score(reloaded, first).select(
        "txn_id",
        "p_before",
        F.col("fraud_probability").alias("p_after"),
        "pred_before",
        F.col("fraud_prediction").alias("pred_after"),
    )


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which vector slots the trained forest relies on, by normalised importance."""
    run = train(spark, _history(spark, base_dir))
    return forest_model.feature_importance(spark, run.model)
