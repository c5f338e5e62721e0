"""Deciding on a model: its depth, its worth in past weeks, and its release."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.hashing import unit_hash
from riskweave.operators import history, metrics, sampling
from riskweave.operators import model as forest_model
from riskweave.operators.model import ForestSettings
from riskweave.operators.transactions import valid_number_rows
from riskweave.plans.features import labelled_features
from riskweave.plans.scoring import stored_model
from riskweave.plans.training import SEED, balanced_split, fit_input, holdout_predictions, train
from riskweave.session import new_run_dir
from riskweave.sources import model_versions
from riskweave.sources.tables import read_table, table_path

HOURS_PER_WEEK = 168

log = logging.getLogger(__name__)


def retrain_and_release(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit a new model and release it only if it beats the live one.

    Both score the same held-out rows. If the new model's weighted F1 is higher,
    it becomes the version in service below ``model_path``, in one step and with
    the earlier versions kept; otherwise nothing is written.
    """
    run = train(spark, read_table(spark, base_dir, "txn_log"))
    live = stored_model(spark, base_dir, "live_forest")
    scored = {"live": live.score(run.test, keep=["label"]), "new": holdout_predictions(run)}
    found = {name: metrics.binary_metrics(rows, "label", "fraud_prediction").first() for name, rows in scored.items()}
    released = "new" if (found["new"]["f1"] or 0.0) > (found["live"]["f1"] or 0.0) else "live"
    if released == "new":
        model_versions.release(spark, model_path or new_run_dir(spark, "release"), "new", lambda path: forest_model.save(run.model, path))
    return spark.createDataFrame(
        [(name, m["n"], m["f1"], m["accuracy"], name == released) for name, m in found.items()],
        "model string, n_scored long, f1 double, accuracy double, released boolean",
    )


class ReleaseInterrupted(RuntimeError):
    """Raised by a drill in the middle of a release."""


def release_and_roll_back(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A drill on the stored history: release, break off a release, roll back.

    After each action the model in service is loaded afresh and scores the whole
    history. One row per action: the model that served, and what it scored.
    """
    root = root or new_run_dir(spark, "versions")
    tables = {"frozen": "forest_nodes", "live": "live_forest"}

    def release(name: str, interrupted: bool = False) -> None:
        def save(path: str) -> None:
            read_table(spark, base_dir, "model_params").write.parquet(table_path(path, "model_params"))
            if interrupted:
                raise ReleaseInterrupted(name)
            read_table(spark, base_dir, tables[name]).write.parquet(table_path(path, "forest_nodes"))

        try:
            model_versions.release(spark, root, name, save)
        except ReleaseInterrupted:
            log.info("the release of %s broke off; %s goes on serving", name, model_versions.in_service(spark, root))

    results = []
    actions = (
        lambda: release("frozen"),
        lambda: release("live"),
        lambda: release("frozen", interrupted=True),
        lambda: model_versions.roll_back(spark, root),
        lambda: release("live"),
    )
    for number, act in enumerate(actions, 1):
        act()
        serving = model_versions.in_service(spark, root)
        scored = stored_model(spark, serving.path).score(read_table(spark, base_dir, "txn_log"), keep=[])
        n = scored.agg(F.count(F.lit(1)), F.count_if(F.col("fraud_prediction") == 1.0)).first()
        results.append((number, serving.name, *n))
    return spark.createDataFrame(results, "action int, model string, n_scored long, n_fraud long")


def train_with_account_history(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the model with and without the past of both accounts, and save the better one.

    The past is taken from the whole log, while both models are fitted and
    judged on the same balanced rows.
    """
    labelled = labelled_features(spark, base_dir)
    counts = sampling.class_counts(labelled)
    forest_model.require_two_classes(counts.n0, counts.n1)
    known = history.with_account_history(balanced_split(labelled, counts), read_table(spark, base_dir, "txn_log"))
    rows = fit_input(known.fillna(0, list(history.PAST_COUNTS)), counts)
    train_rows, test_rows = (rows.where(F.col("part") == part) for part in ("train", "test"))
    cells = dict(train_rows.groupBy("label").count().collect())
    forest_model.require_two_classes(cells.get(0.0, 0), cells.get(1.0, 0))
    models, found = {}, {}
    for name, numbers in (("plain", ()), ("history", history.PAST_COUNTS)):
        models[name] = forest_model.fit(train_rows, more_numbers=numbers)
        found[name] = metrics.binary_metrics(forest_model.score(models[name], test_rows), "label", "fraud_prediction").first()
    chosen = "history" if (found["history"]["f1"] or 0.0) > (found["plain"]["f1"] or 0.0) else "plain"
    forest_model.save(models[chosen], model_path or f"{new_run_dir(spark, 'history-model')}/model")
    return spark.createDataFrame(
        [(name, m["n"], m["f1"], m["accuracy"], name == chosen) for name, m in found.items()],
        "model string, n_scored long, f1 double, accuracy double, chosen boolean",
    )


def tune_forest_depth(
    spark: SparkSession, base_dir: str, model_path: str | None = None, depths: tuple[int, ...] = (3, 5, 10), folds: int = 3
) -> DataFrame:
    """Cross-validate the forest's depth on the training part and save the best model.

    Copies of a transaction fall in one fold. On equal F1 the smaller depth
    wins; it is then fitted on the whole training part and saved.
    """
    labelled = labelled_features(spark, base_dir)
    counts = sampling.class_counts(labelled)
    fold = F.floor(unit_hash(f"fold:{SEED}:", "txn_id") * folds).cast("int")
    rows = fit_input(balanced_split(labelled, counts).where(F.col("part") == "train").withColumn("fold", fold), counts)
    cells = {(r["fold"], r["label"]): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    for k in range(folds):
        forest_model.require_two_classes(*[sum(n for (f, lab), n in cells.items() if f != k and lab == c) for c in (0.0, 1.0)])
    results = []
    for depth in depths:
        parts = []
        for k in range(folds):
            fitted = forest_model.fit(rows.where(F.col("fold") != k), ForestSettings(max_depth=depth))
            held = forest_model.score(fitted, rows.where(F.col("fold") == k))
            parts.append(metrics.binary_metrics(held, "label", "fraud_prediction").first())
        scores = [m["f1"] for m in parts if m["f1"] is not None]
        results.append((depth, sum(m["n"] for m in parts), sum(scores) / max(len(scores), 1)))
    best = max(results, key=lambda r: (r[2], -r[0]))[0]
    final = forest_model.fit(rows, ForestSettings(max_depth=best))
    forest_model.save(final, model_path or f"{new_run_dir(spark, 'tuned')}/model")
    return spark.createDataFrame([(*r, r[0] == best) for r in results], "max_depth int, n_scored long, f1 double, chosen boolean")


def _by_week(spark: SparkSession, known: DataFrame, weeks: list[int], shares: list[float]) -> DataFrame:
    """The log in folders by week and by whether any later week may train on a row.

    ``shares`` are the shares of non-frauds that each week's model keeps. A
    non-fraud that even the largest later share leaves out trains no model, so
    that fitting reads few rows and scoring reads one week.
    """
    largest = F.lit(0.0)
    for i, week in enumerate(weeks):
        largest = F.when(F.col("week") == week, F.lit(max(shares[i + 1 :], default=0.0))).otherwise(largest)
    may_train = (F.col("label") == 1.0) | F.coalesce(unit_hash(f"balance:{SEED}:", "txn_id") < largest, F.lit(False))
    rows = known.withColumn("may_train", may_train)
    path = f"{new_run_dir(spark, 'backtest')}/log"
    rows.write.partitionBy("week", "may_train").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def backtest_by_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of each week under a model fitted on all earlier weeks.

    Training rows are balanced from the earlier weeks' own class counts; the
    scored week keeps its real fraud rate. Weeks without earlier rows of both
    classes have no model, and null precision and recall.
    """
    week = (F.floor((F.col("step") - 1) / HOURS_PER_WEEK) + 1).cast("int")
    known = labelled_features(spark, base_dir).where(F.col("label").isin(0.0, 1.0) & F.col("step").isNotNull()).withColumn("week", week)
    per_week = known.groupBy("week").agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    weeks = sorted(per_week.collect(), key=lambda r: r["week"])
    before = [sampling.ClassCounts(sum(r["n0"] for r in weeks[:i]), sum(r["n1"] for r in weeks[:i]), 0) for i in range(len(weeks))]
    log_by_week = _by_week(spark, known, [r["week"] for r in weeks], [c.keep_fraction or 0.0 for c in before])
    results = []
    for current, counts in list(zip(weeks, before))[1:]:
        scored = valid_number_rows(log_by_week.where(F.col("week") == current["week"]))
        if counts.ratio is None:
            n_train = counts.n0 + counts.n1
            scored = scored.withColumn("fraud_prediction", F.lit(None).cast("double"))
        else:
            earlier = log_by_week.where(F.col("may_train") & (F.col("week") < current["week"]))
            past = fit_input(sampling.undersample_by_hash(earlier, seed=SEED, counts=counts), counts)
            n_train = past.count()
            scored = forest_model.score(forest_model.fit(past), scored)
        fraud, flagged = F.col("label") == 1.0, F.col("fraud_prediction") == 1.0
        m = scored.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(fraud).alias("fraud"), F.count_if(flagged).alias("flagged"), F.count_if(fraud & flagged).alias("caught")
        ).first()
        precision = m["caught"] / m["flagged"] if m["flagged"] else None
        recall = m["caught"] / m["fraud"] if m["fraud"] and counts.ratio is not None else None
        results.append((current["week"], n_train, m["n"], m["fraud"], precision, recall))
    return spark.createDataFrame(results, "week int, n_train long, n_scored long, n_fraud long, precision double, recall double")
