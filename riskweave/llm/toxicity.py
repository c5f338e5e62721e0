"""Toxicity scores from gradient-boosted trees over a few dense features.

The features say how densely a text uses terms typical of toxic writing, how
close those stand to a second person, and how it uses capitals, punctuation
and disguised spelling. The terms are learnt: beginnings of words, and whole
words, that labelled toxic texts use far more often than others. Terms, trees
and the isotonic calibration are fitted on separate parts of the labelled
texts, so that no step sees its own training success as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, functions as F

from riskweave.llm.stored import stored

MAX_TRAINING_DOCUMENTS = 8000
MAX_TERMS = 3000
MIN_TERM_EVIDENCE = 2.5
MIN_TERM_ODDS = 3.0
TOXIC_FROM = 0.3
_TERM_LETTERS = range(3, 9)
_NEAR_WORDS = 5
_WORD = re.compile(r"[^\W\d_]+")
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro".split()
)
FEATURES = (
    "term_share", "term_count", "strongest_term", "term_evidence", "near_second_person", "second_person_share",
    "capital_share", "exclamation_share", "punctuation_share", "disguised_share", "length",
)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DISGUISE = np.isin(_BYTES, np.frombuffer(b"0134578@$*!", np.uint8))
_PUNCTUATION = np.isin(_BYTES, np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


class Model(NamedTuple):
    """``trees`` and ``calibration`` are None when the labels had one class
    only; every text then scores ``base_rate``."""

    terms: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def terms_of(text: str) -> set[str]:
    """A text's words and their beginnings, each behind a space."""
    words = set(_WORD.findall(text.lower()))
    return {f" {w[:k]}" for w in words for k in _TERM_LETTERS if len(w) >= k} | {f" {w} " for w in words}


def learn_terms(labelled: DataFrame, max_terms: int = MAX_TERMS) -> dict[str, float]:
    """Terms far likelier in toxic texts (``toxic`` = 1), each with its evidence:
    the log odds ratio in standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                seen[toxic.as_py()].update(terms_of(text.as_py() or ""))
            terms = [t for t in seen[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([*terms, *seen[0]], pa.string()), pa.array([*(seen[1][t] for t in terms), *([0] * len(seen[0]))], pa.int64()),
                 pa.array([*([0] * len(terms)), *seen[0].values()], pa.int64())],
                names=["term", "toxic", "other"],
            )

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    counts = labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    toxic, other = F.col("toxic") + 0.5, F.col("other") + 0.5
    odds = F.log(toxic / (n_toxic + 1 - toxic)) - F.log(other / (n_other + 1 - other))
    evidence = odds / F.sqrt(1 / toxic + 1 / other)
    top = counts.where((F.col("toxic") > 1) & (odds >= MIN_TERM_ODDS) & (evidence >= MIN_TERM_EVIDENCE)).select("term", evidence.alias("evidence"))
    return {r["term"]: r["evidence"] for r in top.orderBy(F.desc("evidence"), "term").limit(max_terms).collect()}


def term_automaton(terms: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, evidence in terms.items():
        automaton.add_word(term, (term, evidence))
    if terms:
        automaton.make_automaton()
    return automaton


def features(text: str | None, automaton: ahocorasick.Automaton) -> list[float]:
    """The dense features of one whole text, in the order of ``FEATURES``."""
    text = text or ""
    words = _WORD.findall(text.lower())
    line = f" {' '.join(words)} "
    hits: dict[int, float] = {}  # the strongest evidence in each word
    if len(automaton):
        seen = at = 0
        for end, (term, evidence) in automaton.iter(line):
            stop = end if term[-1] == " " else end + 1
            seen, at = seen + line.count(" ", at, stop), stop
            hits[seen - 1] = max(evidence, hits.get(seen - 1, 0.0))
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR_WORDS) : i + _NEAR_WORDS + 1]) for i in hits)
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    letters, n = max(1, int(counts[_LETTER].sum())), max(1, len(words))
    inside = _DISGUISE[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]] if len(data) > 2 else np.zeros(0, bool)
    return [
        len(hits) / n, math.log1p(len(hits)), max(hits.values(), default=0.0), sum(hits.values()) / n, near / max(1, len(hits)),
        sum(map(SECOND_PERSON.__contains__, words)) / n,
        int(counts[_UPPER].sum()) / letters, int(counts[33] + counts[63]) / n, int(counts[_PUNCTUATION].sum()) / n, int(inside.sum()) / n, math.log1p(n),
    ]


def with_features(documents: DataFrame, terms: dict[str, float]) -> DataFrame:
    """The rows with their ``features`` vector; needs a column ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(term_automaton(terms))

    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([features(t.as_py(), shared.value) for t in texts], np.float64).reshape(len(texts), len(FEATURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(FEATURES))

    schema = ", ".join(f"{name} double" for name in FEATURES)
    measured = documents.withColumn("measures", F.arrow_udf(measure, schema).asNondeterministic()("text"))
    columns = [c for c in documents.columns if c != "text"]
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(measured.select(*columns, "measures.*")).select(*columns, "features")


def fit(documents: DataFrame, labels: DataFrame, max_training_documents: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Learn from the texts whose ``doc_id`` has a label (``toxic`` 0 or 1).

    About ``max_training_documents`` labelled documents, drawn by a hash of
    their id, are used; ids decide the draw and the parts, and are never a
    feature. Null labels and ids are left out.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = max_training_documents / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The draw bounds the broadcast side: some thousand pairs of numbers.
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = stored(rows.select("text", "toxic", F.pmod(F.hash("doc_id"), F.lit(10)).alias("part")).dropDuplicates(["text", "toxic"]), "toxicity-training")
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    base_rate = totals.get(1, 0) / max(1, sum(totals.values()))
    if len(totals) < 2:
        return Model({}, None, None, base_rate)
    terms = learn_terms(rows.where("part < 5"))
    measured = stored(with_features(rows, terms), "toxicity-features")
    for_trees, for_calibration = measured.where("part >= 5 and part < 8"), measured.where("part >= 8")
    if for_trees.select("toxic").distinct().count() < 2 or for_calibration.select("toxic").distinct().count() < 2:
        for_trees = for_calibration = measured  # too few labels to hold some back
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(for_trees)
    raw = trees.transform(for_calibration).select("toxic", vector_to_array("probability")[1].alias("raw"))
    return Model(terms, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(raw), base_rate)


def _with_score(rows: DataFrame, model: Model) -> DataFrame:
    """The rows without their ``text`` and with a ``score`` from 0 to 1."""
    if model.trees is None:
        return rows.drop("text").withColumn("score", F.lit(model.base_rate))
    columns = [c for c in rows.columns if c != "text"]
    raw = model.trees.transform(with_features(rows, model.terms)).select(*columns, vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select(*columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document row, from its text alone.

    A null text scores like an empty one; repeated rows score alike.
    """
    return _with_score(documents.select("doc_id", "text"), model)


def without_toxic(documents: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The document rows, all columns kept, that score below ``toxic_from``."""
    rows = documents.select(F.struct("*").alias("document"), "text")
    return _with_score(rows, model).where(F.col("score") < toxic_from).select("document.*")
