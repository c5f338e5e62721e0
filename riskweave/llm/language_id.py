"""Language identification in two steps: family first, language second.

Linear support vector machines, one for each pair of classes, vote over
hashed character sequences: first on the language family, then, among the
languages of the winning family, on the language. Each machine thus only has
to tell apart what is really close, such as two Romance languages.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riskweave.llm.words import mix, text_blocks

#: Families of languages by their codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
MAX_DOCUMENTS_PER_LANGUAGE = 400
DIMENSIONS = 2048
PENALTY = 0.01
MAX_STEPS = 20
_SIZES = (2, 3)


class Machine(NamedTuple):
    """Votes for ``first`` where the weighted features are positive, else for ``second``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


class Model(NamedTuple):
    family_of: dict[str, str]
    families: list[Machine]
    languages: list[Machine]


def _slots(data: np.ndarray) -> list[np.ndarray]:
    """The feature slot of every byte sequence, by its first byte."""
    codes = np.append(data, np.zeros(max(_SIZES), np.uint8)).astype(np.uint64)
    n = len(data)
    return [(mix(sum(codes[k : k + n] << np.uint64(8 * k) for k in range(size)) + np.uint64(size << 32)) % np.uint64(DIMENSIONS)).astype(np.int32) for size in _SIZES]


def _shares(texts: pa.Array) -> pa.Array:
    """How often each slot occurs in a text, as shares of its length."""
    rows = []
    for _, data, offsets in text_blocks(texts):
        slots = _slots(data)
        for start, end in zip(offsets[:-1], offsets[1:]):
            rows.append(sum(np.bincount(s[start:end], minlength=DIMENSIONS) for s in slots) / max(1, end - start))
    values = np.concatenate([np.zeros(0), *rows]).astype(np.float32)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * DIMENSIONS), pa.array(values))


def _machine(features: np.ndarray, labels: np.ndarray, first: str, second: str) -> Machine:
    """A linear machine with squared hinge loss, solved exactly: each step is
    ridge regression on the examples that are still inside the margin."""
    rows = np.isin(labels, (first, second))
    x = np.column_stack([features[rows], np.full(rows.sum(), features[rows].std())])
    x, scale = x / x.std(), x.std()
    y = np.where(labels[rows] == first, 1.0, -1.0)
    inside, weights = np.ones(len(y), bool), np.zeros(x.shape[1])
    for _ in range(MAX_STEPS):
        near = x[inside]
        weights = near.T @ np.linalg.solve(near @ near.T + PENALTY * len(y) * np.eye(len(near)), y[inside])
        before, inside = inside, y * (x @ weights) < 1
        if not inside.any() or (before == inside).all():
            break
    weights /= scale
    return Machine(first, second, weights[:-1], float(weights[-1] * features[rows].std()))


def fit(documents: DataFrame, max_documents_per_language: int = MAX_DOCUMENTS_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang`` of the given documents.

    About ``max_documents_per_language`` texts of each language are drawn by a
    hash of the text, so that the same rows give the same model, and their
    features are gathered for the fit. A text counts once, however often it
    is repeated. Rows without a text or language teach nothing.
    """
    known = documents.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: max(1, r["n"]) for r in known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    family_of = {lang: next((f for f, members in FAMILIES.items() if lang in members), lang) for lang in counts}
    if len(counts) < 2:
        return Model(family_of, [], [])
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, max_documents_per_language / n)))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    drawn = drawn.distinct().sort("lang", F.xxhash64("text"))
    rows = drawn.select("lang", F.arrow_udf(_shares, "array<float>")("text").alias("features")).toArrow()
    lang = np.array(rows["lang"].to_pylist(), object)
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    drawn_languages = sorted(set(lang))
    family_of = {name: family_of[name] for name in drawn_languages}
    family = np.array([family_of[name] for name in lang], object)
    return Model(
        family_of,
        [_machine(features, family, a, b) for a, b in combinations(sorted(set(family)), 2)],
        [_machine(features, lang, a, b) for a, b in combinations(drawn_languages, 2) if family_of[a] == family_of[b]],
    )


def _elect(classes: list[str], machines: list[Machine], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the class with most votes for each row, and its mean confidence."""
    votes = np.zeros((len(margins), len(classes)))
    if len(classes) == 1:
        return np.zeros(len(margins), int), np.ones(len(margins))
    for machine, margin in zip(machines, margins.T):
        sure = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
        votes[:, classes.index(machine.first)] += (margin > 0) + sure / len(machines) / 2
        votes[:, classes.index(machine.second)] += (margin <= 0) + (1 - sure) / len(machines) / 2
    best = votes.argmax(axis=1)
    total = np.zeros(len(margins))
    for machine, margin in zip(machines, margins.T):
        sure = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
        total += np.where(best == classes.index(machine.first), sure, 0) + np.where(best == classes.index(machine.second), 1 - sure, 0)
    return best, total / (len(classes) - 1)


def predict(model: Model, texts: pa.Array) -> tuple[list[str], list[float]]:
    """Language and confidence of each text; the text is all that counts."""
    machines = [*model.families, *model.languages]
    weights = np.array([m.weights for m in machines], np.float32).reshape(len(machines), DIMENSIONS).T.copy()
    bias = np.array([m.bias for m in machines])
    names, scores = [], []
    for _, data, offsets in text_blocks(texts):
        length = np.diff(offsets)
        sums = np.zeros((len(length), len(machines)))
        full = np.flatnonzero(length)
        if len(full) and machines:
            for slots in _slots(data):
                sums[full] += np.add.reduceat(weights[slots], offsets[full], axis=0, dtype=np.float64)
        margins = sums / np.maximum(length, 1)[:, None] + bias
        families = sorted(set(model.family_of.values()))
        family, family_score = _elect(families, model.families, margins[:, : len(model.families)])
        chosen, score = np.empty(len(length), object), family_score.copy()
        for i, name in enumerate(families):
            rows = np.flatnonzero(family == i)
            languages = sorted(lang for lang, f in model.family_of.items() if f == name)
            own = [k for k, m in enumerate(model.languages) if m.first in languages]
            best, sure = _elect(languages, [model.languages[k] for k in own], margins[rows][:, [len(model.families) + k for k in own]])
            chosen[rows] = [languages[b] for b in best]
            score[rows] *= sure
        names += chosen.tolist()
        scores += score.tolist()
    return names, scores


def language(text: Column, model: Model) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text when the model has learnt no language.
    """
    if not model.family_of:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    def identify(texts: pa.Array) -> pa.Array:
        names, scores = predict(model, texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    found = F.arrow_udf(identify, "lang string, score double").asNondeterministic()(text)
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
