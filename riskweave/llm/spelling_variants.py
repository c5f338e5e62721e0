"""Grouping words that differ by one letter under the form that prevails.

One changed letter spoils at most one of two disjoint bigrams. So every word
picks two such bigrams, its pivots, from its rarest ones (dynamic programming
finds the pair that is rarest together), and looks them up among the rarest
bigrams of other words, their gram prefixes. A pivot that stays keeps its
distance from the start or the end of the word, and most of the word around it
is equal; the lookup asks for both, so it meets few words that differ by more
than one letter. An edit distance then decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riskweave.llm.stored import stored

MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
#: Bigrams are told apart by this many classes, so that their counts fit any task.
GRAM_CLASSES = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters (Latin-1 letters and signs from U+00C0 on
    included), with A-Z as a-z; none for a null text."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(r"[a-z\xC0-\xFF]+"), F.lit(0))


def gram_classes(word: str) -> list[int]:
    """The class of each two neighbouring letters of a word."""
    points = [ord(c) for c in word]
    return [(a * 0x9E3779B1 + b * 0x85EBCA77 >> 12) % GRAM_CLASSES for a, b in zip(points, points[1:])]


def prefix_grams(grams: list[int], counts: dict[int, int]) -> list[int]:
    """Places of the three rarest bigrams, and of all that tie with the third."""
    ranks = [(counts.get(g, 0), g) for g in grams]
    last = sorted(ranks)[:3][-1]
    return [i for i, rank in enumerate(ranks) if rank <= last]


def pivotal_grams(grams: list[int], places: list[int], counts: dict[int, int]) -> tuple[int, int]:
    """The two of ``places`` that don't overlap and are rarest together."""
    best_single: list[tuple[int, int]] = []  # rarest of the places so far
    best = None
    for n, place in enumerate(places):
        cost = counts.get(grams[place], 0)
        apart = [k for k in (n - 1, n - 2) if k >= 0 and places[k] <= place - 2][:1]
        if apart:
            before, first = best_single[apart[0]]
            best = min(best or (before + cost, first, place), (before + cost, first, place))
        best_single.append(min(best_single[-1], (cost, place)) if best_single else (cost, place))
    return best[1], best[2]


def unchanged_parts(places: str, lengths: list[Column]) -> Column:
    """Keys that ``word`` shares with a word of one of ``lengths``, one edit away,
    which has one of the bigrams at ``places`` too.

    The edit lies behind the bigram or before it, so the bigram stands equally far
    from the start or the end. The side with the edit has two halves, of which one
    is equal as well. Each key is the bigram, its equal side and that half.
    """
    word = F.col("word")

    def start(n: Column) -> Column:
        return F.substring(word, F.lit(1), n)

    def end(n: Column) -> Column:
        return F.substring(word, F.length(word) - n + 1, n)

    def keys(place: Column) -> Column:
        found = []
        for n in lengths:
            for case, (near_side, far_side, fixed) in enumerate(((start, end, place + 2), (end, start, F.length(word) - place))):
                half = F.floor((n - fixed) / 2).cast("int")
                parts = ((near_side(fixed + half), F.lit("")), (near_side(fixed), far_side(n - fixed - half)))
                found += [F.when(n >= fixed, F.xxhash64(F.lit(2 * case + k), n, *p)) for k, p in enumerate(parts)]
        return F.array_compact(F.array(*found))

    return F.array_distinct(F.flatten(F.transform(places, keys)))


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for any two words of ``counted``
    (distinct ``word`` and its ``n``) that one inserted, deleted or replaced
    character tells apart, in both directions. Words have four letters or more.
    """
    spark = counted.sparkSession
    classes = F.arrow_udf(lambda words: pa.array([gram_classes(w.as_py()) for w in words], pa.list_(pa.int32())), "array<int>")
    frequent = counted.select(F.explode(classes("word")).alias("gram")).groupBy("gram").count()
    counts = spark.sparkContext.broadcast({r["gram"]: r["count"] for r in frequent.collect()})

    def choose(words: pa.Array) -> pa.Array:
        rows = []
        for word in words.to_pylist():
            grams = gram_classes(word)
            places = prefix_grams(grams, counts.value)
            rows.append({"prefix": places, "pivots": list(pivotal_grams(grams, places, counts.value))})
        lists = pa.list_(pa.int32())
        return pa.array(rows, pa.struct([("prefix", lists), ("pivots", lists)]))

    chosen = F.arrow_udf(choose, "struct<prefix: array<int>, pivots: array<int>>").asNondeterministic()
    words = stored(counted.select("word", "n", chosen("word").alias("grams")).select("word", "n", "grams.*"), "spelling-grams")
    length = F.length("word")
    asking = words.select("word", "n", F.explode(unchanged_parts("pivots", [length - 1, length, length + 1])).alias("key"))
    asked = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(unchanged_parts("prefix", [length])).alias("key"))
    met = asking.join(asked, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    turned = met.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.drop("key").unionByName(turned).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Every round doubles the steps taken. A form prevails over its word, so
    there are no circles.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onwards = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """The prevailing form of every word of ``words``, one row per occurrence.

    Considers distinct words of ``min_length`` characters or more (four at
    least) that occur ``min_count`` times or more. ``form`` is the most frequent
    word one inserted, deleted or replaced character away, the first in
    code-point order on ties, if it is ``dominance`` times as frequent, else
    null. ``root`` follows the forms to the last. ``n`` counts the word,
    ``n_near`` its near words, ``form_n`` its form. Nulls are no words, other
    columns are ignored, and without words the result is empty.
    """
    if min_length < 4:
        raise ValueError("words need at least four characters to hold two disjoint bigrams that one edit can't both spoil")
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = stored(counted, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    prevails = -F.col("best.rank") >= F.col("n") * dominance
    found = stored(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(prevails, F.col("best.form")).alias("form"), F.when(prevails, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
