"""Quality rules as a ledger: every rule is evaluated once per document.

The ledger holds the measurements and one bit per failed rule. Policies are
masks over those bits, so a new version of a policy, or the question what a
single rule costs, is answered from the ledger without reading a text again.
Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

WINDOW_WORDS = 5


class Rule(NamedTuple):
    """A failure condition over the measurements; ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "few_words", "n_words < 10"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule(4, "repeated_lines", "10 * n_dup_lines > 6 * n_lines"),
)

#: Versions of the acceptance policy: the rules that each applies.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "word_length", "repeated_lines"),
}


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _mask(policy: str) -> int:
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def _long(column: Column, name: str) -> Column:
    return column.cast("long").alias(name)


def ledger(documents: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, the measurements and ``failed``, the bits
    of the rules that the whole text fails.

    Words are runs of anything but ASCII white space; lines are parts between
    line breaks that hold a word. ``n_repeat_words`` counts the words inside
    runs of five that occur twice or more in the text. A null text measures as
    an empty one, whose counts are all 0. Other columns are ignored, and
    repeated rows get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = documents.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    words = F.col("words")
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, WINDOW_WORDS))),
    )
    counted = split.select(
        "doc_id",
        _long(F.size(words), "n_words"),
        _long(F.length(F.array_join(words, "")), "word_chars"),
        _long(F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", "")), "n_symbols"),
        _long(F.size("lines"), "n_lines"),
        _long(F.size("lines") - F.size(F.array_distinct("lines")), "n_dup_lines"),
        runs.alias("runs"),
    )
    # Sorting brings equal runs together; most texts repeat none and skip it.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    sorted_runs = counted.withColumn("runs", F.when(repeats, placed))
    repeated = F.filter("runs", lambda run, i: run["run"].eqNullSafe(F.get("runs", i - 1)["run"]) | run["run"].eqNullSafe(F.get("runs", i + 1)["run"]))
    starts = sorted_runs.withColumn("runs", F.sort_array(F.transform(repeated, lambda run: run["at"])))
    covered = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("words"), at.alias("last")),
        lambda seen: seen["words"],
    )
    measures = starts.select("doc_id", *MEASURES[:-1], _long(F.coalesce(covered, F.lit(0)), MEASURES[-1]))
    bits = (F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in RULES)
    return measures.withColumn("failed", sum(bits, F.lit(0)).cast("long"))


def accepted(failed: Column, policy: str) -> Column:
    """Whether a document with these failure bits passes a version of the policy."""
    return failed.bitwiseAND(_mask(policy)) == 0


def ablation(rules_ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, at most one row per combination.
    """
    combinations = rules_ledger.groupBy(F.col("failed").bitwiseAND(_mask(policy)).alias("failed")).count()
    rules = [rule for rule in RULES if rule.name in POLICIES[policy]]
    return (
        combinations.select("failed", "count", F.explode(F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).alias("bit")) for r in rules))).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )
