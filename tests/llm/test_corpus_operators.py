"""Operators that compare texts or learn from them, on small invented corpora."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.llm import jobs, language_id, near_dedup, paragraph_dedup, suffix_dedup, toxicity
from riskweave.llm.components import connected_components
from riskweave.llm.words import word_blocks

SCHEMA = "doc_id long, text string, class_id int, key string"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n)]


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts], SCHEMA).repartition(3)


def edited(tokens, *places):
    out = list(tokens)
    for place in places:
        out[place] = "edited"
    return " ".join(out)


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(100, i) for i in range(101, 140)]
    links = spark.createDataFrame(chain + star + [(200, 201), (201, 202), (202, 200), (300, 300), (None, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200, 202: 200}


def test_near_duplicates_link_copies_and_nothing_else(spark):
    base = words(1, 300)
    texts = [(0, " ".join(base)), (1, edited(base, 40)), (2, edited(base, 90, 200)), (3, " ".join(base).upper()), (4, " ".join(words(2, 300)))]
    texts += [(5, None), (6, None), (7, ""), (8, ""), (9, "short one"), (10, "short one"), (10, "short one"), (None, " ".join(base))]
    texts += [(20 + i, edited(base, 10 + 7 * i)) for i in range(40)]
    documents = corpus(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(documents).collect()}
    assert got == {**{i: 0 for i in (0, 1, 2, 3, *range(20, 60))}, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9}
    kept = near_dedup.one_of_each_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect() if r["doc_id"] != 0) == [-1, 4, 5, 6, 7, 9]


def test_near_duplicates_lose_no_link_among_texts_of_one_template(spark):
    base, draw = words(5, 200), random.Random(6)
    texts = [edited(base, *draw.sample(range(5, 195, 5), 6)) for _ in range(400)]
    runs = [{tuple(t[i : i + 5]) for i in range(196)} for t in map(str.split, texts)]
    least = list(range(len(texts)))
    for a, b in itertools.combinations(least[:], 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]) and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    assert len(set(least)) > 10
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(corpus(spark, enumerate(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == least


def test_near_duplicates_of_an_empty_table(spark):
    assert near_dedup.near_duplicates(corpus(spark, [(1, "x")]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def pasted(spark):
    """One passage inside four longer texts, a short shared line, and odd rows."""
    passage, line = words(3, 90), words(4, 9)
    texts = [(i, " ".join(words(10 + i, 120) + passage + words(50 + i, 70)) + "\n" + " ".join(line)) for i in range(4)]
    texts += [(i, " ".join(words(i + 100, 150)) + "\n" + " ".join(line)) for i in range(4, 12)]
    return corpus(spark, [*texts, (12, None), (13, ""), (14, "same " * 400), (0, texts[0][1]), (None, texts[0][1])])


def test_repeated_passages_are_exact(pasted):
    rows = suffix_dedup.repeated_passages(pasted).collect()
    assert sorted((r["doc_id"], r["start_word"], r["end_word"]) for r in rows) == [(i, 120, 210) for i in range(4)]
    assert min(r["least_doc_id"] for r in rows) == 0


def test_repeated_paragraphs_find_pasted_passages(pasted):
    rows = paragraph_dedup.repeated_paragraphs(pasted).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 2, 3]
    assert {r["least_doc_id"] for r in rows} == {0} and min(r["words"] for r in rows) > 50
    texts = {r["doc_id"]: r["text"] for r in pasted.collect()}
    for row in rows:  # a part at the passage's edge may take along a word or two
        found = texts[row["doc_id"]][row["start"] : row["end"]].split()
        assert len(set(found) - set(words(3, 90))) <= 4


def test_language_needs_letters_and_learns_from_few_texts(spark):
    sounds = {"en": "the ing th wh", "de": "sch ung ich ein", "fr": "eau ou des é", "es": "ción os ll ñ"}
    rows = [(" ".join(random.Random(i).choices(s.split(), k=60)), lang) for lang, s in sounds.items() for i in range(30)]
    documents = spark.createDataFrame([*rows, (None, "en"), ("unlabelled", None)], "text string, lang string")
    model = language_id.fit(documents)
    assert {m.first for m in model.families} == {"germanic"} and len(model.languages) == 2
    found = documents.unionByName(spark.createDataFrame([("12 34 !", "und"), ("", "und")], "text string, lang string"))
    got = found.select("text", "lang", language_id.language(F.col("text"), model).alias("found")).collect()
    assert all(r["found"]["lang"] == r["lang"] for r in got if r["text"] is not None and r["lang"])
    assert all(0 <= r["found"]["score"] <= 1 for r in got)
    assert language_id.fit(documents.limit(0)).languages == []


def test_a_repeated_text_is_learnt_once(spark):
    texts = [(f"the thing with words {i}", "en") for i in range(30)] + [(f"ich und eine sache {i}", "de") for i in range(30)]
    once = spark.createDataFrame(texts, "text string, lang string")
    often = once.unionByName(spark.range(100_000).select(F.lit(texts[0][0]).alias("text"), F.lit("en").alias("lang")))
    a, b = (language_id.fit(d).languages[0] for d in (once, often))
    assert (a.weights == b.weights).all() and a.bias == b.bias


def test_held_out_accuracy(spark, sf_dir):
    documents = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    languages = jobs.identify_languages(spark, sf_dir).where("held_out").join(documents, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = jobs.score_toxicity(spark, sf_dir).where("held_out").join(labels, "doc_id").agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("score"))), F.avg(F.when(F.col("toxic") == 0, F.col("score")))
    ).first()
    assert scores[0] > 0.4 and scores[1] < 0.15


def test_toxicity_with_one_class_or_no_labels(spark):
    documents = corpus(spark, [(1, "some text"), (2, None), (None, "other")])
    for labels in ([(1, 0), (2, 0)], [(None, 1)]):
        model = toxicity.fit(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r["score"] for r in toxicity.scored(documents, model).collect()] == [0.0] * 3
        assert toxicity.without_toxic(documents, model).columns == documents.columns


def test_a_repeated_word_hides_no_near_copy(spark):
    """Copies are judged by distinct shingles, however often a text repeats one."""
    draw = random.Random(9)
    rows = []
    for i in range(12):
        text = " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(300))
        rows += [(2 * i, text), (2 * i + 1, f"{text} {'spam ' * 3000}")]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(24)}


def test_texts_of_one_template_do_not_meet_unless_alike(spark):
    """Doubling the texts must not quadruple the pairs that are compared."""
    base, draw = words(7, 200), random.Random(8)

    def filled():
        out = list(base)
        for place in range(3, 200, 20):
            out[place] = "".join(draw.choices("abcdefghij", k=8))
        return " ".join(out)

    for n in (150, 300):
        texts = spark.createDataFrame([(i, i, filled()) for i in range(n)], "doc_id long, class long, text string")
        placed = near_dedup.sharing_rare_shingles(texts, 0.8)
        assert placed.select("doc_id").distinct().count() == n
        met = placed.groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
        assert met < n


def test_alike_texts_share_a_rare_shingle():
    draw, base = random.Random(10), words(11, 60)
    texts = ["", "one", "one two", *(" ".join(base[: draw.randint(1, 60)] + draw.choices(base, k=draw.randint(0, 8))) for _ in range(250))]
    column = pa.array([*texts, None], pa.string())
    (block,) = word_blocks(column)
    owner, hashes, _ = near_dedup.weighted_shingles(block)
    sets = [set(hashes[owner == i].view("int64").tolist()) for i in range(len(column))]
    counts = np.bincount(near_dedup._slots(hashes), minlength=near_dedup.COUNT_SLOTS)
    for least in (0.5, 0.8, 1.0):
        rare = [set(r) for r in near_dedup.rare_shingles(column, counts, least).to_pylist()]
        assert all(r <= s and bool(r) == bool(s) for r, s in zip(rare, sets))
        alike = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])]
        assert alike and all(rare[a] & rare[b] for a, b in alike)
