"""Repeated paragraphs against a comparison of all pairs."""

import itertools
import random

from riskweave.llm import paragraph_dedup


def words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n)]


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def alike(a, b):
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def marked(spark, documents):
    """Words of each document that lie in a repeated passage."""
    texts = {doc: "\n".join(" ".join(p) for p in paragraphs) for doc, paragraphs in documents.items()}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {}
    for r in paragraph_dedup.repeated_paragraphs(rows).collect():
        assert len(texts[r["doc_id"]][r["start"] : r["end"]].split()) == r["words"]
        found.setdefault(r["doc_id"], set()).update(texts[r["doc_id"]][r["start"] : r["end"]].split())
    return found


def test_whole_paragraphs_equal_all_pairs(spark):
    """Exact copies of 16 words or more and near copies, one changed word each."""
    draw, documents, planted = random.Random(3), {}, []
    for i in range(160):
        paragraph = words(draw, draw.choice([16, 20, 25, 30, 50, 80]))
        copy = list(paragraph)
        if i % 2:
            copy[draw.randrange(len(copy))] = "changed"
        for k, p in enumerate((paragraph, copy)):
            documents[2 * i + k] = [words(draw, 30), p, words(draw, 12)]
            planted.append((2 * i + k, p))
    expected = {a for (a, p), (b, q) in itertools.combinations(planted, 2) if alike(p, q) >= 0.8 for a in (a, b)}
    found = marked(spark, documents)
    missed = [doc for doc, p in planted if doc in expected and not set(p) <= found.get(doc, set())]
    assert len(expected) > 200 and len(missed) <= 0.01 * len(expected)
    assert not [doc for doc, p in planted if alike(p, dict(planted)[doc ^ 1]) == 1 and doc in missed]


def test_repeats_within_one_document_hide_none(spark):
    draw = random.Random(4)
    paragraph = words(draw, 40)
    documents = {1: [p for _ in range(50) for p in (paragraph, words(draw, 20))], 2: [words(draw, 30), paragraph], 3: [words(draw, 60)] * 4}
    texts = "\n".join(" ".join(p) for p in documents[1]), "\n".join(" ".join(p) for p in documents[2]), "\n".join(" ".join(p) for p in documents[3])
    rows = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["words"], r["least_doc_id"]) for r in rows) == [(1, 40, 1)] * 50 + [(2, 40, 1)]


def test_empty_table_and_very_long_text(spark):
    draw = random.Random(5)
    paragraph, schema = words(draw, 30), "doc_id long, text string, start string, unit int"
    assert paragraph_dedup.repeated_paragraphs(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(["word"] * 300_000) + "\n" + " ".join(paragraph)
    rows = [(1, long, "x", 1), (2, " ".join(paragraph), "x", 1), (3, None, None, None), (4, "", "", 0)]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"], r["words"]) for r in found) == [(1, 30), (2, 30)]
