"""Repeated passages against a search for every run of 50 words."""

import random

from riskweave.llm import suffix_dedup

SIZE = suffix_dedup.MIN_WORDS


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n)]


def window_search(texts):
    """Ranges covered by runs of 50 words that another document has too."""
    seen = {}
    for doc, tokens in texts:
        for i in range(len(tokens) - SIZE + 1):
            seen.setdefault(tuple(tokens[i : i + SIZE]), set()).add(doc)
    found = set()
    for doc, tokens in texts:
        hit = [i for i in range(len(tokens) - SIZE + 1) if len(seen[tuple(tokens[i : i + SIZE])]) > 1]
        begin = None
        for i, at in enumerate(hit):
            begin = at if begin is None else begin
            if i + 1 == len(hit) or hit[i + 1] > at + SIZE:
                found.add((doc, begin, at + SIZE))
                begin = None
    return found


def passages(spark, texts):
    rows = [(doc, " ".join(tokens)) for doc, tokens in texts]
    found = suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    return sorted((r["doc_id"], r["start_word"], r["end_word"]) for r in found.collect())


def test_repeats_within_one_document_hide_none(spark):
    passage = words(1, 60)
    often = [w for i in range(200) for w in [*passage, *words(100 + i, 5)]]
    texts = [(1, often), (2, words(2, 80) + passage + words(3, 80)), (3, words(4, 300))]
    assert passages(spark, texts) == sorted(window_search(texts))
    assert len(window_search(texts)) == 201


def test_a_line_of_thousands_of_texts_hides_no_longer_passage(spark):
    line = words(5, 35)
    texts = [(i, words(1000 + i, 40) + line + words(5000 + i, 20)) for i in range(1500)]
    for i in range(60):
        own = words(9000 + i, 20)
        texts += [(2000 + 2 * i + k, words(20000 + 2 * i + k, 30) + own + line + words(30000 + 2 * i + k, 30)) for k in (0, 1)]
    assert passages(spark, texts) == sorted(window_search(texts))
    assert len(window_search(texts)) == 120


def test_copies_with_edits_periods_and_edges(spark):
    draw, base = random.Random(7), words(6, 400)
    texts = []
    for i in range(120):
        begin = draw.randrange(300)
        tokens = base[begin : begin + draw.choice([49, 50, 51, 90, 200])]
        for _ in range(draw.randrange(3)):
            tokens[draw.randrange(len(tokens))] = f"edit{i}"
        texts.append((i, tokens))
    texts += [(200, ["same"] * 3000), (201, ["same"] * 70 + words(8, 9)), (202, ["same", "pair"] * 400), (203, base * 3), (204, [])]
    assert passages(spark, texts) == sorted(window_search(texts))


def test_passages_of_an_empty_table(spark):
    assert suffix_dedup.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
