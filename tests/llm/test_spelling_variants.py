"""Spelling variants against a comparison of all words with each other."""

import random

import pytest

from riskweave.llm.spelling_variants import gram_classes, pivotal_grams, prefix_grams, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def slips(word, draw):
    """Made up for the test: the word with one random letter changed, lost or added."""
    k = draw.randrange(len(word))
    return draw.choice([word[:k] + word[k + 1 :], word[:k] + draw.choice("abé") + word[k:], word[:k] + draw.choice("abé") + word[k + 1 :]])


def test_variants_equal_all_pairs(spark):
    draw = random.Random(5)
    counts = {"stations": 600, "statlons": 40, "statlone": 3, "aaaaaaaa": 400, "aaaaaaa": 30, "abababab": 30, "é" * 8: 2, "overlong" * 500: 3, "overlong" * 500 + "x": 40}
    for _ in range(12):
        word = "".join(draw.choice("abcdeé") for _ in range(draw.randint(7, 10)))
        counts[word] = draw.choice([25, 300])
        for _ in range(12):
            word = slips(word, draw) if draw.random() < 0.3 else word
            counts.setdefault(slips(word, draw), draw.choice([2, 3, 25]))
    rows = [(w, i) for i, (w, n) in enumerate(counts.items()) for _ in range(n)]
    rows += [(None, 0), ("", 0), ("short", 0), ("short", 1), ("onlyonce", 0)]
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n int")).collect()}
    assert got == plain_variants(counts)
    assert got["statlone"][:2] == ("statlons", "stations")


def test_pivots_are_the_rarest_disjoint_pair():
    draw = random.Random(6)
    for _ in range(300):
        grams = gram_classes("".join(draw.choice("abc") for _ in range(draw.randint(4, 12))))
        counts = {g: draw.randint(1, 9) for g in grams}
        places = prefix_grams(grams, counts)
        a, b = pivotal_grams(grams, places, counts)
        assert b - a >= 2 and {a, b} <= set(places)
        assert counts[grams[a]] + counts[grams[b]] == min(counts[grams[i]] + counts[grams[j]] for i in places for j in places if j - i >= 2)


def test_no_words_give_no_variants_and_too_short_ones_are_refused(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling_variants(none).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(none, min_length=3)
