"""Byte-level encoding and token alignment, against the libraries and plain Python."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskweave.llm import token_alignment, word_encoding
from riskweave.llm.jobs import byte_model, piece_model

# Made up for the test: odd white space, marks of both tokenizers, other scripts.
SPACES = "".join(map(chr, (9, 10, 11, 13, 0x1C, 0x85, 0xA0, 0x2003, 0x2028, 0x3000)))
TEXTS = [
    None, "", " ", "\n \n", "word", "It's  he'll\tsay,\r\n  twice \n", f"a{SPACES}b {SPACES} c", "x<|endoftext|> <|endoftext|>y",
    "漢字かな \U0001F642́ éü ٣²", "mark▁inside", "<0x0A><unk>", "no-space" * 3000, "the cat sat " * 4000, "the cat sat", "the cat sat",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(4, "word", "x", 1), (None, "orphan text", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, n_links int").repartition(3)


def test_ids_and_decoded_text_equal_the_library(spark, documents):
    library = Tokenizer.from_str(byte_model())
    ids = documents.select("text", word_encoding.encoded(spark, F.col("text"), byte_model()).alias("ids"))
    rows = ids.select("*", word_encoding.decoded(spark, F.col("ids"), byte_model()).alias("decoded")).collect()
    assert len(rows) == documents.count()
    for row in rows:
        want = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False) == (row["text"] or "")


def test_broken_bytes_decode_as_the_library_does(spark):
    library = Tokenizer.from_str(byte_model())
    whole = library.encode("\U0001F642 漢", add_special_tokens=False).ids
    lists = [whole[:1], whole[1:], whole[:-1], []]
    rows = spark.createDataFrame([(x,) for x in lists], "ids array<int>")
    got = [r[0] for r in rows.select(word_encoding.decoded(spark, F.col("ids"), byte_model())).collect()]
    assert got == [library.decode(x, skip_special_tokens=False) for x in lists]


def test_a_full_word_table_starts_anew():
    encode = word_encoding.word_encoder(byte_model())
    table = word_encoding.WordTable(encode, max_chars=5)
    assert table.look_up(["alpha", "beta"]) == encode(["alpha", "beta"])
    assert table.look_up(["gamma"]) == encode(["gamma"]) and list(table.known) == ["gamma"]


def plain_groups(text):
    """Groups of ids by the byte offsets at which tokens of both sides end."""
    a_model, b_model = Tokenizer.from_str(byte_model()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    a_model.encode_special_tokens = True
    if not text:
        return []
    sides = []
    pieces = word_encoding.piece_bytes(byte_model())
    sides.append([(i, pieces[i].as_py()) for i in a_model.encode(f" {text}", add_special_tokens=False).ids])
    names = [(i, b_model.id_to_piece(i)) for i in b_model.encode(text)]
    sides.append([(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names])
    if any(b"".join(p for _, p in side) != f" {text}".encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, found = 0, {}
        for i, piece in side:
            at += len(piece)
            found[at] = i
        ends.append(found)
    groups, last = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([found[e] for e in sorted(found) if last < e <= cut] for found in ends))
        last = cut
    return groups


def test_groups_and_link_counts_match_plain_python(spark, documents):
    short = documents.where("text is null or length(text) < 1000")
    groups = token_alignment.aligned(spark, F.col("text"), byte_model(), piece_model())
    kept = ["text", "block", F.col("groups").alias("found"), "alone", "n_a", "n_b", "n_groups"]
    rows = token_alignment.link_counts(short.withColumn("alone", groups), F.col("text"), byte_model(), piece_model(), kept).collect()
    assert len(rows) == short.count()
    want = [plain_groups(r["text"]) for r in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in want]
    texts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in texts.items():
        most[a] = max(most[a], n)
    for row, group, own in zip(rows, want, links):
        assert [(g["a"], g["b"]) for g in row["alone"]] == group
        assert row["found"] == ";".join("|".join(",".join(map(str, side)) for side in pair) for pair in group)
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group))
        assert row["n_links"] == len(own) and row["count_sum"] == sum(texts[p] for p in own)
        assert row["n_best"] == sum(texts[p] == most[p[0]] for p in own)
        assert row["block"] == "x"


def test_very_long_texts_and_empty_tables_align(spark, documents):
    groups = token_alignment.aligned(spark, F.col("text"), byte_model(), piece_model())
    long = documents.where("length(text) > 1000").select("text", groups.alias("groups")).collect()
    assert len(long) == 2 and all(r["groups"] for r in long)
    assert token_alignment.link_counts(documents.limit(0), F.col("text"), byte_model(), piece_model()).count() == 0


def test_long_texts_group_alike_in_stretches():
    """Groups end wherever both sides do, however long the texts are."""
    draw = np.random.default_rng(4)
    sizes = [3000, 1, 64, 65, 700]
    sides = [[np.unique(np.append(draw.integers(1, n + 1, n // 2), n)) for n in sizes] for _ in range(2)]
    starts = np.cumsum([0, *sizes[:-1]])
    ends = [np.concatenate([e + s for e, s in zip(side, starts)]) for side in sides]
    firsts = [np.cumsum([0, *map(len, side)]) for side in sides]
    a, b = token_alignment.lockstep(ends[0], firsts[0], ends[1], firsts[1])
    common = np.intersect1d(*ends)
    assert a.tolist() == [0, *(np.searchsorted(ends[0], common[:-1]) + 1)]
    assert b.tolist() == [0, *(np.searchsorted(ends[1], common[:-1]) + 1)]
