"""Which tokens of two tokenizers cover the same stretches of a text.

Both tokenizers cut a text into runs of bytes. Wherever a token of each ends at
the same byte, a group ends; tokens of one group are linked. All texts of a
batch are walked in lockstep: one pointer per text and tokenizer, all moved by
the same few numpy steps, the pointer that lies behind first. Finished texts
leave the vectors, so long texts don't carry short ones along. Long texts are
walked in several stretches at once, cut where both sides end a token.

Counting over a corpus which ids are linked tells how ids of one vocabulary
translate into the other's. Every batch lists its distinct id pairs once; only
these lists are counted, joined with their counts, and read back by position.
So a pair that every text holds costs one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from riskweave.llm.piece_encoding import MARK, ChunkEncoder
from riskweave.llm.stored import stored
from riskweave.llm.word_encoding import MAX_TABLE_CHARS, WordTable, ends_of, joined_bytes, once, packed, parts_of, piece_bytes, word_encoder, words_of

#: Tokens after which a text is cut, if both sides end there.
STRETCH = 64
GROUPS = "array<struct<a: array<int>, b: array<int>>>"


def lockstep(a_end: np.ndarray, a_first: np.ndarray, b_end: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first A and the first B token of every group, in order.

    ``a_end`` and ``b_end`` are the ends of all tokens, counted over all texts
    together; each text's tokens begin at ``a_first`` and ``b_first``, whose last
    values are the numbers of tokens. Both sides of a text end alike.
    """
    live = np.flatnonzero(np.diff(a_first))
    a, b = a_first[live], b_first[live]
    cut = np.arange(STRETCH, len(a_end), STRETCH)
    met = np.searchsorted(b_end, a_end[cut - 1])
    both = b_end[met] == a_end[cut - 1]
    a, kept = np.unique(np.concatenate([a, cut[both]]), return_index=True)
    b = np.concatenate([b, met[both] + 1])[kept]
    stop = np.append(a[1:], len(a_end))
    groups = [(a.copy(), b.copy())]
    while len(a):
        a_at, b_at = a_end[a], b_end[b]
        cut = a_at == b_at
        a += a_at <= b_at
        b += b_at <= a_at
        going = a < stop
        if not going.all():
            a, b, stop, cut = a[going], b[going], stop[going], cut[going]
        groups.append((a[cut], b[cut]))
    a, b = (np.concatenate([g[side] for g in groups]) for side in (0, 1))
    order = np.argsort(a, kind="stable")
    return a[order], b[order]


def grouped(text: pa.Array, a: pa.Array, b: pa.Array, a_pieces: pa.Array, b_pieces: pa.Array) -> pa.Array:
    """The groups of each text's ids, none where either side's pieces don't spell the text."""
    text = text.cast(pa.large_binary())
    spelt = pc.and_(pc.equal(joined_bytes(a_pieces, a), text), pc.equal(joined_bytes(b_pieces, b), text))
    none = pa.scalar([], a.type)
    a, b = pc.if_else(spelt, a, none), pc.if_else(spelt, b, none)
    ends = [np.cumsum(pc.binary_length(pieces.take(ids.flatten())).to_numpy()) for pieces, ids in ((a_pieces, a), (b_pieces, b))]
    firsts = [ends_of(a), ends_of(b)]
    begun = lockstep(ends[0], firsts[0], ends[1], firsts[1])
    sides = [pa.ListArray.from_arrays(pa.array(np.append(s, f[-1]).astype(np.int32)), i.flatten()) for s, f, i in zip(begun, firsts, (a, b))]
    texts = np.searchsorted(begun[0], firsts[0]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(texts), pa.StructArray.from_arrays(sides, names=["a", "b"]))


class _Aligner:
    """Both tokenizers with their tables of distinct words."""

    def __init__(self, models: tuple[str, bytes]) -> None:
        byte_model, piece_model = models
        chunks = ChunkEncoder(piece_model)
        pieces = chunks.model
        self.separable = chunks.separable

        def encode_pieces(words: list[str]) -> list[bytes]:
            # Behind a line break, the marker put before every text does not touch a word.
            found = pieces.encode([f"\n{w}" for w in words], num_threads=1)
            return packed([ids[chunks.lead :] for ids in found])

        def encode_texts(texts: list[str]) -> list[bytes]:
            return packed(pieces.encode([t[1:] for t in texts], num_threads=1))

        self.a = WordTable(word_encoder(byte_model, special=False), MAX_TABLE_CHARS // 2)
        self.b = WordTable(encode_pieces if self.separable else encode_texts, MAX_TABLE_CHARS // 2)
        self.a_pieces = piece_bytes(byte_model)
        self.spelt_ids = pa.array([f"{i}{mark}".encode() for i in range(max(len(self.a_pieces), pieces.get_piece_size())) for mark in _MARKS], pa.large_binary())
        self.b_pieces = pa.array([_spelling(pieces, i) for i in range(pieces.get_piece_size())], pa.large_binary())

    def align(self, words: pa.Array) -> pa.Array:
        text = pc.binary_join(words, "")
        whole = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32)), text)
        # Both tables look up the same distinct words.
        words = pa.ListArray.from_arrays(pa.array(ends_of(words).astype(np.int32)), words.flatten().dictionary_encode())
        return grouped(text, self.a.join(words), self.b.join(words if self.separable else whole), self.a_pieces, self.b_pieces)


def _spelling(pieces: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace(MARK, " ").encode()


def _words(text: Column) -> Column:
    return words_of(F.when(F.length(text) > 0, F.concat(F.lit(" "), text)))


def aligned(spark: SparkSession, text: Column, byte_model: str, piece_model: bytes) -> Column:
    """The groups of linked tokens of each whole text: ids of a byte-level model
    in ``a``, ids of a SentencePiece model in ``b``.

    Both encode the text behind one blank, which the second model adds itself;
    names of special tokens are plain text. There are no groups for a null or
    empty text, and none for one that either side's tokens don't spell exactly,
    such as a text with the second model's own marker for blanks.
    """
    shared = spark.sparkContext.broadcast((byte_model, piece_model))

    def align(words: pa.Array) -> pa.Array:
        aligner = once("aligner", shared.value, _Aligner)
        return pa.concat_arrays([aligner.align(part) for part in (*parts_of(words), words.slice(0, 0))])

    return F.arrow_udf(align, GROUPS).asNondeterministic()(_words(text))


def linked_ids(groups: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the id pair (A's id in the upper half) of every link."""
    flat = groups.flatten()
    a, b = flat.field("a"), flat.field("b")
    n_a, n_b = np.diff(ends_of(a)), np.diff(ends_of(b))
    group = np.repeat(np.arange(len(flat)), n_a * n_b)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(n_a * n_b) - n_a * n_b, n_a * n_b)
    left = a.flatten().to_numpy()[ends_of(a)[group] + nth // n_b[group]].astype(np.int64)
    right = b.flatten().to_numpy()[ends_of(b)[group] + nth % n_b[group]]
    text = np.repeat(np.arange(len(groups)), np.diff(ends_of(groups)))
    return text[group], left << 32 | right


_DESCRIBED = ("groups", "n_a", "n_b", "n_groups")
_ADDED = ("n_links", "n_best", "count_sum")
_LISTED = "groups string, n_a long, n_b long, n_groups long, block long, links array<int>, times array<int>, pairs array<struct<pair: long, texts: int>>"
#: Links whose distinct pairs share one list.
_BLOCK_LINKS = 1_500_000
#: Vocabularies have up to a million ids.
_ID_BITS = 20


def _distinct(groups: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and id pair of every distinct link, and how often the text has it."""
    text, pair = linked_ids(groups)
    # Text and both ids fit one number, which sorts faster than three.
    links, times = np.unique(text << 2 * _ID_BITS | pair >> 32 << _ID_BITS | pair & 0xFFFFFFFF, return_counts=True)
    a, b = links >> _ID_BITS & (1 << _ID_BITS) - 1, links & (1 << _ID_BITS) - 1
    return links >> 2 * _ID_BITS, a << 32 | b, times.astype(np.int32)


def groups_text(groups: pa.Array, ids: pa.Array) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, empty without groups.

    ``ids`` spells every number from 0 on with each of the marks that can follow it.
    """
    flat = groups.flatten()
    sides = [flat.field(side) for side in ("a", "b")]
    ends = [ends_of(side) for side in sides]
    begun = ends[0] + ends[1]  # a group's A ids come first, then its B ids
    spelt = np.zeros(begun[-1], np.int64)
    for k, (side, end) in enumerate(zip(sides, ends)):
        n = np.diff(end)
        at = np.arange(end[-1]) + np.repeat(begun[:-1] - end[:-1] + (np.diff(ends[0]) if k else 0), n)
        spelt[at] = side.flatten().to_numpy().astype(np.int64) * len(_MARKS)
        spelt[at[end[1:] - 1]] += 1 + k
    texts = begun[ends_of(groups)]
    spelt[texts[1:][np.diff(texts) > 0] - 1] += 1  # nothing follows a text's last id
    lists = pa.LargeListArray.from_arrays(pa.array(texts), pa.array(spelt))
    return joined_bytes(ids, lists).cast(pa.large_string()).cast(pa.string())


_MARKS = (",", "|", ";", "")


def _listed(parts: list[tuple[pa.Array, pa.Array, tuple]], block: int) -> Iterator[pa.RecordBatch]:
    """Rows with their links by place in one list of the parts' distinct pairs, which the first row carries."""
    pairs, places = np.unique(np.concatenate([found[1] for *_, found in parts]), return_inverse=True)
    listed = pa.StructArray.from_arrays([pa.array(pairs), pa.array(np.bincount(places, minlength=len(pairs)).astype(np.int32))], names=["pair", "texts"])
    at = 0
    for row, described, (text, _, times) in parts:
        ends = pa.array(np.searchsorted(text, np.arange(len(row) + 1)).astype(np.int32))
        links = places[at : at + len(text)].astype(np.int32)
        at += len(text)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.full(len(row), len(listed))).astype(np.int32)), listed)
        columns = [row, *described, pa.array(np.full(len(row), block)), *(pa.ListArray.from_arrays(ends, pa.array(v)) for v in (links, times)), lists]
        yield pa.RecordBatch.from_arrays(columns, names=["row", *_DESCRIBED, "block", "links", "times", "pairs"])
        listed = listed.slice(0, 0)


def _summed(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over each text's links, from the counts of its batch's pairs."""
    place = pairs["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    links, times = texts["links"].combine_chunks(), texts["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    flat, ends = links.flatten().to_numpy(), ends_of(links)
    sums = [np.append(0, np.cumsum(times * v))[ends] for v in (np.ones(len(times), np.int64), best[flat], count[flat])]
    return pa.table([texts["row"], *(pa.array(np.diff(s)) for s in sums)], names=["row", *_ADDED])


def link_counts(texts: DataFrame, text: Column, byte_model: str, piece_model: bytes, keep: Sequence[str | Column] = ("*",)) -> DataFrame:
    """The columns ``keep`` of ``texts``, and sums over the links within each ``text``.

    ``keep`` may also use ``groups``, the text's groups spelt as
    ``a1,a2|b1;a3|b2,b3``, and the numbers ``n_a``, ``n_b`` and ``n_groups`` of its
    tokens and groups; these stand in for columns of their names. A pair of ids counts as many texts as hold it linked.
    ``n_links`` is the number of links, ``n_best`` those whose pair has the highest
    count of its A id, ties included, and ``count_sum`` the sum of their pairs'
    counts. Every row is a text of its own, repeated rows too; a text without
    groups has zeros.
    """
    shared = texts.sparkSession.sparkContext.broadcast((byte_model, piece_model))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = once("aligner", shared.value, _Aligner)
        parts, block = [], TaskContext.get().partitionId() << 32
        for batch in batches:
            row = 0
            for words in parts_of(batch["words"]):
                groups = aligner.align(words)
                begun = ends_of(groups)
                flat = groups.flatten()
                numbers = [np.diff(ends_of(flat.field(side))[begun]) for side in "ab"] + [np.diff(begun)]
                described = [groups_text(groups, aligner.spelt_ids), *map(pa.array, numbers)]
                parts.append((batch["row"].slice(row, len(words)), described, _distinct(groups)))
                row += len(words)
                if sum(len(found[0]) for *_, found in parts) >= _BLOCK_LINKS:
                    yield from _listed(parts, block)
                    parts, block = [], block + 1
        if parts:
            yield from _listed(parts, block)

    kept = F.struct(*(F.col(f"`{c}`") for c in texts.columns if c not in (*_DESCRIBED, "_place"))).alias("row")
    packed = texts.select(kept, _words(text).alias("words"))
    schema = T.StructType([packed.schema["row"], *T._parse_datatype_string(_LISTED).fields])
    linked = packed.mapInArrow(link, schema).select("row.*", *_DESCRIBED, F.struct(*schema.names[5:]).alias("_place"))
    row = F.struct(*keep) if tuple(keep) != ("*",) else F.struct(*(F.col(f"`{c}`") for c in linked.columns[:-1]))
    batches = stored(linked.select(row.alias("row"), "_place.*"), "links")
    entries = batches.select(F.col("block").alias("batch"), F.posexplode("pairs").alias("place", "entry")).select("batch", "place", "entry.*")
    counts = entries.groupBy("pair").agg(F.sum("texts").alias("count"))
    # An id has at most as many partners as the other vocabulary has ids.
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    found = entries.join(counts.withColumn("best", (F.col("count") == most).cast("long")), "pair").select("batch", "place", "count", "best")
    result = T.StructType([batches.schema["row"], *(T.StructField(c, T.LongType()) for c in _ADDED)])
    by_block = batches.drop("pairs").groupBy("block").cogroup(found.groupBy("batch"))
    return by_block.applyInArrow(_summed, result).select("row.*", *_ADDED)
