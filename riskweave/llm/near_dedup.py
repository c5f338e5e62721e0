"""Near-duplicate documents by weighted MinHash sketches, banding and an exact check.

ProbMinHash: every distinct run of five words of a text arrives again and again,
the sooner the more often the text holds it, each time at a random slot of the
sketch; each slot keeps its first arrival. Two sketches agree in a slot as
likely as the texts' shingle distributions agree (the probability Jaccard
similarity, which equals the plain one where no shingle repeats). A shingle
stops arriving once it is later than every slot's first.

Texts whose sketches share a band are candidates. Within a band's bucket each
text is held against the bucket's best connected text and against its
neighbours in sketch order, which links most near copies. Buckets that then
still hold different classes may lack links. Their texts go through a prefix
filter: with shingles in order from rare to common, two texts can only be
similar enough if they share one of the first few. So texts of one template,
which fill a bucket but differ in their rare shingles, never meet. Pairs that
differ in too many bits of a fingerprint cannot be similar enough either; all
others are checked exactly by the distinct shingles that both texts have. Exact
copies are reduced to one text beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskweave.llm.components import connected_components
from riskweave.llm.neighbours import compare_neighbours
from riskweave.llm.stored import stored
from riskweave.llm.words import Block, mix, shingles, word_blocks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SLOTS = 64
BAND_SLOTS = 4
PRINT_LONGS = 8
#: Slots that shingles are counted in, to tell rare from common ones.
COUNT_SLOTS = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, rows: int, slots: int = SLOTS) -> np.ndarray:
    """The first shingle to arrive at each slot, for ``rows`` texts at once."""
    arrival, first = np.full(rows * slots, np.inf), np.zeros(rows * slots, np.uint64)
    time, draw = np.zeros(len(hashes)), hashes
    while len(hashes):
        draw = mix(draw + _STEP)
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) + 0.5) / counts + np.log(2.0**53) / counts
        slot = owner * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(arrival, slot, time)
        won = arrival[slot] == time
        first[slot[won]] = hashes[won]
        early = time < arrival.reshape(rows, slots).max(axis=1)[owner]
        owner, hashes, counts, time, draw = owner[early], hashes[early], counts[early], time[early], draw[early]
    return first.reshape(rows, slots)


def weighted_shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner row, hash and number of each distinct shingle, sorted by both."""
    owner, hashes = shingles(block, SHINGLE_WORDS)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)])
    return owner[new], hashes[new], np.diff(np.append(new, len(owner)))


def fingerprints(owner: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Bits that each distinct shingle of a text flips one of, and last their number.

    Two texts have at least as many shingles apart as bits.
    """
    bits, place = np.zeros((rows, PRINT_LONGS), np.uint64), mix(hashes)
    np.bitwise_xor.at(bits, (owner, (place >> np.uint64(6)).astype(np.int64) % PRINT_LONGS), np.uint64(1) << (place & np.uint64(63)))
    return np.column_stack([bits.view(np.int64), np.bincount(owner, minlength=rows)])


def sketches_of(texts: pa.Array) -> pa.Array:
    """One key for each band of each text's sketch, none for a text without
    words, and the text's fingerprint."""
    keys, ends, prints = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for block in word_blocks(texts):
        rows = len(block.first) - 1
        owner, hashes, counts = weighted_shingles(block)
        prints.append(fingerprints(owner, hashes, rows).ravel())
        # Copies are judged by their distinct shingles, so these weigh the same in the sketch.
        slots = sketch(owner, hashes, np.ones_like(counts), rows)[np.diff(block.first) > 0]
        bands = slots.reshape(-1, SLOTS // BAND_SLOTS, BAND_SLOTS)
        key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
        for k in range(BAND_SLOTS):
            key = mix(key * _STEP + bands[:, :, k])
        keys.append(key.ravel().view(np.int64))
        ends.append(ends[-1][-1] + np.cumsum(np.where(np.diff(block.first) > 0, bands.shape[1], 0)))
    every = np.arange(len(texts) + 1) * (PRINT_LONGS + 1)
    lists = [pa.ListArray.from_arrays(pa.array(e.astype(np.int32)), pa.array(np.concatenate(v))) for e, v in ((np.concatenate(ends), keys), (every, prints))]
    return pa.StructArray.from_arrays(lists, names=["bands", "print"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct shingles of either text that both have."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    def sets(texts: pa.Array) -> list:
        out = []
        for block in word_blocks(texts):
            owner, hashes, _ = weighted_shingles(block)
            out += np.split(hashes, np.searchsorted(owner, np.arange(1, len(block.first) - 1)))
        return out

    return pa.array([similarity(a, b) for a, b in zip(sets(left), sets(right))], pa.float64())


def _close(piece: pa.RecordBatch) -> pa.RecordBatch:
    """Pairs of up to three places apart in a bucket that share another band."""
    key, doc = piece["key"].to_numpy(), piece["doc_id"].to_numpy()
    n = SLOTS // BAND_SLOTS
    bands = piece["bands"].flatten().to_numpy().reshape(-1, n)
    pairs = []
    for gap in (1, 2, 3):
        near = np.flatnonzero(key[gap:] == key[:-gap])
        near = near[(bands[near] == bands[near + gap]).sum(axis=1) > 1]
        pairs.append((doc[near], doc[near + gap]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([p[i] for p in pairs])) for i in (0, 1)], names=["a", "b"])


def buckets(sketches: DataFrame) -> DataFrame:
    """A row for each text and band that it shares with others, and how many do."""
    placed = sketches.select("doc_id", F.posexplode("bands").alias("band", "key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return placed.join(sizes, "key")


def likely_pairs(sketches: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that link most near copies; their number grows with the
    texts, not with the square of a bucket."""
    n = SLOTS // BAND_SLOTS
    popular = shared.groupBy("doc_id").agg(F.sum("size").alias("shared")).join(sketches, "doc_id")
    members = stored(shared.select("key", "band", "doc_id").join(popular, "doc_id"), "near-members")
    hubs = members.groupBy("key").agg(F.max(F.struct("shared", (-F.col("doc_id")).alias("first"), "bands")).alias("hub"))
    to_hub = (
        members.join(hubs, "key")
        .where((F.size(F.array_intersect("bands", "hub.bands")) > 1) & (F.col("doc_id") != -F.col("hub.first")))
        .select(F.col("doc_id").alias("a"), (-F.col("hub.first")).alias("b"))
    )
    following = [F.get("bands", (F.col("band") + k) % n).alias(f"next{k}") for k in (1, 2, 3)]
    ordered = members.select("key", *following, "doc_id", "bands")
    beside = compare_neighbours(ordered, ["key", "next1", "next2", "next3", "doc_id"], _close, "a long, b long")
    return to_hub.unionByName(beside).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def in_mixed_buckets(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts of all buckets that hold more than one class, with their class."""
    placed = shared.select("key", "doc_id").join(classes, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("class"))
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    return placed.join(mixed, "key").select("doc_id", "class").distinct()


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many distinct shingles of all texts fall into each slot.

    The table has the same size for every corpus. Shingles that share a slot
    count together, which may make a prefix less telling but never wrong.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for block in word_blocks(batch["text"]):
                seen += np.bincount(_slots(weighted_shingles(block)[1]), minlength=COUNT_SLOTS)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], names=["slot", "n"])

    found = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def rare_shingles(texts: pa.Array, counts: np.ndarray, min_similarity: float) -> pa.Array:
    """The rarest distinct shingles of each text, so many that any text at least
    ``min_similarity`` alike has one of them among its own."""
    found, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for block in word_blocks(texts):
        owner, hashes, _ = weighted_shingles(block)
        order = np.lexsort((hashes, counts[_slots(hashes)], owner))
        total = np.bincount(owner, minlength=len(block.first) - 1)
        # Of n shingles, a similar text has at least n times the similarity.
        wanted = np.where(total > 0, total - np.ceil(total * min_similarity - 1e-6).astype(np.int64) + 1, 0)
        place = np.arange(len(owner)) - (np.cumsum(total) - total)[owner]
        found.append(hashes[order][place < wanted[owner]].view(np.int64))
        ends.append(ends[-1][-1] + np.cumsum(np.minimum(wanted, total)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(found)))


def sharing_rare_shingles(texts: DataFrame, min_similarity: float) -> DataFrame:
    """A row for each text and rare shingle: ``key``, ``doc_id`` and ``class``."""
    counts = texts.sparkSession.sparkContext.broadcast(shingle_counts(texts))
    rare = F.arrow_udf(lambda t: rare_shingles(t, counts.value, min_similarity), "array<long>").asNondeterministic()
    return texts.select("doc_id", "class", rare("text").alias("keys")).select(F.explode("keys").alias("key"), "doc_id", "class")


def pairs_across(placed: DataFrame, prints: DataFrame, min_similarity: float) -> DataFrame:
    """Every pair ``a`` < ``b`` of texts that share a ``key`` but not a ``class``
    and whose fingerprints do not rule out ``min_similarity``.

    A key's largest class is only ever held against the key's other texts,
    never against itself, so a large group of near copies costs one pass.
    """
    sizes = placed.groupBy("key", "class").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "class")).alias("top"), F.count("*").alias("classes")).where("classes > 1")
    in_largest = (F.col("class") == F.col("top.class")).alias("in_largest")
    bits = [F.get("print", F.lit(k)).alias(f"bits{k}") for k in range(PRINT_LONGS)]
    mixed = placed.join(largest, "key").select("key", "doc_id", "class", in_largest).join(prints, "doc_id")
    mixed = stored(mixed.select("key", "doc_id", "class", "in_largest", *bits, F.get("print", F.lit(PRINT_LONGS)).alias("shingles")), "near-mixed")
    others = mixed.select("key", F.col("doc_id").alias("other"), *(F.col(c).alias(f"other_{c}") for c in mixed.columns[2:]))
    apart = sum((F.bit_count(F.col(f"bits{k}").bitwiseXOR(F.col(f"other_bits{k}"))) for k in range(PRINT_LONGS)), F.lit(0))
    # Of s shingles in two texts, at most s (1 - j) / (1 + j) are in one only if j is their similarity.
    may_link = apart * (1 + min_similarity) <= (F.col("shingles") + F.col("other_shingles")) * (1 - min_similarity) + 1e-6
    met = mixed.where("not in_largest").join(others, "key").where(F.expr("other_in_largest or class < other_class") & may_link)
    return met.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The lower-cased text of each of the ``wanted`` distinct ids, beside their other columns."""
    # The wanted ids grow with the corpus, so they are joined, never broadcast.
    others = [F.min(c).alias(c) for c in wanted.columns if c != "doc_id"]
    return documents.join(wanted.hint("merge"), "doc_id").groupBy("doc_id").agg(F.min(F.lower("text")).alias("text"), *others)


def links(documents: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """The ``pairs`` whose texts are at least ``min_similarity`` alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    compared = stored(texts_of(documents, wanted), "near-compared")
    left, right = (compared.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    alike = F.arrow_udf(_similarities, "double").asNondeterministic()("text_a", "text_b")
    return pairs.join(left, "a").join(right, "b").select("a", "b", alike.alias("similarity")).where(F.col("similarity") >= min_similarity).select("a", "b")


def near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among all documents linked to it.

    Documents are linked by texts at least ``min_similarity`` alike, directly or
    through others; equal texts always are, also empty ones. A null text is
    alike to nothing. Letter case and punctuation do not count. There is one
    row for each distinct id: rows that repeat an id are one document with the
    least of its texts, and rows without an id are left out.
    """
    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = F.arrow_udf(sketches_of, "struct<bands: array<long>, print: array<long>>").asNondeterministic()(F.lower("text"))
    digest = F.coalesce(F.md5("text"), F.concat(F.lit("null "), "doc_id"))
    sketches = stored(known.select("doc_id", digest.alias("digest"), sketched.alias("sketch")).select("doc_id", "digest", "sketch.*"), "near-sketches")
    texts = stored(sketches.groupBy("digest").agg(F.min(F.struct("doc_id", "bands", "print")).alias("one")).select("digest", "one.*"), "near-texts")
    banded = texts.select("doc_id", "bands")
    shared = stored(buckets(banded), "near-buckets")
    likely = stored(likely_pairs(banded, shared), "near-candidates")
    classes = stored(connected_components(links(known, likely, min_similarity)), "near-classes")
    unsettled = stored(texts_of(known, in_mixed_buckets(shared, classes)), "near-unsettled")
    placed = stored(sharing_rare_shingles(unsettled, min_similarity), "near-rare")
    rest = stored(pairs_across(placed, texts.select("doc_id", "print"), min_similarity).join(likely, ["a", "b"], "left_anti"), "near-candidates")
    joined = classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links(known, rest, min_similarity))
    classes = connected_components(joined)
    class_of = texts.select("digest", "doc_id").join(classes, F.col("doc_id") == F.col("node"), "left").select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    return sketches.select("doc_id", "digest").join(class_of, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def one_of_each_class(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents, all columns kept, without those that nearly repeat one
    with a smaller id. Rows without an id stay; rows that repeat an id go or
    stay together."""
    repeats = near_duplicates(documents, min_similarity).where("doc_id <> class_id").select("doc_id")
    return documents.join(repeats, "doc_id", "left_anti").select(*documents.columns)
