"""Near-duplicate paragraphs across documents, by MinHash banding.

Paragraphs end at line breaks. Each has a few one-value bands, the least hashes
of its five-word shingles: tuned for recall, since most paragraphs are like no
other and go at this step. Those that collide with a different one are reduced
to distinct texts, joined and checked by the exact Jaccard similarity of their
shingles, and linked paragraphs form components. Where a component spans several documents, the first document
keeps its paragraph and the others are marked for removal.

A passage may also be pasted into the middle of another paragraph. So texts are
divided once more at words chosen by their surroundings, into parts that are
the same wherever the passage stands; parts that other documents hold word for
word are marked too. Finds that adjoin are one passage, and short boilerplate is
left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from riskweave.llm.marks import marked, marks_of
from riskweave.llm.near_dedup import near_duplicates
from riskweave.llm.stored import stored
from riskweave.llm.suffix_dedup import merged_ranges
from riskweave.llm.words import Block, anchors, mix, window_hashes, word_blocks

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 4
PART_WIDTH = 16
MIN_PASSAGE_WORDS = 16


def _between(block: Block, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of what lies between cuts, text ends included."""
    start = np.unique(np.concatenate([block.first[:-1], *cuts]))
    start = start[start < len(block.start)]
    return start, np.append(start[1:], len(block.start))


def paragraphs(block: Block, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of every paragraph with enough words."""
    start, end = _between(block, [np.searchsorted(block.start, np.flatnonzero(block.data == 10))])
    enough = end - start >= max(min_words, SHINGLE_WORDS)
    return start[enough], end[enough]


def parts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the parts that cover every text.

    A part shorter than a shingle takes along the words after it.
    """
    pairs = window_hashes(block.hash, 2)
    start, end = _between(block, [anchors(pairs, block.owner[: len(pairs)], PART_WIDTH)])
    end = np.maximum(end, start + SHINGLE_WORDS)
    inside = end <= block.first[block.owner[start] + 1]
    return start[inside], end[inside]


def _identities(block: Block, start: np.ndarray, end: np.ndarray, kind: int) -> np.ndarray:
    """A hash of the words of each range, different for each kind of range."""
    sums = np.append(np.uint64(0), np.cumsum(mix(window_hashes(block.hash, SHINGLE_WORDS)), dtype=np.uint64))
    return mix(sums[end - SHINGLE_WORDS + 1] - sums[start] + (2 * (end - start) + kind).astype(np.uint64)).view(np.int64)


def _places(min_words: int, wanted: Broadcast | None = None):
    """Where each paragraph and part stands, or each that the marks of ``wanted`` let pass."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in word_blocks(batch["text"]):
                for kind, (start, end) in enumerate((parts(block), paragraphs(block, min_words))):
                    if not len(start):
                        continue
                    unit = _identities(block, start, end, kind)
                    if wanted is not None:
                        some = marked(wanted.value, unit)
                        start, end, unit = start[some], end[some], unit[some]
                    row = block.owner[start]
                    numbers = (start - block.first[row], end - block.first[row], block.code_points(block.start[start], row), block.code_points(block.end[end - 1], row))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(unit), pa.array(ids[block.row + row], pa.int64()), *(pa.array(n.astype(np.int32)) for n in numbers)],
                        names=["unit", "doc_id", "first_word", "last_word", "start", "end"],
                    )

    return emit


def _bands(min_words: int):
    """The least hashes of each paragraph's shingles."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                start, end = paragraphs(block, min_words)
                if not len(start):
                    continue
                counts = end - start - SHINGLE_WORDS + 1
                begin = np.append(0, np.cumsum(counts))
                hashes = window_hashes(block.hash, SHINGLE_WORDS)[np.repeat(start - begin[:-1], counts) + np.arange(begin[-1])]
                least = [np.minimum.reduceat(mix(hashes + np.uint64(band)), begin[:-1]) for band in range(BANDS)]
                unit = np.tile(_identities(block, start, end, 1), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(least).view(np.int64)), pa.array(unit)], names=["key", "unit"])

    return emit


def _texts(min_words: int, wanted: Broadcast):
    """The words of each paragraph that the marks of ``wanted`` let pass, with what lies between them."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch["text"]):
                start, end = paragraphs(block, min_words)
                if len(start):
                    unit = _identities(block, start, end, 1)
                    some = marked(wanted.value, unit)
                    start, end, unit = start[some], end[some], unit[some]
                    data = block.data.tobytes()
                    texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(block.start[start], block.end[end - 1])]
                    yield pa.RecordBatch.from_arrays([pa.array(unit), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return emit


def repeated_paragraphs(documents: DataFrame, min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Passages that other documents have too: paragraphs that nearly repeat
    there, and pasted text that repeats word for word.

    One row for each passage: ``doc_id``; ``start`` and ``end`` (exclusive) in
    characters; ``words``, their number; ``least_doc_id``, the least id among
    the documents that share any of it. The passage stays where that is its own
    document and goes elsewhere. Null, empty and never repeated texts have no
    row; rows without an id are left out, and repeated rows do not count as
    copies of each other.
    """
    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    place = "unit long, doc_id long, first_word int, last_word int, start int, end int"
    banded = stored(known.mapInArrow(_bands(min_words), "key long, unit long"), "paragraph-bands")
    met = banded.groupBy("key").agg(F.min("unit").alias("least"), F.max("unit").alias("greatest")).where("least < greatest")
    colliding = stored(banded.join(met, "key", "left_semi").select(F.col("unit").alias("doc_id")).distinct(), "paragraph-collisions")
    texts = known.mapInArrow(_texts(min_words, marks_of(colliding)), "doc_id long, text string").dropDuplicates(["doc_id"])
    near = near_duplicates(stored(texts.join(colliding, "doc_id", "left_semi"), "paragraph-texts"), min_similarity).where("doc_id <> class_id").select(F.col("doc_id").alias("unit"), "class_id")
    spread = known.mapInArrow(_places(min_words), place).groupBy("unit").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
    spread = stored(spread.join(near, "unit", "left").select("unit", F.coalesce("class_id", "unit").alias("group"), "least", "greatest"), "paragraph-spread")
    groups = spread.groupBy("group").agg(F.min("least").alias("other"), F.max("greatest").alias("last")).where("other < last")
    repeated = stored(spread.join(groups, "group").select("unit", "other"), "paragraph-repeats")
    found = known.mapInArrow(_places(min_words, marks_of(repeated.select("unit"))), place).join(repeated, "unit")
    size = (F.max("last_word") - F.min("first_word")).alias("words")
    passages = merged_ranges(found, "first_word", "last_word", 0, F.min("start").alias("start"), F.max("end").alias("end"), size, F.min("other").alias("least_doc_id"))
    return passages.where(F.col("words") >= min_words).select("doc_id", "start", "end", "words", "least_doc_id")
