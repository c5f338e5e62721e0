"""Passages that documents repeat word for word, by a sparse suffix array.

A full suffix array has a suffix for every word. Here every run of 50 words
chooses one of its words by content alone, its anchor, and only suffixes at
anchors are kept. They are sorted by the words that follow. Suffixes with equal
surroundings then lie side by side and are done. Where neighbours share enough
following words but differ before or after, the match is extended to the left:
the runs of 50 words around the anchor that may still repeat are looked up in
one grouping, so that a line common to thousands of texts hides nothing.

Words are compared by 15 bits each. A run of 50 never matches by chance, but one
passage end in 32,768 may be a word too far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from riskweave.llm.stored import stored
from riskweave.llm.words import least_in_window, mix, window_hashes, word_blocks

MIN_WORDS = 50
ANCHOR_WIDTH = 32
_SEED_WORDS = 5
_BEFORE = ANCHOR_WIDTH - 1
_SLICE = 1 << 14
_POWERS = np.cumprod(np.full(_BEFORE + 2 * MIN_WORDS, 0x9E3779B97F4A7C15, np.uint64))


def suffixes(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, anchor word, following and preceding words of each suffix.

    The words reach as far as the runs of 50 that chose the anchor; 0 is no word.
    """
    for block in word_blocks(texts):
        owner = block.owner
        starts = np.flatnonzero(owner[: len(owner) - MIN_WORDS + 1] == owner[MIN_WORDS - 1 :]) if len(owner) >= MIN_WORDS else np.zeros(0, np.int64)
        if not len(starts):
            continue
        at = least_in_window(window_hashes(block.hash, _SEED_WORDS), ANCHOR_WIDTH)[starts]
        new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        anchor, first, last = at[new], starts[new], starts[np.append(new[1:], len(at)) - 1]
        codes = (block.hash >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        for i in range(0, len(anchor), _SLICE):
            a, begin, end = (x[i : i + _SLICE, None] for x in (anchor, first, last + MIN_WORDS))
            following, preceding = a + np.arange(MIN_WORDS), a - 1 - np.arange(_BEFORE)
            row = owner[a[:, 0]]
            yield (
                block.row + row, a[:, 0] - block.first[row],
                np.where(following < end, codes[np.minimum(following, len(codes) - 1)], np.uint16(0)),
                np.where(preceding >= begin, codes[np.maximum(preceding, 0)], np.uint16(0)),
            )


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * 2
    offsets = pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(np.ascontiguousarray(rows).tobytes())])


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, word, following, preceding in suffixes(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [_binary(following), _binary(preceding), pa.array(ids[row], pa.int64()), pa.array(word.astype(np.int32))],
                names=["following", "preceding", "doc_id", "word"],
            )


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges that documents share with a neighbour in sorted order, and the runs
    of 50 words, by their hash, that remain to be looked up.

    Equal suffixes of several documents are done, but their first and last one
    still answer for them where other suffixes begin alike. What lies beyond a
    batch is unknown, so the suffixes at its ends count as like any other.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        following, preceding = _codes(batch["following"]), _codes(batch["preceding"])
        doc, word = batch["doc_id"].to_numpy(), batch["word"].to_numpy().astype(np.int64)
        most, least = (preceding > 0).sum(axis=1), MIN_WORDS - (following > 0).sum(axis=1)  # words before the anchor in its runs
        differ = following[1:] != following[:-1]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), MIN_WORDS)
        new = np.append(True, differ.any(axis=1) | (preceding[1:] != preceding[:-1]).any(axis=1))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc)) - 1
        group = np.cumsum(new) - 1
        around = np.concatenate([[MIN_WORDS], shared, [MIN_WORDS]])
        reach = np.maximum(around[first], around[last + 1])[group]
        several = (doc[first] != doc[last])[group]
        done = np.flatnonzero(several)
        speaks = ~several
        speaks[first] = speaks[last] = True
        asks = np.flatnonzero(speaks & (MIN_WORDS - most <= reach))
        before = np.arange(ANCHOR_WIDTH)
        row, ahead = np.nonzero((before >= np.maximum(least, MIN_WORDS - reach)[asks, None]) & (before <= most[asks, None]))
        around_anchor = mix(np.hstack([preceding[asks, ::-1], following[asks]]).astype(np.uint64)) * _POWERS[: _BEFORE + MIN_WORDS]
        sums = np.hstack([np.zeros((len(asks), 1), np.uint64), np.cumsum(around_anchor, axis=1, dtype=np.uint64)])
        begin = _BEFORE - ahead
        run = mix((sums[row, begin + MIN_WORDS] - sums[row, begin]) * _POWERS[_BEFORE + MIN_WORDS - begin])
        start = word[asks][row] - ahead
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.nulls(len(done), pa.int64()), pa.array(run.view(np.int64))]),
                pa.array(np.concatenate([doc[done], doc[asks][row]])),
                pa.array(np.concatenate([(word - most)[done], start])),
                pa.array(np.concatenate([(word - least)[done], start]) + MIN_WORDS),
                pa.concat_arrays([pa.array(doc[first][group][done]), pa.nulls(len(run), pa.int64())]),
            ],
            names=["run", "doc_id", "start_word", "end_word", "other"],
        )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Every passage of at least 50 words that another document has too.

    One row for each passage: ``doc_id``, ``start_word`` and ``end_word``
    (exclusive), counting runs of letters and digits, and ``least_doc_id``, the
    least id among the documents it was found next to or its own. Every
    occurrence counts, also several in one document. Overlapping finds are
    joined. Null and shorter texts have none; rows without an id are left out,
    and repeated rows do not count as copies of each other.
    """
    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["following", "preceding", "doc_id", "word"]
    rows = known.mapInArrow(_emit, "following binary, preceding binary, doc_id long, word int")
    ranges = "doc_id long, start_word long, end_word long, other long"
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare, f"run long, {ranges}"), "passages")
    asked = found.where("run is not null").drop("other")
    repeated = asked.groupBy("run").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last")).where("other < last").drop("last")
    looked_up = asked.join(repeated, "run").drop("run")
    return merged_ranges(found.where("run is null").drop("run").unionByName(looked_up), "start_word", "end_word", 0, F.min("other").alias("least_doc_id"))


def merged_ranges(ranges: DataFrame, start: str, end: str, gap: int, *measures) -> DataFrame:
    """Ranges of a document that overlap, or lie within ``gap``, joined to one."""
    in_order = Window.partitionBy("doc_id").orderBy(start, end)
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("opens", F.when(F.col(start) <= reach + gap, 0).otherwise(1))
    groups = opens.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy("doc_id", "run").agg(F.min(start).alias(start), F.max(end).alias(end), *measures).drop("run")
