"""Words of many texts at once, as numpy arrays.

A word is a run of ASCII letters, digits and non-ASCII bytes; A-Z count as
a-z. Texts are read straight from Arrow's buffers in blocks of a few
megabytes, so a task's memory follows the block (or its longest text), not
the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Some consecutive rows of a batch and their words.

    ``start`` and ``end`` are byte offsets in ``data``; ``hash`` identifies
    the word; row ``i`` owns bytes ``offsets[i]:offsets[i + 1]`` and words
    ``first[i]:first[i + 1]``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The row within the block that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def code_points(self, at: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Byte offsets ``at`` as character offsets within their rows' texts."""
        seen = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)])
        return seen[at] - seen[self.offsets[row]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def _hash_words(lowered: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash byte runs, eight bytes at a step; ``lowered`` has 8 spare bytes at its end."""
    eight = np.ndarray(len(lowered) - 7, "<u8", lowered, strides=(1,))
    out = mix(length.astype(np.uint64))
    todo, at, left = np.arange(len(start)), start, length
    while len(todo):
        out[todo] = mix(out[todo] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, lower-cased bytes and row offsets of consecutive parts of a
    string column; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, content = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1)
        yield row, _LOWER[content[ends[row] : ends[stop]]], ends[row : stop + 1] - ends[row]
        row = stop


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The words of a string column, block by block."""
    for row, data, offsets in text_blocks(texts, block_bytes):
        lowered = np.append(data, np.zeros(8, np.uint8))
        inside = _IS_WORD[lowered]  # the spare bytes are no word
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cut = offsets[(offsets > 0) & (offsets < len(data))]  # words do not run on into the next text
        begins[cut] = inside[cut]
        stops[cut - 1] = inside[cut - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Block(row, data, offsets, start, end, _hash_words(lowered, start, end - start), np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words, by the run's first word."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _ODD + words[k : k + n]
    return mix(out)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner row and hash of every run of ``size`` words within a text.

    A text with fewer words, but not none, has one shingle: all of its words.
    """
    owner = block.owner
    hashes = window_hashes(block.hash, size)
    whole = owner[: len(hashes)] == owner[size - 1 :][: len(hashes)]
    counts = np.diff(block.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    alone = np.array([window_hashes(block.hash[block.first[r] : block.first[r + 1]], counts[r])[0] for r in short], np.uint64)
    return np.concatenate([owner[: len(hashes)][whole], short]), np.concatenate([hashes[whole], alone])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def least_in_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the least of every ``width`` consecutive hashes, by the first one's
    index. Of equal hashes the later one counts. ``width`` is a power of two."""
    low = np.uint64(0xFFFFF)
    index = np.arange(len(hashes))
    least = _slide((hashes & ~low) | (low - (index & 0xFFFFF).astype(np.uint64)), width, np.minimum)
    at = (low - (least & low)).astype(np.int64)
    return index[: len(least)] + ((at - index[: len(least)]) & 0xFFFFF)


def anchors(hashes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Indexes of the least of any ``width`` consecutive hashes of a text.

    The choice follows the content alone, so two texts that share ``width``
    consecutive hashes share an anchor among them. Of equal hashes the later
    one counts, which thins out periodic text. ``width`` is a power of two.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    begin = np.searchsorted(owner, owner)  # index of the text's first hash
    late = np.uint64(0xFFFFF) - (np.arange(len(hashes)) - begin).astype(np.uint64) % np.uint64(1 << 20)
    place = np.arange(len(hashes)) + (np.cumsum(np.append(0, np.diff(owner) > 0)) + 1) * width
    spread = np.full(place[-1] + width + 1, np.uint64(2**64 - 1))  # room between texts keeps them apart
    spread[place] = (hashes & ~np.uint64(0xFFFFF)) | late
    least = _slide(spread, width, np.minimum)
    kept = _slide(least, width, np.maximum)[place - width + 1]
    return np.flatnonzero(kept == spread[place])
