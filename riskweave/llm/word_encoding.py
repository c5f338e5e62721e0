"""Byte-pair encoding through a table of distinct words, decoding through one of pieces.

No token of a byte-level model reaches from a word into the white space behind
it, so the ids of a text are those of its words, one after another. Spark
splits the texts into words, each task encodes every distinct word once, and
joins the ids back to the words by position. Decoding looks each id up in the
table of pieces; texts are then runs of the joined bytes.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import Tokenizer

MAX_TABLE_CHARS = 2_000_000
#: Words encoded, and words joined with their ids, at a time.
_ENCODED, _JOINED = 4096, 200_000
#: White space other than blanks and line breaks.
_ODD_WHITE = r"\x09\x0B-\x0D\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
#: A word with the white space before it. Only a blank or a line break ends a
#: word, because vocabularies may hold pieces with other white space inside; one
#: behind other white space does not. Most characters meet the two-character
#: classes only, which Java matches many times faster than long ones.
_WORD = rf"[\x20\n]*[^\x20\n]+(?:(?<=[{_ODD_WHITE}])[\x20\n]+[^\x20\n]*)*+|[\x20\n]+"


def words_of(text: Column) -> Column:
    """The words of a text, each with the white space before it; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.array().cast("array<string>"))


def ends_of(lists: pa.Array) -> np.ndarray:
    """Where each list begins in the flattened lists, and last their total length."""
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64))


def parts_of(texts: pa.Array, words: int = _JOINED) -> Iterator[pa.Array]:
    """Consecutive texts, given as lists of words, of at most so many words together
    (or one longer text), so that memory doesn't follow Spark's batches."""
    ends, row = ends_of(texts), 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + words, "right")) - 1)
        yield texts.slice(row, stop - row)
        row = stop


def packed(lists: list[list[int]]) -> list[bytes]:
    """Each list of ids as the bytes of 32-bit integers."""
    ends = np.cumsum([0, *map(len, lists)]) * 4
    content = np.fromiter(chain.from_iterable(lists), np.int32, ends[-1] // 4).tobytes()
    return [content[start:end] for start, end in pairwise(ends.tolist())]


class WordTable:
    """The ids of every distinct word met so far.

    ``encode`` turns new words into ids, as the bytes of 32-bit integers. The
    table is emptied when its words reach ``max_chars`` characters, so it stays
    small on text that never repeats.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], max_chars: int = MAX_TABLE_CHARS) -> None:
        self.encode = encode
        self.max_chars = max_chars
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def look_up(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if self.chars > self.max_chars:
            self.known.clear()
            self.chars = 0
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        for i in range(0, len(new), _ENCODED):
            self.known.update(zip(new[i : i + _ENCODED], self.encode(new[i : i + _ENCODED])))
        if new:
            self.chars += sum(map(len, new))
            found = list(map(self.known.__getitem__, words))
        return found

    def join(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, given as a list of words."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *map(self._join, parts_of(texts))])

    def _join(self, texts: pa.Array) -> pa.Array:
        words = texts.flatten().dictionary_encode()
        found = self.look_up(words.dictionary.to_pylist())
        ends = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4))
        table = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
        joined = table.take(words.indices)
        ends = ends_of(joined)[ends_of(texts)]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), joined.flatten())


def word_encoder(model: str, special: bool = True) -> Callable[[list[str]], list[bytes]]:
    """Encodes words with ``model``, the content of a tokenizer's JSON file.

    With ``special``, the names of special tokens inside words stand for these
    tokens; otherwise they are plain text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = not special
    return lambda words: packed([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def piece_bytes(model: str) -> pa.Array:
    """The bytes that each id of a byte-level model stands for."""
    tokenizer = Tokenizer.from_str(model)
    # Pieces spell printable Latin-1 bytes as themselves, and the others, in order, from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return pa.array([bytes(map(byte_of.get, n)) if all(c in byte_of for c in n) else n.encode() for n in names], pa.large_binary())


def joined_bytes(pieces: pa.Array, ids: pa.Array) -> pa.Array:
    """The pieces of each list of ids, one after another."""
    found = pieces.take(ids.flatten())
    starts = np.frombuffer(found.buffers()[1], np.int64)[found.offset : found.offset + len(found) + 1]
    starts = starts if len(starts) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts[ends_of(ids)]), found.buffers()[2]])


_loaded: dict[tuple, object] = {}


def once(name: str, model, load: Callable):
    """``load(model)``, kept for the later batches of a worker."""
    key = (name, hash(model))
    if key not in _loaded:
        for old in [k for k in _loaded if k[0] == name]:
            del _loaded[old]
        _loaded[key] = load(model)
    return _loaded[key]


def encoded(spark: SparkSession, text: Column, model: str) -> Column:
    """The token ids of each whole text, without tokens around it.

    A null text counts as empty and has no ids; a very long one takes memory in
    proportion to its length. Rows don't depend on each other, so repeated rows
    get equal ids.
    """
    shared = spark.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        return once("words", shared.value, lambda m: WordTable(word_encoder(m))).join(texts)

    return F.arrow_udf(encode, "array<int>").asNondeterministic()(words_of(text))


def decoded(spark: SparkSession, ids: Column, model: str) -> Column:
    """The text that each list of ids stands for; bytes that are no UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(model)

    def decode(lists: pa.Array) -> pa.Array:
        texts = joined_bytes(once("pieces", shared.value, piece_bytes), lists)
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.as_py().decode(errors="replace") for t in texts], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)
