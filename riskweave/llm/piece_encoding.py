"""SentencePiece encoding and decoding through a table of distinct chunks.

When no piece of a model reaches across the start of a marked word, the ids of
a text are the ids of its chunks, one after another. So each task segments
every distinct chunk once, keeps its ids in a table, and joins them back by
position. Text repeats few distinct words many times,
which turns most of the work into lookups.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession, functions as F

MARK = "▁"
MAX_TABLE_CHARS = 4_000_000
_CHUNK = re.compile(r" +[^ \n]*\n?|[^ \n]+\n?|\n")


class ChunkEncoder:
    """Encodes whole texts exactly as the model itself does.

    The table is emptied when its chunks reach ``max_table_chars`` characters,
    so it stays small on text that never repeats. A model whose pieces do
    cross chunk borders is applied to whole texts instead.
    """

    def __init__(self, model: bytes, max_table_chars: int = MAX_TABLE_CHARS) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.max_table_chars = max_table_chars
        self.table: dict[str, bytes] = {}
        self.table_chars = 0
        # Chunks are segmented behind a line break, where the marker that the
        # model puts before a text does not touch them.
        self.lead = len(self.model.encode("\n"))
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        sample = " a  b\n\n c \n d  "
        apart = all("\n" not in p and MARK not in p.lstrip(MARK) for p in pieces)
        self.separable = apart and self._by_chunks(sample) == self._ids(self.model.encode(sample))

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return np.array(ids, np.int32).tobytes()

    def _by_chunks(self, text: str) -> bytes:
        chunks = _CHUNK.findall(" " + text.replace(MARK, " ")) if text else []
        if self.table_chars > self.max_table_chars:
            self.table.clear()
            self.table_chars = 0
        found = list(map(self.table.get, chunks))
        if None in found:
            new = list({chunk for chunk, ids in zip(chunks, found) if ids is None})
            encoded = self.model.encode([f"\n{chunk}" for chunk in new], num_threads=1)
            learned = {chunk: self._ids(ids[self.lead :]) for chunk, ids in zip(new, encoded)}
            self.table |= learned
            self.table_chars += sum(map(len, new))
            found = [learned[chunk] if ids is None else ids for chunk, ids in zip(chunks, found)]
        return b"".join(found)

    def encode(self, text: str) -> np.ndarray:
        ids = self._by_chunks(text) if self.separable else self._ids(self.model.encode(text, num_threads=1))
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


_encoders: dict[int, ChunkEncoder] = {}


def encoded(spark: SparkSession, text: Column, model: bytes) -> Column:
    """A struct of ``ids``, the pieces of the whole text without begin or end
    ids, and ``decoded``, the text that those ids decode to.

    ``model`` is the content of a SentencePiece model file. A null text counts
    as empty and has no ids.
    """
    shared = spark.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        # A worker serves many batches; its table of chunks carries over.
        key = hash(shared.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = ChunkEncoder(shared.value)
        encoder = _encoders[key]
        rows = [encoder.encode(t.as_py() or "") for t in texts]
        ends = pa.array(np.cumsum([0, *map(len, rows)], dtype=np.int32))
        ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))
        return pa.StructArray.from_arrays([ids, pa.array([encoder.decode(r) for r in rows], pa.string())], names=["ids", "decoded"])

    return F.arrow_udf(encode, "ids array<int>, decoded string").asNondeterministic()(text)
