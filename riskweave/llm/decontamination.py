"""Finding benchmark questions and answers inside documents.

Every run of ten consecutive words of a benchmark item is one pattern of a
single Aho-Corasick automaton. Each document is normalised to its words and
scanned once, whatever the number of items; hits are mapped back to character
offsets of the original text. Words are runs of letters and digits (A-Z as
a-z), so case, punctuation and spacing cannot hide a passage.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 2 << 20  # the automaton takes up to 400 bytes for each
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

HITS = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _line(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def build_automaton(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """An automaton over all windows of the items; each knows its length and items."""
    owners: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _WORD.findall((text or "").encode().lower())
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            owners.setdefault(_line(words[i : i + size]), (size, set()))[1].update([item] if item is not None else [])
    automaton = ahocorasick.Automaton()
    for pattern, owner in owners.items():
        automaton.add_word(pattern, owner)
    if owners:
        automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Words, words inside hits, items hit, and hit spans as character offsets."""
    raw = (text or "").encode()
    words = _WORD.findall(raw.lower())
    if not words or not len(automaton):
        return len(words), 0, [], []
    line, items, covered = _line(words), set(), bytearray(len(words))
    seen = at = 0
    for end, (size, owners) in automaton.iter(line):
        seen, at = seen + line.count(" ", at, end), end  # words that end before this hit's last space
        covered[seen - size : seen] = b"\x01" * size
        items |= owners
    spans: list[tuple[int, int]] = []
    if 1 in covered:
        places = [m.span() for m in _WORD.finditer(raw.lower())]
        chars = byte = 0
        for run in re.finditer(rb"\x01+", covered):
            span = []
            for edge in (places[run.start()][0], places[run.end() - 1][1]):
                chars, byte = chars + len(raw[byte:edge].decode()), edge
                span.append(chars)
            spans.append(tuple(span))
    return len(words), covered.count(1), sorted(items), spans


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW_WORDS, max_benchmark_bytes: int = MAX_BENCHMARK_BYTES) -> Column:
    """What each text shares with the benchmark (columns ``item_id``, ``text``).

    The result is a struct: ``n_words``; ``n_hit``, the words inside any hit;
    ``item_ids``, the items found, sorted as strings; ``spans``, the joined
    hits as character offsets, end exclusive. A null or empty text has no
    words and no hits. An item without an id still hits but is not named, an
    item without words hits nothing, and repeated rows change nothing.

    The benchmark's texts are sent to every task. A benchmark above
    ``max_benchmark_bytes`` is refused: scan for it in parts, which do not
    depend on each other.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; one automaton may hold {max_benchmark_bytes}")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    automaton = benchmark.sparkSession.sparkContext.broadcast(build_automaton([tuple(r) for r in items], window))

    def hits(texts: pa.Array) -> pa.Array:
        found = [scan(t.as_py(), automaton.value) for t in texts]
        n_words, n_hit, ids, spans = zip(*found) if found else ((), (), (), ())
        spans = pa.array([[{"start": s, "end": e} for s, e in x] for x in spans], _SPANS)
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())), spans],
            names=["n_words", "n_hit", "item_ids", "spans"],
        )

    # Marked so that a filter on the result does not scan every text again.
    return F.arrow_udf(hits, HITS).asNondeterministic()(text)
