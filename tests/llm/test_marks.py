"""Marks let every hash of a set pass and few others."""

import numpy as np
import pyarrow as pa

from riskweave.llm import paragraph_dedup
from riskweave.llm.marks import marked, marks_of
from riskweave.llm.words import mix


def test_marks_lose_none_and_stop_most_others(spark):
    hashes = mix(np.arange(1, 40_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
    inside, outside = hashes[:20_000], hashes[20_000:]
    table = marks_of(spark.createDataFrame([(int(h),) for h in inside], "unit long").repartition(3)).value
    assert marked(table, inside).all() and marked(table, outside).mean() < 0.01
    assert not marked(marks_of(spark.createDataFrame([], "unit long")).value, hashes).any()


def test_only_wanted_paragraphs_leave_a_task(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in ("first", "second", "third")]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["\n".join(texts), texts[1]]})
    place = [r for b in paragraph_dedup._places(16)([batch]) for r in b.to_pylist()]
    (unit,) = {r["unit"] for r in place if r["doc_id"] == 2 and (r["first_word"], r["last_word"]) == (0, 20)} & {r["unit"] for r in place if r["first_word"] == 20 and r["last_word"] == 40}
    wanted = marks_of(spark.createDataFrame([(unit,)], "unit long"))
    left = [r for b in paragraph_dedup._places(16, wanted)([batch]) for r in b.to_pylist()]
    assert left == [r for r in place if r["unit"] == unit] and len(left) == 2
    assert [r["text"].strip() for b in paragraph_dedup._texts(16, wanted)([batch]) for r in b.to_pylist()] == [texts[1]] * 2
