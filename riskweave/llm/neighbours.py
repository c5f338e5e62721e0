"""Comparing the neighbours of a sorted table.

Equal keys lie side by side in a sorted table, however many they are, so
comparing neighbours costs one pass where pairing a key's rows would cost their
square. The table is dealt out by ranges of all sort columns: even a key with
a third of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from riskweave.llm.stored import stored


def compare_neighbours(rows: DataFrame, order: list[str], compare: Callable[[pa.RecordBatch], pa.RecordBatch], result: str) -> DataFrame:
    """``compare`` applied to the whole table in sorted order, in pieces.

    Each piece begins with the last row of the piece before it, so that every
    row meets its predecessor exactly once. ``order`` has to tell any two rows
    apart that matter. The result is stored, because the first and last row of
    each task, two per task, are compared once more across task borders.
    """
    fields = T._parse_datatype_string(result).fields
    schema = T.StructType([*fields, T.StructField("border", rows.schema)])

    def run(batches: Iterator[pa.RecordBatch], borders: bool = True) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            first = last is None
            piece = batch if first else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(batch.num_rows - 1)
            yield with_border(compare(piece), batch.slice(0, 1) if first and borders else None)
        if last is not None and borders:
            yield with_border(None, last)

    def with_border(found: pa.RecordBatch | None, border: pa.RecordBatch | None) -> pa.RecordBatch:
        n = found.num_rows if found is not None else 0
        types = [f.type for f in empty.schema] if found is None else [c.type for c in found.columns]
        columns = [pa.nulls(0, t) for t in types] if found is None else found.columns
        if border is not None:
            columns = [pa.concat_arrays([c, pa.nulls(1, c.type)]) for c in columns]
        edge_type = pa.struct(list(batch_schema)) if border is None else pa.struct(list(border.schema))
        edges = pa.nulls(n, edge_type)
        if border is not None:
            edges = pa.concat_arrays([edges, pa.StructArray.from_arrays(border.columns, fields=list(border.schema))])
        return pa.RecordBatch.from_arrays([*columns, edges], names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_schema

    batch_schema = to_arrow_schema(rows.schema)
    empty = pa.RecordBatch.from_pylist([], schema=to_arrow_schema(T.StructType(fields)))
    names = [f.name for f in fields]
    found = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema), "neighbours")
    edges = found.where("border is not null").select("border.*").coalesce(1).sortWithinPartitions(*order)
    across = edges.mapInArrow(lambda batches: run(batches, borders=False), schema)
    return found.where("border is null").select(*names).unionByName(across.select(*names))
