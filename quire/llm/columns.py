"""Add columns computed from other columns, batch by batch, keeping every row and column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Compute = Callable[..., Iterable]

#: Bytes of a batch that are turned into Python values at once.
SLICE = 4 << 20


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in order, a few megabytes at a time; an empty batch stays one.

    Memory that Arrow no longer uses goes back to the system after each part, so
    that a worker which lives through many tasks does not hold on to it.
    """
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE // max(SLICE, batch.nbytes))
        for start in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(start, rows)
            pa.default_memory_pool().release_unused()


def with_columns(df: DataFrame, inputs: tuple[str, ...], fields: StructType, compute: Compute,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` without ``drop`` and with ``fields``, which ``compute`` returns in order for the lists of ``inputs``.

    A column of ``df`` that has the name of a new one is replaced.
    """
    kept = [f for f in df.schema if f.name not in {*drop, *fields.names}]
    names, types = [f.name for f in kept], [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = compute(*(batch.column(c).to_pylist() for c in inputs)) if batch.num_rows else [[] for _ in types]
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, kind) for v, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *arrays], names=[*names, *fields.names])

    return df.select(*dict.fromkeys([*names, *inputs])).mapInArrow(run, StructType([*kept, *fields]))
