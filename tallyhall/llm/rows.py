"""Rows of Arrow batches as tuples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rows(batches: Iterable[pa.RecordBatch], at_once: int = 500) -> Iterator[tuple]:
    """Every row as a tuple of Python values; only ``at_once`` rows are converted at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, at_once).columns))


def batches_of(values: Iterable[tuple], schema: pa.Schema, at_once: int = 2000) -> Iterator[pa.RecordBatch]:
    """Tuples gathered into Arrow batches."""
    held: list[tuple] = []
    for value in values:
        held.append(value)
        if len(held) >= at_once:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
