"""Helpers for operators that work on rows inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rows(batches: Iterable[pa.RecordBatch], step: int = 500) -> Iterator[tuple]:
    """Rows as tuples, a few hundred converted at a time so that long texts do not pile up."""
    for batch in batches:
        for i in range(0, batch.num_rows, step):
            yield from zip(*(column.to_pylist() for column in batch.slice(i, step).columns), strict=True)


def batches_of(records: Iterable[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Record batches of up to ``size`` rows from tuples in the order of ``schema``."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*records, strict=True), schema, strict=True)], schema=schema)
