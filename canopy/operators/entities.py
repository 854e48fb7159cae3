"""Run an arbitrary Python function over whole entities.

Each nested entity row is handed to the function as a Python dict (lists
for child levels) and the function returns the updated entity. Batches move
between the JVM and Python as Arrow record batches (``mapInArrow``); the
entities never leave their partition. A failure inside the function is
caught per entity: that entity is output unchanged and marked, and every
other entity is unaffected.

This is the slow path, for logic that column expressions cannot state; the
expression-based rule engine is the fast one.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

EntityFn = Callable[[dict], dict]


def python_values(array) -> list:
    """``array.to_pylist()`` of an Arrow array, much faster for nested values since it goes column by column."""
    from pyarrow import types

    if array.null_count == len(array):
        return [None] * len(array)
    if types.is_list(array.type):
        values, out, at = python_values(array.flatten()), [], 0
        for n in array.value_lengths().to_pylist():
            out.append(None if n is None else values[at : at + n])
            at += n or 0
        return out
    if types.is_struct(array.type) and array.type.num_fields:
        names = [f.name for f in array.type]
        rows = [dict(zip(names, values)) for values in zip(*map(python_values, array.flatten()))]
        return rows if not array.null_count else [r if ok else None for r, ok in zip(rows, array.is_valid().to_pylist())]
    return array.to_pylist()


def map_entities(
    df: DataFrame,
    fn: Callable[..., dict],
    error_field: str,
    with_index: bool = False,
    index_field: str = "partition_index",
) -> DataFrame:
    """Apply ``fn`` to every entity; with ``with_index`` it also gets the partition index.

    The output schema is the input schema (plus ``index_field`` with the
    index). ``error_field`` must be a text column; it receives the exception
    type of a failed call.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = df.schema
    if with_index:
        out_schema = StructType(list(df.schema.fields) + [StructField(index_field, IntegerType(), True)])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() if with_index else None
        for batch in batches:
            out = []
            for i, entity in enumerate(python_values(batch.to_struct_array())):
                try:
                    result = fn(entity, part) if with_index else fn(entity)
                except Exception as exc:
                    # Read again: the function may have changed nested parts before it failed.
                    result = batch.slice(i, 1).to_pylist()[0]
                    result[error_field] = type(exc).__name__
                if with_index:
                    result[index_field] = part
                out.append(result)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)
