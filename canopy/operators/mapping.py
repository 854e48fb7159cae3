"""Map nested rows onto domain records and project records onto flat layouts.

A record spec says, per level, which record fields exist and where each
comes from: a source column (copied; one column may feed several fields), a
typed null for fields that rules fill in later, or an empty trace list that
records which rules fired. The mapping is a single projection with nested
``transform`` calls, so it stays inside the JVM and keeps the partitioning
of the nested input.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from canopy.functions.scalar import blank_struct, suffix
from canopy.operators.hierarchy import Hierarchy


class Null:
    """A field that starts null, of the given type (text by default)."""

    def __init__(self, dtype: DataType | None = None):
        self.dtype = dtype or StringType()


class Trace:
    """An empty list of rule names."""


class Const:
    """A constant default, such as the zeros some records start with."""

    def __init__(self, value, dtype: DataType | None = None):
        self.value = value
        self.dtype = dtype


Source = Union[str, Null, Trace, Const]


@dataclass(frozen=True)
class LevelRecord:
    """Record fields of one level, in order, plus the name of its child list."""

    fields: tuple[tuple[str, Source], ...]
    children: str | None = None
    targets: tuple[str, ...] = field(default=())


@dataclass(frozen=True)
class RecordSpec:
    levels: tuple[LevelRecord, ...]


def _field_value(src: Source, node) -> Column:
    if isinstance(src, str):
        return node(src)
    if isinstance(src, Null):
        return F.lit(None).cast(src.dtype)
    if isinstance(src, Trace):
        return F.array().cast(ArrayType(StringType()))
    if isinstance(src, Const):
        c = F.lit(src.value)
        return c.cast(src.dtype) if src.dtype is not None else c
    raise TypeError(f"bad field source {src!r}")


def map_records(df: DataFrame, hierarchy: Hierarchy, spec: RecordSpec, extra_root: list[str] | None = None) -> DataFrame:
    """Map nested rows (as built by ``nest``) onto records.

    ``extra_root`` names root columns to carry through unchanged.
    """

    def build(depth: int, node) -> list[Column]:
        lv = hierarchy.levels[depth]
        rec = spec.levels[depth]
        cols = [_field_value(src, node).alias(name) for name, src in rec.fields]
        if rec.children is not None:
            src_children = lv.children
            child_arr = node(src_children)
            cols.append(
                F.transform(child_arr, lambda x: F.struct(*build(depth + 1, lambda f, x=x: x[f]))).alias(rec.children)
            )
        return cols

    root_cols = build(0, lambda f: F.col(f))
    return df.select(*root_cols, *[F.col(c) for c in (extra_root or [])])


def placeholder_children(fields: list[str], count: int = 1) -> Column:
    """A list of ``count`` structs whose text fields are all null (each row its own value)."""
    return F.array(*[blank_struct(fields) for _ in range(count)])


def blank_children(arr: Column, fields: list[str]) -> Column:
    """Replace every element of a list by an all-null struct, keeping the length."""
    return F.transform(arr, lambda _: blank_struct(fields))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Impose a declared (possibly nested) schema: reorder, widen and null-fill fields."""
    return df.to(schema)


@dataclass(frozen=True)
class OutCol:
    """One column of a flat layout: a field of some level, optionally suffixed."""

    name: str
    level: str
    field: str
    pad: int = 0
    join_list: bool = False


def leaf_array(record_levels: list[tuple[str, str | None]], layout: list[OutCol]) -> Column:
    """Per entity, the array of layout structs of all its leaves.

    ``record_levels`` is ``[(level_name, children_field), ...]`` root first.
    """
    names = [lv for lv, _ in record_levels]

    def value(oc: OutCol, scope: dict[str, Column]) -> Column:
        v = scope[oc.level][oc.field] if scope[oc.level] is not None else F.col(oc.field)
        if oc.join_list:
            v = F.array_join(v, ",")
        if oc.pad:
            v = suffix(v, oc.pad)
        return v.alias(oc.name)

    last = len(record_levels) - 1

    def rows(depth: int, scope: dict[str, Column | None]) -> Column:
        # Array of layout structs for every leaf below the node at ``depth``.
        level, children = record_levels[depth]
        arr = F.col(children) if depth == 0 else scope[level][children]
        child_level = names[depth + 1]
        if depth + 1 == last:
            return F.transform(arr, lambda x: F.struct(*[value(oc, {**scope, child_level: x}) for oc in layout]))
        return F.flatten(F.transform(arr, lambda x: rows(depth + 1, {**scope, child_level: x})))

    scope0: dict[str, Column | None] = {n: None for n in names}
    return rows(0, scope0)


def project_leaves(df: DataFrame, record_levels: list[tuple[str, str | None]], layout: list[OutCol]) -> DataFrame:
    """Flatten records to one row per leaf and select a layout in one generator.

    The layout's structs are built inside the entity with nested ``transform``
    and emitted by a single ``posexplode_outer``, so no wide intermediate row
    per member is materialized and no size predicate is pushed upstream.
    """
    arr = leaf_array(record_levels, layout)
    out = df.select(F.posexplode_outer(arr).alias("__pos", "__row")).where(F.col("__pos").isNotNull())
    return out.select(*[F.col("__row")[oc.name].alias(oc.name) for oc in layout])
