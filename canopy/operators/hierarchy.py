"""Nest flat rows into entities and flatten entities back into rows.

A hierarchy is a list of levels, root first. Each level owns some columns of
the flat table; every level but the last also names the array field that
holds its children. Nesting groups the rows of one root entity together with
a single shuffle on the root keys: the data is hash-partitioned on the root
columns once, and both grouping steps then run inside those partitions,
because a hash partitioning on a subset of the grouping keys already
satisfies the required distribution.

Lists keep duplicates and all-null elements, and are sorted so that results
(and task retries) are repeatable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Level:
    """One level of a hierarchy: its name, its own columns, and its child list field."""

    name: str
    columns: tuple[str, ...]
    children: str | None = None


@dataclass(frozen=True)
class Hierarchy:
    levels: tuple[Level, ...]

    @property
    def root(self) -> Level:
        return self.levels[0]

    def depth(self, name: str) -> int:
        for i, lv in enumerate(self.levels):
            if lv.name == name:
                return i
        raise KeyError(f"unknown level {name!r}")

    def columns_through(self, depth: int) -> list[str]:
        cols: list[str] = []
        for lv in self.levels[: depth + 1]:
            cols.extend(lv.columns)
        return cols

    def all_columns(self) -> list[str]:
        return self.columns_through(len(self.levels) - 1)


def nest(df: DataFrame, hierarchy: Hierarchy, depth: int | None = None, sort: bool = True, shuffle: bool = True) -> DataFrame:
    """Nest flat rows up to ``depth`` levels (default: the whole hierarchy).

    ``depth=1`` returns one row per element of level 1 holding the list of its
    level-2 rows (for example one row per member with its coverages). Null keys
    group together; values compare byte-exact.

    With ``shuffle=False`` no repartition is requested: for a source table
    bucketed by the root columns (see ``write_bucketed``) Spark's planner sees
    that the scan is already hash-partitioned on a subset of every grouping
    key and nests without any exchange.
    """
    levels = hierarchy.levels
    last = len(levels) - 1
    top = 0 if depth is None else last - depth
    if not 0 <= top < last:
        raise ValueError(f"depth must lie in 1..{last}")
    needed = hierarchy.all_columns()
    cur = df.select(*needed)
    if shuffle:
        cur = cur.repartition(*[F.col(c) for c in hierarchy.root.columns])
    # Build from the leaves up: each step groups on the columns of all
    # levels above and collects one struct per element of the level below.
    for i in range(last, top, -1):
        parent_cols = hierarchy.columns_through(i - 1)
        child = levels[i]
        parent = levels[i - 1]
        payload = list(child.columns) + ([child.children] if child.children else [])
        items = F.collect_list(F.struct(*payload))
        cur = cur.groupBy(*parent_cols).agg((F.sort_array(items) if sort else items).alias(parent.children))
    return cur


def write_bucketed(df: DataFrame, hierarchy: Hierarchy, table: str, buckets: int) -> None:
    """Store flat rows as a catalog table bucketed (and sorted) by the root columns.

    Written once, it lets every later nesting of the table run without a
    shuffle (``nest(..., shuffle=False)``): the rows of one root entity are
    already in one bucket.
    """
    keys = list(hierarchy.root.columns)
    df.write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)


def _explode(df: DataFrame, array_col: Column, alias: str, keep: list[Column], outer: bool) -> DataFrame:
    # posexplode_outer plus a filter on the position returns the rows of
    # explode() without letting the optimizer infer and push a
    # size(array) > 0 predicate down through every upstream projection.
    out = df.select(*keep, F.posexplode_outer(array_col).alias(f"{alias}__pos", alias))
    if not outer:
        out = out.where(F.col(f"{alias}__pos").isNotNull())
    return out.drop(f"{alias}__pos")


def flatten_level(df: DataFrame, array_field: str, alias: str | None = None, outer: bool = False) -> DataFrame:
    """One row per element of ``array_field``, repeating the other columns.

    A row whose list is null or empty gives no row, unless ``outer``; then it
    gives one row with a null element.
    """
    alias = alias or array_field
    keep = [F.col(c) for c in df.columns if c != array_field]
    return _explode(df, F.col(array_field), alias, keep, outer)


def flatten(df: DataFrame, hierarchy: Hierarchy, outer: bool = False) -> DataFrame:
    """Flatten nested entities to the leaves: the hierarchy's columns, one row per leaf."""
    cur = df
    for i, lv in enumerate(hierarchy.levels[:-1]):
        child = hierarchy.levels[i + 1]
        elem = f"__{child.name}"
        cur = flatten_level(cur, lv.children, alias=elem, outer=outer)
        fields = list(child.columns) + ([child.children] if child.children else [])
        cur = cur.select(*[c for c in cur.columns if c != elem], *[F.col(elem)[f].alias(f) for f in fields])
    return cur.select(*hierarchy.all_columns())
