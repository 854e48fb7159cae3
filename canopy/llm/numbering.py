"""Gapless positions inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, spread: list[str], order: list[Column], name: str, groups: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the row's position, from 0, among the rows of its ``group``.

    Rows follow each other by the ``spread`` columns, then ``order``. Only rows
    equal in group and spread are numbered in one task; the counts of what stands
    before them are added after. ``rows`` is computed twice and must be repeatable.
    ``groups`` has more columns for each group, which come with the counts. Null is
    a group of its own.
    """
    # One struct, never null itself: the counts are joined where the numbering left the rows, which so are moved once.
    rows = rows.withColumn("_at", F.struct(group, *spread))
    before = Window.partitionBy(f"_at.{group}").orderBy(*(f"_at.{k}" for k in spread)).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_at").agg(F.count("*").alias("_n")).select("_at", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if groups is not None:
        counts = counts.join(groups, F.col(f"_at.{group}").eqNullSafe(groups[group])).drop(groups[group])
    own = rows.withColumn("_own", F.row_number().over(Window.partitionBy("_at").orderBy(*order)) - 1)
    return own.join(counts, "_at").withColumn(name, F.col("_own") + F.col("_before")).drop("_at", "_own", "_before")
