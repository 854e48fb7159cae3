"""Periods of whole days or months: joined into continuous spans, and counted over time.

Periods are pairs of integers, the first and the last unit that they cover.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def continuous_spans(periods: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """Join periods of equal ``keys`` that overlap or adjoin: ``keys``, ``first``, ``last`` and the number of ``periods``.

    Null keys are equal. All windows use one order, so rows are shuffled and sorted once
    and no table of spans is held in memory.
    """
    order = Window.partitionBy(*keys).orderBy(first, last)
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = periods.select(
        *keys,
        first,
        F.max(last).over(before).alias("__covered"),
        F.row_number().over(order).alias("__row"),
        F.max(last).over(whole).alias("__end"),
        F.count(F.lit(1)).over(whole).alias("__rows"),
    )
    # A span ends with what was covered before the next one begins.
    begins = seen.where(~F.coalesce(F.col(first) <= F.col("__covered") + 1, F.lit(False)))
    following = Window.partitionBy(*keys).orderBy(first)
    return begins.select(
        *keys,
        first,
        F.coalesce(F.lead("__covered").over(following), "__end").alias(last),
        (F.coalesce(F.lead("__row").over(following), F.col("__rows") + 1) - F.col("__row")).alias("periods"),
    )


def covered_counts(spans: DataFrame, keys: Sequence[str], first: str, last: str, unit: str, count: str) -> DataFrame:
    """How many spans of equal ``keys`` cover each unit, where any does.

    Every span counts up where it begins and down after it ends. These changes are
    summed before the shuffle, so a key with very many spans has only one row a unit.
    """
    change = F.array(F.struct(F.col(first).alias("__at"), F.lit(1).alias("__by")), F.struct((F.col(last) + 1).alias("__at"), F.lit(-1).alias("__by")))
    changes = spans.select(*keys, F.inline(change)).groupBy(*keys, "__at").agg(F.sum("__by").alias("__by"))
    order = Window.partitionBy(*keys).orderBy("__at")
    levels = changes.select(*keys, "__at", F.lead("__at").over(order).alias("__next"), F.sum("__by").over(order).alias(count))
    return levels.where(F.col(count) > 0).select(*keys, F.explode(F.sequence(F.col("__at"), F.col("__next") - 1)).alias(unit), count)


def overlaps(periods: DataFrame, keys: Sequence[str], member: str, first: str, last: str) -> DataFrame:
    """Where several members cover the same units: ``keys``, ``first``, ``last`` and their sorted ``members``.

    A new row begins wherever the set changes. Null keys are equal. Units between
    two neighbouring changes form a stretch; those with two members or more are
    numbered, and each span is dealt to the numbers between its first and last unit.
    So there are as many rows in between as members in the result, and no pairs.
    Spans that overlap no other are left out before all that.
    """
    spans = continuous_spans(periods, [*keys, member], first, last).select(F.struct(*keys).alias("__key"), member, first, last)
    by_start = Window.partitionBy("__key").orderBy(first)
    reached = F.max(last).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumns({"__reached": reached, "__next": F.lead(first).over(by_start)}).where(f"__reached >= {first} OR __next <= {last}").drop("__reached", "__next")
    change = F.array(F.struct(F.col(first).alias("__at"), F.lit(1).alias("__by")), F.struct((F.col(last) + 1).alias("__at"), F.lit(-1).alias("__by")))
    changes = spans.select("__key", F.inline(change)).groupBy("__key", "__at").agg(F.sum("__by").alias("__by"))
    order = Window.partitionBy("__key").orderBy("__at")
    stretches = changes.select("__key", "__at", (F.lead("__at").over(order) - 1).alias("__until"), (F.sum("__by").over(order) > 1).alias("__shared"))
    stretches = stretches.withColumn("__number", F.sum(F.col("__shared").cast("long")).over(order))
    # A shared stretch that begins where a span does belongs to it; one that begins where it has ended doesn't.
    begins = stretches.select("__key", F.col("__at").alias(first), (F.col("__number") - F.col("__shared").cast("long") + 1).alias("__from"))
    ends = stretches.select("__key", (F.col("__at") - 1).alias(last), (F.col("__number") - F.col("__shared").cast("long")).alias("__to"))
    dealt = spans.join(begins, ["__key", first]).join(ends, ["__key", last]).where("__from <= __to")
    sets = dealt.select("__key", member, F.explode(F.sequence("__from", "__to")).alias("__number")).groupBy("__key", "__number").agg(F.sort_array(F.collect_set(member)).alias("members"))
    found = stretches.where("__shared").join(sets, ["__key", "__number"])
    return found.select("__key.*", F.col("__at").alias(first), F.col("__until").alias(last), "members")
