"""Mixing sources to target weights by systematic sampling.

A source's target over its size is the number of copies expected of each of its
documents. These are summed up along the source, one random offset is added, and
a document is taken once for every whole number that its share of the sum
crosses. Documents follow each other by size, so that long and short ones are
taken in proportion and the words taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.numbering import numbered

#: Documents of one source and about one size are numbered in parts: one for so many rows of the table, but not fewer than this.
PART_ROWS, LEAST_PARTS = 1_000_000, 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words of each source, from one row a source with ``source`` and ``source_size``.

    Sources in order of code points, null last, weigh ``weights``, repeating, and
    share ``share`` times all words. None gets over ``most`` times its own; what
    it leaves goes to the others by weight. That is the level at which every
    source gets its weight times the level or its own limit, whichever is less.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    found = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full_before) / weight_left
    found = found.withColumn("level", level)
    reached = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return found.withColumn("reached", reached).select("source", "source_size", F.coalesce(F.least("limit", F.col("reached") * F.col("weight")), "limit").alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7, source: str = "source", text: str = "text", key: str = "doc_id", keep: Sequence[str] = ("*",)) -> DataFrame:
    """How often the mix takes every row: ``row`` (the columns ``keep`` of ``docs``), ``size``, ``source_size``, ``target`` and ``copies``.

    Size is the number of words. Null sources form a source of their own; null
    and empty texts have no words and are taken as often as others of their
    source, but a source without any words is not taken. Repeated rows are taken
    each for itself. Reruns over the same table take the same rows. There is one
    row a source in the window that sets the targets.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    parts = max(LEAST_PARTS, docs.count() // PART_ROWS)
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source).alias("source"), size.alias("size"), F.xxhash64(key, text).alias("hash"))
    rows = rows.withColumns({"class": F.floor(F.log2(F.col("size") + 1) * 4), "part": F.pmod("hash", F.lit(parts))})
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.select("source", "source_size", "target", offset.alias("offset"), each.alias("each"))
    placed = numbered(rows, "source", ["class", "part"], [F.col("size"), F.col("hash")], "place", targets)
    crossed = F.floor((F.col("place") + 1) * F.col("each") + F.col("offset")) - F.floor(F.col("place") * F.col("each") + F.col("offset"))
    return placed.select("row", "size", "source_size", "target", crossed.cast("long").alias("copies"))
