"""Data-quality operators used before and around the rules.

All of them are plain DataFrame transformations: no row reaches the driver
except where a small, bounded result is the point (the first n keys).
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the named columns by a default cast to the column's own type.

    On a text column the default is written as text (0.0 becomes '0.0');
    empty or blank strings are not null and stay as they are.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(types[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def quarantine(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reasons`` (the codes of failed checks, in check order) and ``valid``."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    reasons = F.filter(codes, lambda x: x.isNotNull())
    return df.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def first_keys(df: DataFrame, keys: Sequence[str], n: int, extra: Iterable[Column] = ()) -> DataFrame:
    """The first ``n`` distinct keys in ascending order, with a 1-based position.

    Spark plans ``orderBy().limit(n)`` as a top-n per partition plus a merge,
    so no full sort happens; the numbering runs over those n rows only.
    """
    top = df.groupBy(*keys).agg(*extra).orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    order = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return top.withColumn("position", F.row_number().over(order))


def nth_key(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The n-th distinct key in ascending order (1-based): zero or one row."""
    if n < 1:
        raise ValueError("n must be at least 1")
    ordered = df.select(*keys).distinct().orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return ordered.offset(n - 1).limit(1)


def rows_of_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys_df`` (a result of bounded size, broadcast)."""
    cond = [df[k].eqNullSafe(keys_df[k]) for k in keys]
    return df.join(F.broadcast(keys_df), cond, "left_semi")


def distinct_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` equal to no row of ``right`` (nulls equal, byte-exact).

    Both sides are tagged and grouped on all columns in one aggregation:
    repeated rows collapse in the map-side partial aggregation, and a single
    shuffle replaces two de-duplications and a join.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(True).alias("__l"), F.lit(False).alias("__r")).unionByName(
        right.select(*cols, F.lit(False).alias("__l"), F.lit(True).alias("__r"))
    )
    grouped = tagged.groupBy(*cols).agg(F.max("__l").alias("__l"), F.max("__r").alias("__r"))
    return grouped.where(F.col("__l") & ~F.col("__r")).select(*cols)


def sample_keys(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep whole groups: each key is chosen independently with probability ``fraction``.

    The choice is a hash of the seed and the key, so the same seed and input
    give the same sample, every row of a chosen key comes along, and no
    shuffle is needed.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(scale))
    return df.where(h < F.lit(int(round(fraction * scale))))
