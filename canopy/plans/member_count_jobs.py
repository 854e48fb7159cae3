"""How many distinct members the feed delivered over any range of days, from one stored sketch a day."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.plans.feed_jobs import FEED, deliveries
from canopy.session import path_exists, work_dir

#: Lengths of the ranges that are reported.
RANGES = (1, 7, 30, 90)

#: A sketch has 2**SKETCH_BITS registers; its standard error is about 0.8 % at 14.
SKETCH_BITS = 14


def add_days(feed: DataFrame, path: str) -> None:
    """Store the sketches of the days in ``feed`` that ``path`` doesn't have yet; ``feed`` must hold those days whole.

    Rows belong to the UTC day on which they were received. Days stored earlier are
    neither read from the feed again nor written.
    """
    spark = feed.sparkSession
    rows = feed.withColumn("day", F.floor(F.unix_seconds(F.col(FEED.received).cast("timestamp")) / 86400).cast("int"))
    if path_exists(spark, path):
        known = spark.read.parquet(path).select("day")
        rows = rows.join(F.broadcast(known), "day", "left_anti")  # one row a day
    member = F.when(F.col("mbr_nbr").isNotNull(), F.to_json(F.struct(*FEED.keys, "mbr_nbr")))
    rows.groupBy("day").agg(F.hll_sketch_agg(member, SKETCH_BITS).alias("members")).write.mode("append").parquet(path)


def members_in_ranges(days: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """The estimate for the range of each length that ends on each stored day.

    Every day's sketch goes to the ranges that hold it, so that sketches are merged by
    range; the work depends on the number of days, not on the members.
    """
    ends = days.select(F.col("day").alias("last_day"))
    spans = ends.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    held = spans.select("*", F.explode(F.sequence(F.col("last_day") - F.col("days") + 1, F.col("last_day"))).alias("day")).join(days, "day")
    merged = held.groupBy("last_day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members_approx"))
    return merged.select(
        F.date_from_unix_date("last_day").alias("last_day"),
        "days",
        F.date_from_unix_date(F.col("last_day") - F.col("days") + 1).alias("first_day"),
        "members_approx",
    )


def distinct_members_any_range(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Approximate distinct members delivered in the 1, 7, 30 and 90 days up to each day; a given ``store`` only gets new days."""
    store = store or work_dir(spark, "daily-members")
    add_days(deliveries(spark, data_dir), store)
    return members_in_ranges(spark.read.parquet(store), RANGES)
