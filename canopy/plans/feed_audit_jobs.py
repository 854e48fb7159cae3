"""Audit of the delivery feed: what each day's deliveries changed in the extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.operators.mapping import OutCol
from canopy.operators.periods import continuous_spans
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import EXTRACT_GROUP, rule_book, source_rows
from canopy.plans.feed_jobs import FEED, SOURCE, deliveries
from canopy.plans.period_jobs import COMPONENT, covered_days

POLICY = list(E.POLICY_KEYS)

#: Stands for the snapshot where a policy's content is named by the day since which it holds.
SNAPSHOT = -(1 << 31)

#: Stands for the last day of what still holds after the whole feed.
FOREVER = (1 << 31) - 2


def policy_days(feed: DataFrame) -> DataFrame:
    """One row per policy and day on which it got deliveries: ``day``, ``winner`` and the content ``before`` and ``after`` it.

    Days are numbers from 1970-01-01 (UTC). ``winner`` is the newest-sent delivery
    received so far; a policy's content is named by the day on which its delivery won.
    """
    day = F.floor(F.unix_seconds(F.min(FEED.received).cast("timestamp")) / 86400).cast("int")
    received = feed.groupBy(*POLICY, FEED.id, FEED.sent, FEED.kind).agg(day.alias("day"))
    best = received.groupBy(*POLICY, "day").agg(F.max(F.struct(FEED.sent, FEED.id, FEED.kind)).alias("best"))
    history = Window.partitionBy(*POLICY).orderBy("day")
    days = best.withColumn("winner", F.max("best").over(history)).withColumn("earlier", F.lag("winner").over(history))
    won = F.when(F.col("earlier").isNull() | (F.col("earlier") < F.col("winner")), F.col("day"))
    days = days.withColumn("won", won).withColumn("after", F.max("won").over(history))
    return days.select(*POLICY, "day", "winner", F.coalesce(F.lag("after").over(history), F.lit(SNAPSHOT)).alias("before"), "after")


def delivered_contents(feed: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of every delivery that won on some day, with that day as ``content`` (see ``policy_days``)."""
    winners = days.where("day = after").select(*POLICY, "winner.*", F.col("after").alias("content")).where(F.col(FEED.kind) == FEED.full)
    return feed.join(winners, [*POLICY, FEED.id, FEED.sent, FEED.kind]).select("content", *SOURCE).distinct()


def extract_by_delivery_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every policy delivered on a day, its distinct extract rows with their copies before and after that day.

    Only policies in the feed are extracted, each of their contents once, however
    many days it holds.
    """
    feed = deliveries(spark, data_dir)
    days = policy_days(feed)
    snapshot = source_rows(spark, data_dir).join(days.select(*POLICY), POLICY, "left_semi").select(F.lit(SNAPSHOT).alias("content"), *SOURCE)

    records = E.records_per_delivery(snapshot.unionByName(delivered_contents(feed, days)), "content")
    ruled = E.apply_rules(records, E.rules_from_table(rule_book(spark, data_dir), records), EXTRACT_GROUP)
    key = [OutCol("content", "policy", "content"), OutCol("sub_id", "policy", "subscriberID"), OutCol("corp_ent_cd", "policy", "corporationEntityCode")]
    rows = E.leaf_columns(ruled, key + E.EXTRACT_LAYOUT)

    sides = F.array(
        F.struct(F.col("before").alias("content"), F.lit(1).alias("is_before"), F.lit(0).alias("is_after")),
        F.struct(F.col("after").alias("content"), F.lit(0).alias("is_before"), F.lit(1).alias("is_after")),
    )
    held = days.select(*POLICY, "day", F.inline(sides)).join(rows, [*POLICY, "content"])
    counted = held.groupBy("day", *POLICY, *E.EXTRACT_COLUMNS).agg(F.sum("is_before").alias("copies_before"), F.sum("is_after").alias("copies_after"))
    return counted.select(F.date_from_unix_date("day").alias("received_date"), *POLICY, *E.EXTRACT_COLUMNS, "copies_before", "copies_after")


def _values(*columns: str) -> Column:
    """The distinct combinations of the columns in a group, nulls included, in an order that makes equal sets equal."""
    return F.array_sort(F.collect_set(F.struct(*columns)))


def member_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members that each day's deliveries added to a policy, removed from it or changed, with the changed fields.

    A member is a member number within a policy; rows without one are left out.
    Fields are compared as sets of values over the member's rows, so neither
    repeated rows nor their order make a change. Each content of a policy is
    summed up once, however many days it is compared on.
    """
    feed = deliveries(spark, data_dir)
    days = policy_days(feed)
    changed = days.where("before <> after").select(*POLICY, "day", "before", "after")
    snapshot = source_rows(spark, data_dir).join(changed.select(*POLICY), POLICY, "left_semi").select(F.lit(SNAPSHOT).alias("content"), *SOURCE)
    rows = snapshot.unionByName(delivered_contents(feed, days)).where("mbr_nbr is not null")

    fields = {c: _values(c) for c in SOURCE if c in E.MEMBER_COLUMNS and c != "mbr_nbr"} | {"coverages": _values(*E.COVERAGE_COLUMNS)}
    members = rows.groupBy(*POLICY, "content", "mbr_nbr").agg(F.struct(*(v.alias(c) for c, v in fields.items())).alias("held"))

    sides = F.inline(F.array(*(F.struct(F.col(c).alias("content"), F.lit(c).alias("side")) for c in ("before", "after"))))
    compared = changed.select(*POLICY, "day", sides).join(members, [*POLICY, "content"]).groupBy("day", *POLICY, "mbr_nbr")
    compared = compared.agg(*(F.first(F.when(F.col("side") == c, F.col("held")), ignorenulls=True).alias(c) for c in ("before", "after")))

    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    differing = F.array_compact(F.array(*(F.when(both & (F.col("before")[c] != F.col("after")[c]), F.lit(c)) for c in fields)))
    change = F.when(both, "changed").when(F.col("after").isNotNull(), "added").otherwise("removed")
    found = compared.select(F.date_from_unix_date("day").alias("received_date"), *POLICY, "mbr_nbr", change.alias("change"), differing.alias("changed_fields"))
    return found.where((F.col("change") != "changed") | (F.size("changed_fields") > 0))


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coverage span that was ever known, and the days from and to which it was.

    A policy's content holds from the day its delivery won until the next one does.
    The spans of each content are found once; equal spans of contents that follow
    each other are joined, so a delivery that leaves a span alone doesn't cut it.
    """
    feed = deliveries(spark, data_dir)
    days = policy_days(feed)
    snapshot = source_rows(spark, data_dir).select(F.lit(SNAPSHOT).alias("content"), *SOURCE)
    rows = covered_days(snapshot.unionByName(delivered_contents(feed, days)), "content")
    spans = continuous_spans(rows, ["content", *COMPONENT], "first", "last")

    changes = days.where("day = after").select(*POLICY, F.col("after").alias("content")).unionByName(days.select(*POLICY, F.lit(SNAPSHOT).alias("content")).distinct())
    until = F.lead("content").over(Window.partitionBy(*POLICY).orderBy("content")) - 1
    held = changes.withColumn("until", F.coalesce(until, F.lit(FOREVER)))
    known = spans.join(held, [*POLICY, "content"], "left").withColumn("until", F.coalesce("until", F.lit(FOREVER)))  # without deliveries: the snapshot, for good
    runs = continuous_spans(known.select(*COMPONENT, "first", "last", "content", "until"), [*COMPONENT, "first", "last"], "content", "until")
    return runs.select(
        *COMPONENT,
        F.date_from_unix_date("first").alias("span_start"),
        F.date_from_unix_date("last").alias("span_end"),
        F.when(F.col("content") != SNAPSHOT, F.date_from_unix_date("content")).alias("known_from"),
        F.when(F.col("until") != FOREVER, F.date_from_unix_date("until")).alias("known_to"),
    )
