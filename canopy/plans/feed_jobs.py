"""Delivery-feed jobs: deliveries applied to the enrollment snapshot, in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from canopy.operators.feed import FeedSpec, current_state, delivered_rows, distinct_deliveries, lag_seconds, late_deliveries as find_late, winners
from canopy.operators.store import STAMP_ID, EntityStore
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import EXTRACT_GROUP, rule_book, ruled_records, source_rows
from canopy.session import read_table, work_dir

FEED = FeedSpec(keys=E.POLICY_KEYS)
SOURCE = list(E.SOURCE_COLUMNS)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enrollment_deliveries")


def delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery: header fields, all rows, and distinct rows over the 24 enrollment columns.

    An id that is reused for another policy, sent time or kind is another delivery.
    """
    feed = deliveries(spark, data_dir)
    per_row = feed.groupBy(FEED.id, FEED.sent, FEED.kind, *SOURCE).agg(F.min(FEED.received).alias(FEED.received), F.count(F.lit(1)).alias("n"))
    found = per_row.groupBy(*FEED.delivery).agg(
        F.min(FEED.received).alias(FEED.received),
        F.sum("n").cast(LongType()).alias("rows_total"),
        F.count(F.lit(1)).cast(LongType()).alias("rows_distinct"),
    )
    return found.select(FEED.id, *FEED.header, "rows_total", "rows_distinct")


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries received after a newer-sent delivery of the same policy, and how late."""
    return find_late(deliveries(spark, data_dir), FEED)


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change kind: deliveries, approximate lag quantiles and the exact largest lag."""
    d = distinct_deliveries(deliveries(spark, data_dir), FEED).withColumn("lag", lag_seconds(FEED))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000)
    return d.groupBy(FEED.kind).agg(
        F.count(F.lit(1)).cast(LongType()).alias("deliveries"), q.alias("q"), F.max("lag").alias("max_lag")
    ).select(
        FEED.kind,
        "deliveries",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_lag",
    )


def policy_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows after the feed: the newest-sent delivery of a policy wins; TERM removes it."""
    feed = deliveries(spark, data_dir)
    return current_state(source_rows(spark, data_dir), feed, FEED, SOURCE)


def _nest_rows(rows: DataFrame) -> DataFrame:
    return E.nest_policies(E.conform_source(rows))


def _summary(entities: DataFrame, last_id) -> DataFrame:
    return entities.select(
        *E.POLICY_KEYS,
        F.size("members").cast(IntegerType()).alias("members"),
        F.aggregate("members", F.lit(0), lambda acc, m: acc + F.size(m["coverages"])).cast(IntegerType()).alias("coverages"),
        last_id.cast(LongType()).alias("last_delivery_id"),
    )


def seed_policy_store(spark: SparkSession, data_dir: str, path: str) -> EntityStore:
    """Seed a stored table of nested policies from the snapshot."""
    store = EntityStore(spark, path, E.POLICY_KEYS)
    store.seed(_nest_rows(source_rows(spark, data_dir)))
    return store


def merge_feed(store: EntityStore, feed: DataFrame) -> None:
    """Merge a batch of deliveries into the stored policies (insert, replace, delete by key)."""
    store.merge(feed, FEED, _nest_rows)


def stored_policies(store: EntityStore) -> DataFrame:
    """One row per stored policy: member and coverage counts and its winning delivery."""
    return _summary(store.current(), F.col(STAMP_ID))


def policy_upsert(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Seed the policy store from the snapshot, merge the whole feed, and summarise the store."""
    store = seed_policy_store(spark, data_dir, store_path or work_dir(spark, "policy-store"))
    merge_feed(store, deliveries(spark, data_dir))
    return stored_policies(store)


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows only for policies whose winning delivery is FULL (their delivered rows)."""
    rows = delivered_rows(deliveries(spark, data_dir), FEED, SOURCE).select(*SOURCE)
    return E.extract_rows(ruled_records(rows, rule_book(spark, data_dir)))


def terminated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of policies whose winning delivery is TERM (the side output of the incremental extract)."""
    w = winners(deliveries(spark, data_dir), FEED)
    return w.where(F.col("win_kind") == FEED.term).select(*E.POLICY_KEYS, F.col("win_id").alias(FEED.id))


def write_incremental_extract(spark: SparkSession, data_dir: str, output_dir: str, terminated_dir: str) -> None:
    """Write the changed policies' extract rows and, separately, the terminated policy keys."""
    from canopy.sinks import write_delimited

    write_delimited(incremental_extract(spark, data_dir), output_dir)
    terminated_policies(spark, data_dir).write.mode("overwrite").parquet(terminated_dir)


def extract_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows the feed added and removed, as counted multisets.

    Only policies the feed touches can change, and a policy's extract depends
    on its own rows alone, so only those policies are extracted: their rows
    before the feed (tagged -1) and after it (tagged +1) are nested together,
    with the tag as part of the entity key, and run through the rules once.
    The difference is one signed count per distinct extract row.
    """
    from canopy.operators.mapping import OutCol

    feed = deliveries(spark, data_dir)
    snapshot = source_rows(spark, data_dir)
    best = winners(feed, FEED)
    touched = best.select(*E.POLICY_KEYS)
    before = snapshot.join(touched, list(E.POLICY_KEYS), "left_semi").select(F.lit(-1).alias("__side"), *SOURCE)
    after = delivered_rows(feed, FEED, SOURCE, best).select(F.lit(1).alias("__side"), *SOURCE)
    records = E.records_per_delivery(before.unionByName(after), "__side")
    rules = E.rules_from_table(rule_book(spark, data_dir), records)
    ruled = E.apply_rules(records, rules, EXTRACT_GROUP)
    rows = E.leaf_columns(ruled, [OutCol("__side", "policy", "__side")] + E.EXTRACT_LAYOUT)
    counted = rows.groupBy(*E.EXTRACT_COLUMNS).agg(F.sum("__side").alias("__d"))
    changed = counted.where(F.col("__d") != 0)
    return changed.select(
        *E.EXTRACT_COLUMNS,
        F.when(F.col("__d") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("__d")).cast(LongType()).alias("copies"),
    )
