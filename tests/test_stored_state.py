"""Stores fed in parts: deliveries split over batches, lost stores, interrupted compaction."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy.operators.store import EntityStore
from canopy.plans import feed_jobs
from helpers import data_dir, spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def thirds(spark):
    """The feed in three parts, with the rows of every delivery dealt over them (input made for the test)."""
    feed = feed_jobs.deliveries(spark, data_dir("sf0.001"))
    part = F.pmod(F.xxhash64(*feed.columns), F.lit(3))
    return [feed.where(part == i) for i in range(3)]


def test_deliveries_in_parts_keep_every_row_in_any_order(spark):
    d = data_dir("sf0.001")
    want = spark_rows(feed_jobs.policy_upsert(spark, d))
    for order in ((0, 1, 2), (2, 0, 1, 2)):
        store = feed_jobs.seed_policy_store(spark, d, scratch() + "/store")
        for i in order:
            feed_jobs.merge_feed(store, thirds(spark)[i])
        assert spark_rows(feed_jobs.stored_policies(store)) == want


def test_compaction_counts_only_when_complete(spark):
    path = scratch() + "/store"
    store = EntityStore(spark, path, ["k"])
    store.seed(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    store.compact()
    os.remove(path + "/000001/entities/_SUCCESS")  # as if it had been stopped before its end
    assert store._folder().endswith("000000") and store.current().count() == 2
    store.compact()
    assert store._folder().endswith("000001") and store.current().count() == 2


def test_merge_compares_stamps_without_reading_entities(spark):
    d = data_dir("sf0.001")
    store = feed_jobs.seed_policy_store(spark, d, scratch() + "/store")
    plan = store.versions([3]).groupBy(*store.keys).agg(F.max(store._stamp()))._jdf.queryExecution().executedPlan().toString()
    assert "members" not in plan.split("ReadSchema")[1] and "key_bucket" in plan.split("PartitionFilters")[1]


def test_newest_versions_are_found_without_sorting_entities(spark):
    store = EntityStore(spark, scratch() + "/store", ["k"])
    store.seed(spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "z"), (None, "z")], "k string, payload string"))
    plan = store.latest()._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in plan.splitlines() if "Aggregate(" in step and "payload" in step] and "SortMergeJoin" not in plan
    assert spark_rows(store.current().select("k", "payload")) == {("a", "x"): 1, ("b", "y"): 1, (None, "z"): 1}


def test_large_buckets_are_written_by_several_tasks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.shuffle.partitions")}
    path = scratch() + "/store"
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20000")
        store = EntityStore(spark, path, ["k"], buckets=2)
        store.seed(spark.range(100_000).repartition(8).selectExpr("cast(id as string) k", "xxhash64(id) v"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = spark.read.parquet(path + "/000000/entities").inputFiles()
    tasks = {os.path.basename(f).split("-")[1] for f in files}  # part-<task>-...
    assert len(tasks) > 2 and store.current().count() == 100_000


def test_compaction_can_raise_the_number_of_buckets(spark):
    d = data_dir("sf0.001")
    want = spark_rows(feed_jobs.policy_upsert(spark, d))
    store = feed_jobs.seed_policy_store(spark, d, scratch() + "/store")
    first, *rest = thirds(spark)
    feed_jobs.merge_feed(store, first)
    store.compact(buckets=50)
    again = EntityStore(spark, store.path, store.keys)  # opened anew, it knows its buckets
    assert again.stored_buckets() == 50 and again.versions().select("key_bucket").distinct().count() > 16
    for part in rest:
        feed_jobs.merge_feed(again, part)
    assert spark_rows(feed_jobs.stored_policies(again)) == want
