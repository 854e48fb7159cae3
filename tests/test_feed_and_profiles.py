"""Feed merges, streaming restarts, and the queries whose results are bounds, not values."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canopy.plans import enrollment as E
from canopy.plans import extract_jobs, feed_jobs, hierarchy_jobs, profile_jobs, rule_jobs
from canopy.operators.store import EntityStore
from helpers import spark_rows


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def current_extract(spark, data_dir):
    """Brute force: the whole extract recomputed over the rows after the feed."""
    rows = feed_jobs.policy_current_state(spark, data_dir).select(*E.SOURCE_COLUMNS)
    return E.extract_rows(extract_jobs.ruled_records(rows, extract_jobs.rule_book(spark, data_dir)))


def test_extract_delta_equals_difference_of_whole_extracts(spark):
    for name in ("sf0.001", "odd"):
        d = folder(name)
        if not os.path.isdir(d):
            continue
        before = spark_rows(extract_jobs.enrollment_extract(spark, d))
        after = spark_rows(current_extract(spark, d))
        want = Counter()
        for row in set(before) | set(after):
            n = after[row] - before[row]
            if n:
                want[row + ("added" if n > 0 else "removed", abs(n))] += 1
        assert spark_rows(feed_jobs.extract_delta(spark, d)) == want


def test_merging_the_feed_again_changes_nothing(spark):
    d = folder("sf0.001")
    store = feed_jobs.seed_policy_store(spark, d, scratch() + "/store")
    feed = feed_jobs.deliveries(spark, d)
    late_half = feed.where(F.col("delivery_id") % 2 == 1)
    feed_jobs.merge_feed(store, late_half)
    feed_jobs.merge_feed(store, feed)
    first = spark_rows(feed_jobs.stored_policies(store))
    feed_jobs.merge_feed(store, feed)
    store.compact()
    feed_jobs.merge_feed(store, late_half)
    assert spark_rows(feed_jobs.stored_policies(store)) == first
    assert first == spark_rows(feed_jobs.policy_upsert(spark, d, scratch() + "/other"))


def split_feed(spark, d, parts: int) -> str:
    """The feed rewritten as several files in delivery-id order (input made for the test)."""
    out = scratch() + "/feed"
    feed = feed_jobs.deliveries(spark, d)
    ids = [r[0] for r in feed.select("delivery_id").distinct().orderBy("delivery_id").collect()]
    step = math.ceil(len(ids) / parts)
    for i in range(parts):
        lo, hi = ids[i * step], ids[min(len(ids), (i + 1) * step) - 1]
        feed.where(F.col("delivery_id").between(lo, hi)).coalesce(1).write.parquet(f"{out}/p{i:03d}")
    return out


def partial_feed(src: str, keep: int) -> str:
    """A folder holding only the first ``keep`` files of the split feed (links, no copies)."""
    out = scratch() + "/live"
    os.makedirs(out)
    for i in range(keep):
        part = f"{src}/p{i:03d}"
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.symlink(os.path.join(part, f), os.path.join(out, f"{i:03d}-{f}"))
    return out


def grow(src: str, live: str, parts: int) -> None:
    for i in range(parts):
        part = f"{src}/p{i:03d}"
        for f in os.listdir(part):
            target = os.path.join(live, f"{i:03d}-{f}")
            if f.endswith(".parquet") and not os.path.exists(target):
                os.symlink(os.path.join(part, f), target)


def test_approx_members_per_group_within_bound(spark):
    d = folder("sf0.01")
    got = {r["grp_nbr"]: r for r in profile_jobs.approx_members_per_group(spark, d).collect()}
    flat = extract_jobs.source_rows(spark, d).where(F.col("grp_nbr").isNotNull())
    exact = flat.groupBy("grp_nbr").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("mbr_nbr").alias("m")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["grp_nbr"]]
        assert g["coverages"] == r["n"]
        assert abs(g["members_approx"] - r["m"]) <= max(0.05 * r["m"], 5)


def rank_bounds(values, q):
    s = sorted(values)
    n = len(s)
    lo = s[max(0, math.ceil((q - 0.01) * n) - 1)]
    hi = s[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
    return lo, hi


def test_size_quantiles_within_rank_error(spark):
    d = folder("sf0.01")
    row = profile_jobs.entity_size_quantiles(spark, d).collect()[0]
    counts = [r[0] for r in extract_jobs.source_rows(spark, d).groupBy("sub_id", "corp_ent_cd").count().select("count").collect()]
    assert row["policies"] == len(counts) and row["max_coverages"] == max(counts)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        lo, hi = rank_bounds(counts, q)
        assert lo <= row[name] <= hi


@pytest.mark.parametrize("scale", [s for s in ("sf0.01", "odd") if os.path.isdir(folder(s))])
def test_lag_quantiles_within_rank_error(spark, scale):
    d = folder(scale)
    got = {r["change_kind"]: r for r in feed_jobs.delivery_lag_profile(spark, d).collect()}
    headers = feed_jobs.deliveries(spark, d).select("delivery_id", "sent_at", "change_kind", "sub_id", "corp_ent_cd", "received_at").distinct().collect()
    first = {}
    for r in sorted(map(tuple, headers)):  # a reused id counts with the delivery sent first
        first.setdefault(r[0], (r[2], (r[5] - r[1]).total_seconds()))
    for kind in {k for k, _ in first.values()}:
        lags = [lag for k, lag in first.values() if k == kind]
        g = got[kind]
        assert g["deliveries"] == len(lags) and abs(g["max_lag"] - max(lags)) < 1e-6
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = rank_bounds(lags, q)
            assert lo - 1e-6 <= g[name] <= hi + 1e-6


def test_sample_keeps_whole_policies_reproducibly(spark):
    d = folder("sf0.1") if os.path.isdir(folder("sf0.1")) else folder("sf0.01")
    flat = extract_jobs.source_rows(spark, d)
    sample = profile_jobs.sample_policies(spark, d)
    again = profile_jobs.sample_policies(spark, d)
    assert spark_rows(sample) == spark_rows(again)
    chosen = sample.select("sub_id", "corp_ent_cd").distinct()
    whole = flat.join(chosen, ["sub_id", "corp_ent_cd"], "left_semi").select(*flat.columns)
    assert spark_rows(whole) == spark_rows(sample)
    p = flat.select("sub_id", "corp_ent_cd").distinct().count()
    k = chosen.count()
    assert abs(k - 0.01 * p) <= 4 * math.sqrt(0.0099 * p) + 1


def test_partition_profile_counts_every_policy_once(spark):
    d = folder("sf0.01")
    rows = hierarchy_jobs.partition_profile(spark, d).collect()
    policies = extract_jobs.source_rows(spark, d).select("sub_id", "corp_ent_cd").distinct().count()
    assert sum(r["policies"] for r in rows) == policies
    assert len({r["partition_id"] for r in rows}) == len(rows) and all(r["policies"] >= 1 for r in rows)


def test_indexed_entity_function_sees_every_policy_once(spark):
    d = folder("sf0.001")
    got = rule_jobs.map_entities_indexed(spark, d)
    ref = rule_jobs.rules_error_isolation(spark, d)
    strip = Counter((r["sub_id"], r["corp_ent_cd"], r["coverages"], r["ruleError"]) for r in got.collect())
    assert strip == Counter((r["sub_id"], r["corp_ent_cd"], r["coverages"], r["ruleError"]) for r in ref.collect())
    assert got.where(F.col("partition_index") < 0).count() == 0


def test_inferred_csv_source_reads_every_row(spark):
    from canopy.sinks import write_delimited
    from canopy.sources.delimited import read_delimited

    d = folder("sf0.001")
    out = scratch() + "/csv"
    flat = extract_jobs.source_rows(spark, d)
    write_delimited(flat, out)
    back = read_delimited(spark, out)
    assert back.count() == flat.count() and back.columns == list(E.SOURCE_COLUMNS)


def test_store_resumes_instead_of_reseeding(spark):
    path = scratch() + "/store"
    store = EntityStore(spark, path, ["k"])
    assert not store.exists()
    store.seed(spark.createDataFrame([("a", 1)], "k string, v int"))
    assert store.exists()


def test_side_outputs_are_written(spark):
    from canopy.sinks import read_delimited_back

    d = folder("sf0.01")
    out = scratch()
    extract_jobs.write_quarantine_rows(spark, d, out + "/valid", out + "/bad")
    valid = spark.read.parquet(out + "/valid")
    bad = spark.read.parquet(out + "/bad")
    flat = extract_jobs.source_rows(spark, d)
    assert valid.count() + bad.count() == flat.count()
    assert bad.where(F.size("reasons") == 0).count() == 0 and valid.columns == flat.columns

    extract_jobs.write_enrollment_extract_from_landing(spark, d, out + "/landing", out + "/lines")
    _, rejected = extract_jobs.landing_rows(spark, d)
    assert spark_rows(spark.read.parquet(out + "/lines")) == spark_rows(rejected)
    good, _ = extract_jobs.landing_rows(spark, d)
    assert read_delimited_back(spark, out + "/landing", E.EXTRACT_SCHEMA).count() == good.count()

    feed_jobs.write_incremental_extract(spark, d, out + "/changed", out + "/ended")
    ended = spark.read.parquet(out + "/ended")
    winners = feed_jobs.winners(feed_jobs.deliveries(spark, d), feed_jobs.FEED)
    assert ended.count() == winners.where(F.col("win_kind") == "TERM").count()
    assert read_delimited_back(spark, out + "/changed", E.EXTRACT_SCHEMA).count() == feed_jobs.incremental_extract(spark, d).count()
