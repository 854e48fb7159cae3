"""Mistyped people and damaged extracts, all made up for the tests, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from canopy.operators.linking import components, one_error_links, unharmed_parts
from canopy.plans import copy_check_jobs, identity_jobs
from helpers import data_dir


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) < 2 or (len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_same_person_equals_comparing_all_names(spark):
    draw = random.Random(8)
    rows = [(f"{draw.randint(0, 400):03d}", "".join(draw.choice("aabÉé ") for _ in range(draw.randint(0, 5))), draw.choice(["Jo", "jo", "J o", "Oj", ""]), draw.choice(["2001-01-01", "2002-02-02", "2003-03-03"])) for _ in range(260)]
    rows += [(f"c{i}", "x" * i, "chain", "1999-09-09") for i in range(40)] + rows[:20]  # each one letter longer than the one before
    records = sorted(set(rows))
    names = [(r[2].replace(" ", "").lower() + " " + r[1].replace(" ", "").lower(), r) for r in records]
    parent = list(range(len(names)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (a, r) in enumerate(names):
        for j in range(i):
            if r[3] == names[j][1][3] and one_error(a, names[j][0]):
                parent[root(i)] = root(j)
    people = defaultdict(list)
    for i, (_, r) in enumerate(names):
        people[root(i)].append(r)
    want = Counter((p[0][3], tuple(sorted({r[0] for r in p})), len(p)) for p in people.values() if len({r[0] for r in p}) > 1)
    table = spark.createDataFrame(rows, "mbr_nbr string, lst_nm string, fst_nm string, dob string")
    assert Counter((r["dob"], tuple(r["mbr_nbrs"]), r["records"]) for r in identity_jobs.same_person(table).collect()) == want


def test_links_and_components_do_not_depend_on_how_full_a_block_is(spark):
    draw = random.Random(3)
    names = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(0, 7))) for _ in range(300)})
    table = spark.createDataFrame([("d", n) for n in names], "dob string, name string")
    want = {(a, b) for a in names for b in names if a < b and one_error(a, b)}
    for crowd in (2, 1000):
        links = one_error_links(table, "dob", "name", crowd)
        assert {(r["a"], r["b"]) for r in links.collect()} == want
    at_once, in_rounds = ({tuple(r) for r in components(links, "dob", together).collect()} for together in (10**6, 1))
    assert at_once == in_rounds and len(at_once) == len({x for pair in want for x in pair})


def test_a_name_is_written_at_most_four_times(spark):
    table = spark.createDataFrame([("d", "x" * n) for n in range(60)], "dob string, name string")
    assert table.select(F.max(F.size(unharmed_parts(F.col("name"))))).first()[0] <= 4
    plan = one_error_links(table, "dob", "name")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the parts, and the links found


def test_identities_need_all_fields_and_a_real_date(spark):
    rows = [("1", "a", "b", "2000-02-29"), ("1", "a", "b", "2000-02-29"), ("2", "a", "b", "2000-02-30"), ("3", None, "b", "2000-02-29"), (None, "a", "b", "2000-02-29")]
    table = spark.createDataFrame(rows, "mbr_nbr string, lst_nm string, fst_nm string, dob string")
    assert identity_jobs.member_identities(table).collect() == [rows[0]] and identity_jobs.same_person(table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("extracts")
    rows = copy_check_jobs.policy_extract(spark, data_dir("sf0.001")).cache()
    first = rows.orderBy("sub_id").select("sub_id").first()[0]
    extra = rows.where(F.col("sub_id") == first).limit(1)
    changed = rows.where(F.col("sub_id") != first).unionByName(extra.withColumn("sub_id", F.lit("only here"))).unionByName(extra.withColumn("sub_id", F.lit("only here")))
    for name, found in (("a", rows), ("same", rows.repartition(5, "grpID")), ("b", changed)):
        copy_check_jobs.store_extract(found, f"{root}/{name}", 64)
    return str(root), first, rows.where(F.col("sub_id") == first).count()


def test_differences_are_found_in_both_directions(spark, extracts):
    root, lost, count = extracts
    for a, b, at in (("a", "b", 2), ("b", "a", 3)):
        got = {r["sub_id"]: tuple(r)[2:] for r in copy_check_jobs.compare_extracts(spark, f"{root}/{a}", f"{root}/{b}").collect()}
        assert got == ({lost: (count, 0), "only here": (0, 2)} if at == 2 else {lost: (0, count), "only here": (2, 0)})


def test_equal_parts_are_not_read_again(spark, extracts):
    root, *_ = extracts
    assert copy_check_jobs.compare_extracts(spark, f"{root}/a", f"{root}/same").count() == 0
    assert copy_check_jobs.differing_ranges(spark, f"{root}/a", f"{root}/same") == []
    assert 1 <= len(copy_check_jobs.differing_ranges(spark, f"{root}/a", f"{root}/b")) <= 3
    plan = copy_check_jobs.compare_extracts(spark, f"{root}/a", f"{root}/b")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(key_range") + plan.count("PartitionFilters: [key_range") >= 4


def test_extract_rows_of_a_key_range_lie_together_and_are_stored_as_they_are(spark, extracts, tmp_path):
    rows = copy_check_jobs.policy_extract(spark, data_dir("sf0.001"))
    copy_check_jobs.store_extract(rows, str(tmp_path), together=True)
    assert copy_check_jobs.differing_ranges(spark, f"{extracts[0]}/a", str(tmp_path)) == []
    assert copy_check_jobs.compare_extracts(spark, f"{extracts[0]}/a", str(tmp_path)).count() == 0
    key_range = F.pmod(F.xxhash64("sub_id", "corp_ent_cd", F.lit("range")), F.lit(16 * 64)).alias("part")
    tasks = rows.select(key_range, F.spark_partition_id().alias("task")).groupBy("part").agg(F.count_distinct("task").alias("n"))
    assert tasks.agg(F.max("n")).first()[0] == 1
