"""Line ends, empty tables, whole-job entry points and results cut at a position."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from canopy.__main__ import main
from canopy.operators.entities import map_entities
from canopy.operators.rule_function import parse_date
from canopy.operators.rules import Rule, stable_pass_bound
from canopy.plans import enrollment as E
from canopy.plans import extract_jobs, profile_jobs
from canopy.sinks import read_delimited_back, write_delimited
from canopy.sources.catalog import check_identifier
from canopy.sources.landing import CLEAN_LINE, clean_line
from helpers import data_dir, spark_rows


def test_values_end_where_the_line_ends(spark):
    lines = spark.createDataFrame([('x;"y"',), ('x;"y"\r',), ('x;"y"\r\r',), ('x;"y"\u0085',), ('x;"y"z',)], "line string")
    got = [r[0] for r in lines.select(clean_line(F.col("line")).rlike(CLEAN_LINE)).collect()]
    assert got == [True, True, False, False, False]
    with pytest.raises(ValueError):
        check_identifier("db\n")
    assert parse_date("2020-01-01\n") is None and parse_date("2020-01-01") is not None


def test_pass_bound_of_many_rules_is_quick():
    def rule(i, reads, writes):
        return Rule(f"r{i:02d}", "policy", None, ((writes, None),), reads=frozenset({reads}))

    start = time.time()
    assert stable_pass_bound([rule(i, "code", "code") for i in range(30)]) is None  # measured instead
    assert stable_pass_bound([rule(i, f"f{i + 1}", f"f{i}") for i in range(30)]) == 30  # each waits for the next one
    assert stable_pass_bound([rule(i, f"f{i}", f"f{i + 1}") for i in range(30)]) == 1
    assert time.time() - start < 1


@pytest.mark.parametrize("n", [1, 5])
def test_first_and_nth_policy_by_key(spark, n):
    d = data_dir("sf0.001")
    rows = [tuple(r) for r in extract_jobs.source_rows(spark, d).select("sub_id", "corp_ent_cd").collect()]
    keys = sorted(set(rows), key=lambda k: tuple(x.encode() for x in k))
    got = profile_jobs.limit_rows(spark, d, n).orderBy("position").collect()
    assert [(r["sub_id"], r["corp_ent_cd"], r["coverages"]) for r in got] == [(*k, rows.count(k)) for k in keys[:n]]
    one = profile_jobs.isolate_record(spark, d, n)
    assert {(r["sub_id"], r["corp_ent_cd"]) for r in one.collect()} == {keys[n - 1]} and one.count() == rows.count(keys[n - 1])


def test_empty_table_has_a_profile_of_every_column(spark, tmp_path):
    rows = extract_jobs.source_rows(spark, data_dir("sf0.001")).limit(0)
    rows.write.parquet(f"{tmp_path}/member_coverages.parquet")
    got = profile_jobs.null_profile(spark, str(tmp_path)).collect()
    assert len(got) == 24 and all(r["rows"] == r["nulls"] == r["blanks"] == r["distinct_values"] == 0 for r in got)


def test_failed_entity_is_returned_unchanged(spark):
    df = spark.createDataFrame([("a", [("x",)], None)], "k string, parts array<struct<v:string>>, error string")

    def spoil(entity):
        entity["parts"][0]["v"] = "changed"
        raise ValueError("after a nested write")

    assert map_entities(df, spoil, error_field="error").first().asDict(True) == {"k": "a", "parts": [{"v": "x"}], "error": "ValueError"}


def test_unmatched_policies_are_all_written(spark, tmp_path):
    flat = extract_jobs.source_rows(spark, data_dir("sf0.001"))
    made = flat.select(F.col("sub_id").alias("__sub_id"), F.col("corp_ent_cd").alias("__corp_ent_cd"))
    first = made.orderBy("__sub_id", "__corp_ent_cd").first()
    short = made.where(F.col("__sub_id") > first["__sub_id"])
    with pytest.raises(RuntimeError, match="policies, listed in"):
        extract_jobs.assert_reconciled(extract_jobs.reconcile(flat, short), f"{tmp_path}/bad")
    assert first["__sub_id"] in {r["sub_id"] for r in spark.read.parquet(f"{tmp_path}/bad").collect()}
    extract_jobs.assert_reconciled(extract_jobs.reconcile(flat, made), f"{tmp_path}/good")


def test_extract_from_query_file_and_csv_replace_their_output(spark, tmp_path, monkeypatch):
    d, out = data_dir("sf0.001"), f"{tmp_path}/out"
    want = spark_rows(extract_jobs.enrollment_extract(spark, d))
    extract_jobs.ensure_database(spark, "query_stage")
    for name in ("member_coverages", "rule_book"):
        spark.read.parquet(f"{d}/{name}.parquet").write.mode("overwrite").saveAsTable(f"query_stage.{name}")
    (tmp_path / "q.sql").write_text("SELECT m.* -- all\n\nFROM $DATABASE.member_coverages m\n")
    for _ in range(2):
        assert main(["extract", "--database", "query_stage", "--query", f"{tmp_path}/q.sql", "--out", out]) == 0
        assert spark_rows(read_delimited_back(spark, out, E.EXTRACT_SCHEMA)) == want
    (tmp_path / "short.sql").write_text("SELECT sub_id FROM $DATABASE.member_coverages")
    with pytest.raises(ValueError, match="lacks the columns"):
        extract_jobs.write_query_extract(spark, "query_stage", f"{tmp_path}/short.sql", out)
    assert spark_rows(read_delimited_back(spark, out, E.EXTRACT_SCHEMA)) == want
    assert spark_rows(extract_jobs.catalog_extract(spark, "query_stage")) == want
    write_delimited(extract_jobs.source_rows(spark, d), f"{tmp_path}/csv")
    main(["extract", "--data", d, "--csv", f"{tmp_path}/csv", "--out", out])
    assert spark_rows(read_delimited_back(spark, out, E.EXTRACT_SCHEMA)) == want
