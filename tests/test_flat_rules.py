"""Rules over flat rows give the same as rules over nested policies, whatever the size of policy or rule table."""

from __future__ import annotations

import os
import random
from dataclasses import asdict, replace

import pytest
from pyspark.sql import functions as F

from canopy.operators.mapping import OutCol
from canopy.operators.rules import RuleRow
from canopy.plans import enrollment as E
from canopy.plans import extract_jobs, flat_rule_jobs, rule_jobs
from helpers import diff, spark_rows
from test_reference_sql import folders
from test_rules import random_rule_table

BOOK = "rule_name string, rule_group string, priority int, level string, cond_field string, cond_op string, cond_value string, set_field string, set_op string, set_arg string, require_date string, enabled boolean"


def book(spark, rules):
    return spark.createDataFrame([tuple(asdict(r).values()) for r in rules], BOOK)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
def test_flat_extract_equals_nested_extract(spark, folder):
    rules, rows = extract_jobs.rule_book(spark, folder), extract_jobs.source_rows(spark, folder)
    for flat in (rows, rows.withColumn("sub_id", F.coalesce("grp_nbr", "sub_id"))):  # then with each employer as one policy
        got, want = spark_rows(flat_rule_jobs.extract_any_policy_size(flat, rules)), spark_rows(E.run_extract(flat, rules))
        assert got == want, diff(got, want)


def test_random_rule_books_agree_with_nested_policies(spark):
    flat = extract_jobs.source_rows(spark, folders()[-1]).cache()
    records = E.ENGINE.prepare(E.records_from_flat(flat)).cache()
    rng = random.Random(3)
    for _ in range(5):
        rules = random_rule_table(rng, rng.randint(4, 7))
        # Many rules that are looked up by value, at the priorities of the others and under names among theirs.
        for i in range(12):
            field, values = rng.choice([("policyFamilyComponentCode", "ABCD"), ("sectionNumberSource", ["0001", "0002"]), ("gender", "MFU"), ("coverageCode", "XAB")])
            rules.append(RuleRow(f"R{rng.randint(0, 9):02d}{i}", "g", rng.randint(1, 5), "coverage", field, "equals", rng.choice(values), rng.choice(["coverageCode", "subGroup", "primaryDentistContactID"]), "const", rng.choice(["X", "V", None])))
        layout = [*rule_jobs.TARGET_LAYOUT, OutCol("primaryDentistContactID", "coverage", "primaryDentistContactID")]
        want = spark_rows(E.leaf_columns(E.apply_rules(records, E.rules_from_table(book(spark, rules), records), "g"), layout))
        got = spark_rows(flat_rule_jobs.ruled_rows(flat, book(spark, rules), "g").select(*[F.col(c.field) for c in layout]))
        assert got == want, diff(got, want) + "\n" + "\n".join(map(str, sorted(rules, key=lambda r: (-r.priority, r.rule_name))))


def test_plan_does_not_grow_with_rules_for_single_values(spark):
    flat = extract_jobs.source_rows(spark, folders()[0])

    def plan(n):
        rules = [RuleRow(f"G{i}", "g", 5, "coverage", "grpID", "equals", f"G{i:08d}", "subGroup", "const", str(i)) for i in range(n)]
        table = book(spark, rules)
        ruled = flat_rule_jobs.ruled_rows(flat, table, "g")
        assert ruled.where(F.col("grpID") == "G00000001").select("subGroup").distinct().collect() == [("1",)]
        return ruled._jdf.queryExecution().optimizedPlan().treeString().count("\n")

    assert plan(5000) == plan(5)


def test_bad_rules_are_rejected_before_rows_are_read(spark):
    flat = extract_jobs.source_rows(spark, folders()[0])
    good = RuleRow("A", "g", 5, "coverage", "grpID", "equals", "x", "subGroup", "const", "1")
    for change in ({"cond_field": "nothing"}, {"set_field": "grpID"}, {"level": "galaxy"}, {"set_op": "explode"}, {"cond_op": "like"}, {"cond_field": "nothing", "cond_op": "in"}):
        with pytest.raises(ValueError):
            flat_rule_jobs.ruled_rows(flat, book(spark, [good, replace(good, rule_name="B", **change)]), "g")
    with pytest.raises(ValueError):
        flat_rule_jobs.ruled_rows(flat, book(spark, [good, good]), "g")
