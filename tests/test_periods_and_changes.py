"""Coverage periods, pending and switched rules, and the daily feed audit, against plain Python."""

from __future__ import annotations

import copy
import datetime as dt
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from canopy.operators.periods import continuous_spans, covered_counts
from canopy.operators.rule_function import rule_pass
from canopy.operators.rules import load_rule_table
from canopy.plans import enrollment as E
from canopy.plans import  period_jobs, rule_change_jobs
from canopy.plans.extract_jobs import rule_book, ruled_records, source_rows
from helpers import data_dir, diff
from test_flat_rules import book
from test_rules import random_rule_table


def test_periods_join_and_count(spark):
    rows = [("a", 1, 3), ("a", 4, 5), ("a", 2, 2), ("a", 7, 7), ("a", 7, 7), (None, 1, 9), (None, 3, 4), (None, 11, 12)]
    periods = spark.createDataFrame(rows, "k string, first int, last int")
    got = Counter(map(tuple, continuous_spans(periods, ["k"], "first", "last").collect()))
    assert got == Counter([("a", 1, 5, 3), ("a", 7, 7, 2), (None, 1, 9, 2), (None, 11, 12, 1)])
    counts = {(r["k"], r["u"]): r["n"] for r in covered_counts(periods, ["k"], "first", "last", "u", "n").collect()}
    assert counts == Counter((k, u) for k, a, b in rows for u in range(a, b + 1))
    assert continuous_spans(periods.limit(0), ["k"], "first", "last").count() == 0
    plan = continuous_spans(periods, ["k"], "first", "last")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan  # a table of all spans would have to fit a task's memory


def test_every_row_is_in_a_span_or_set_aside(spark, tmp_path):
    folder = data_dir("sf0.001")
    period_jobs.write_member_coverage_spans(spark, folder, f"{tmp_path}/spans", f"{tmp_path}/unusable")
    used = spark.read.parquet(f"{tmp_path}/spans").agg(F.sum("periods")).first()[0]
    unusable = spark.read.parquet(f"{tmp_path}/unusable").count()
    assert unusable > 0 and used + unusable == source_rows(spark, folder).count()


@pytest.fixture(scope="module")
def policies(spark):
    records = E.ENGINE.prepare(E.records_from_flat(source_rows(spark, data_dir("sf0.001"))))
    return [r.asDict(recursive=True) for r in records.collect()]


def run(policy: dict, rules: list, passes: int = 1) -> dict:
    chosen = sorted((r for r in rules if r.enabled and r.rule_group == "extract"), key=lambda r: (-r.priority, r.rule_name))
    return rule_pass(copy.deepcopy(policy), chosen, E.RULE_MODEL, passes)


def firings(policy: dict) -> Counter:
    nodes = [policy, *policy["members"], *(c for m in policy["members"] for c in m["coverages"])]
    return Counter(name for n in nodes for name in n["rulesTriggered"])


@pytest.mark.parametrize("limit", [1, 3])
def test_rules_pending(spark, policies, limit):
    folder = data_dir("sf0.001")
    rules = load_rule_table(rule_book(spark, folder))
    want = {}
    for p in policies:
        within, after = run(p, rules, limit), run(p, rules, 5)
        more = firings(after) - firings(within) if within["ruleError"] is None else Counter()
        want[p["subscriberID"], p["corporationEntityCode"]] = (within["ruleError"], bool(more), sorted(more), more.total())
    got = {tuple(r[:2]): tuple(r[2:]) for r in rule_change_jobs.rules_pending(spark, folder, limit).collect()}
    assert got == want and any(w[1] for w in want.values()) == (limit == 1)


def extract_of(policy: dict) -> list[tuple]:
    nodes = [{"policy": policy, "member": m, "coverage": c} for m in policy["members"] for c in m["coverages"]]
    values = [[n[o.level][o.field] for o in E.EXTRACT_LAYOUT] for n in nodes]
    return [tuple(v if v is None else v + " " * o.pad for v, o in zip(row, E.EXTRACT_LAYOUT)) for row in values]


def impact(policies: list[dict], rules: list) -> dict:
    stored = [extract_of(run(p, rules)) for p in policies]
    want = {}
    for rule in (r for r in rules if r.rule_group == "extract"):
        switched = [replace(r, enabled=r.enabled != (r is rule)) for r in rules]
        rows, touched, columns = 0, 0, set()
        for p, old in zip(policies, stored):
            changed = [{c for c, a, b in zip(E.EXTRACT_COLUMNS, x, y) if a != b} for x, y in zip(old, extract_of(run(p, switched)))]
            rows, touched, columns = rows + sum(map(bool, changed)), touched + any(changed), columns.union(*changed)
        want[rule.rule_name] = (rule.enabled, rows, touched, [c for c in E.EXTRACT_COLUMNS if c in columns])
    return want


def test_rule_impact(spark, policies):
    folder = data_dir("sf0.001")
    want = impact(policies, load_rule_table(rule_book(spark, folder)))
    found = rule_change_jobs.rule_impact(spark, folder)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert got == want and any(w[1] for w in want.values())
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString()  # policies are not repeated for every rule


def test_impact_of_random_rules(spark, policies):
    flat, rng = source_rows(spark, data_dir("sf0.001")).cache(), random.Random(5)
    for _ in range(6):
        rules = [replace(r, rule_group="extract", enabled=rng.random() < 0.7) for r in random_rule_table(rng, rng.randint(4, 8))]
        got = {r[0]: tuple(r[1:]) for r in rule_change_jobs.impact_of_switching(flat, book(spark, rules)).collect()}
        want = impact(policies, rules)
        assert got == want, "\n".join(map(str, rules))
    assert rule_change_jobs.impact_of_switching(flat, book(spark, rules).limit(0)).collect() == []
