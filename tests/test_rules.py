"""Rule engine semantics on small hand-made entities, plus plan-size and cross-checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from canopy.operators.entities import map_entities, python_values
from canopy.operators.mapping import OutCol
from canopy.operators.rule_function import rule_pass
from canopy.operators.rules import Rule, RuleRow, compile_rule_table, order_rules, stable_pass_bound, still_to_fire
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import rule_book, source_rows
from helpers import spark_rows

COLS = list(E.SOURCE_COLUMNS)


def rows(spark, data):
    """Flat enrollment rows from dicts; unspecified columns are null."""
    full = [tuple(d.get(c) for c in COLS) for d in data]
    return spark.createDataFrame(full, E.SOURCE_SCHEMA)


def base(**kw):
    d = {"sub_id": "S1", "corp_ent_cd": "C1", "mbr_nbr": "S101", "grp_nbr": "G1", "src_sys_nm": "SYS"}
    d.update(kw)
    return d


def rule_row(name, priority, level, cond_field, cond_op, cond_value, set_field, set_op, set_arg, require=None, group="g"):
    return RuleRow(name, group, priority, level, cond_field, cond_op, cond_value, set_field, set_op, set_arg, require, True)


def apply(spark, data, table_rows, passes=1):
    records = E.records_from_flat(rows(spark, data))
    rules = compile_rule_table(table_rows, E.RULE_MODEL, records.schema)
    return E.apply_rules(records, rules, group="g", passes=passes)


def test_rules_fire_once_and_undoing_rules_settle(spark):
    # Two rules that undo each other: each fires once, then the result is stable.
    table = [
        rule_row("A", 2, "coverage", "coverageCode", "is_null", None, "subGroup", "const", "X"),
        rule_row("B", 1, "coverage", "subGroup", "not_null", None, "coverageCode", "const", "Y"),
    ]
    out = apply(spark, [base(), base(grp_nbr="G2")], table, passes=None)
    flat = E.leaf_columns(out, [OutCol("subGroup", "coverage", "subGroup"), OutCol("coverageCode", "coverage", "coverageCode"), OutCol("t", "coverage", "rulesTriggered")])
    got = [tuple(r) for r in flat.collect()]
    assert got == [("X", "Y", ["A", "B"])] * 2


def test_error_is_contained_to_its_policy(spark):
    # A policy with an impossible paid-through date next to a good one.
    table = [
        rule_row("P_ID", 100, "policy", "memberID", "is_null", None, "memberID", "copy", "subscriberID"),
        rule_row("C_PAY", 30, "coverage", "paidThruDate", "not_null", None, "payThruDate", "add_days", "paidThruDate,31", "paidThruDate"),
        rule_row("M_MARITAL", 20, "member", "relationshipCodeSource", "equals", "SP", "maritalStatus", "const", "M"),
    ]
    data = [
        base(sub_id="BAD", pd_thru_dt="2000-02-30", relshp_cd="SP"),
        base(sub_id="BAD", pd_thru_dt="2020-01-31", relshp_cd="SP", grp_nbr="G2"),
        base(sub_id="GOOD", pd_thru_dt="2020-01-31", relshp_cd="SP"),
    ]
    out = apply(spark, data, table)
    res = {r["subscriberID"]: r for r in out.collect()}
    bad, good = res["BAD"], res["GOOD"]
    assert bad["ruleError"] == "C_PAY" and bad["ruleFailures"] == 1
    assert bad["memberID"] == "BAD"  # earlier writes kept
    pays = sorted(c["payThruDate"] or "" for m in bad["members"] for c in m["coverages"])
    assert pays == ["", "2020-03-02"]  # the rule still applies to the other coverage
    assert all(m["maritalStatus"] is None for m in bad["members"])  # later rules skip the policy
    assert good["ruleError"] is None
    assert good["members"][0]["maritalStatus"] == "M"


def test_unknown_field_level_or_operation_is_rejected(spark):
    records = E.records_from_flat(rows(spark, [base()]))
    for bad in (
        rule_row("X", 1, "coverage", "noSuchField", "is_null", None, "subGroup", "const", "x"),
        rule_row("X", 1, "galaxy", "subGroup", "is_null", None, "subGroup", "const", "x"),
        rule_row("X", 1, "coverage", "subGroup", "like", None, "subGroup", "const", "x"),
        rule_row("X", 1, "coverage", "subGroup", "is_null", None, "grpID", "const", "x"),
        rule_row("X", 1, "member", "lastName", "is_null", None, "middleInitial", "copy", "grpID"),
    ):
        with pytest.raises(ValueError):
            compile_rule_table([bad], E.RULE_MODEL, records.schema)


def test_stable_bound_of_shipped_rules(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = E.records_from_flat(source_rows(spark, folder))
    rules = order_rules(E.rules_from_table(rule_book(spark, folder), records), "extract")
    assert stable_pass_bound(rules) == 2


def test_only_rules_fed_by_later_ones_can_still_fire(spark):
    table = [
        rule_row("A", 9, "coverage", "coverageCode", "not_null", None, "subGroup", "const", "1"),
        rule_row("B", 8, "coverage", "subGroup", "not_null", None, "pendThruDate", "const", "2"),
        rule_row("C", 7, "coverage", "grpID", "not_null", None, "coverageCode", "const", "3"),
        rule_row("D", 6, "coverage", "coverageCode", "not_null", None, "payThruDate", "const", "4"),
    ]
    rules = order_rules(compile_rule_table(table, E.RULE_MODEL, E.records_from_flat(rows(spark, [base()])).schema))
    assert [r.name for r in still_to_fire(rules)] == ["A", "B"]


def test_empty_rule_set_changes_no_data(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = E.records_from_flat(source_rows(spark, folder))
    out = E.apply_rules(records, [], group=None)
    assert spark_rows(out.select(*records.columns)) == spark_rows(records)


def _case_nodes(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("CASE WHEN")


def test_plan_grows_linearly_with_rules(spark):
    records = E.records_from_flat(rows(spark, [base()]))

    def chain(n):
        rules = [
            Rule(
                name=f"R{i}",
                level="coverage",
                priority=n - i,
                when=lambda s: s["coverageCode"].isNull() | s["subGroup"].isNull(),
                set=(("subGroup", lambda s, i=i: F.concat(F.coalesce(s["subGroup"], F.lit("")), F.lit(str(i)))),),
                reads=frozenset({"coverageCode", "subGroup"}),
            )
            for i in range(n)
        ]
        return E.leaf_columns(E.apply_rules(records, rules, group=None), [OutCol("s", "coverage", "subGroup")])

    small, large = _case_nodes(chain(4)), _case_nodes(chain(16))
    assert large <= 4 * small + 16


def test_python_function_agrees_with_expressions(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from canopy.operators.rules import load_rule_table

    records = E.ENGINE.prepare(E.records_from_flat(source_rows(spark, folder)))
    table = [r for r in load_rule_table(rule_book(spark, folder)) if r.enabled and r.rule_group == "extract"]
    table.sort(key=lambda r: (-r.priority, r.rule_name))
    rules = E.rules_from_table(rule_book(spark, folder), records)
    for passes in (1, 2):
        by_python = map_entities(records, lambda e: rule_pass(e, table, E.RULE_MODEL, passes), error_field="ruleError")
        by_columns = E.apply_rules(records, rules, "extract", passes)
        assert spark_rows(by_python) == spark_rows(by_columns.select(*by_python.columns))


def test_nodes_are_looked_up_once_for_all_rules():
    class Counted(list):
        reads = 0

        def __iter__(self):
            self.reads += 1
            return super().__iter__()

    members = Counted([{"lastName": "a", "middleInitial": None, "rulesTriggered": [], "coverages": []}])
    table = [rule_row(f"R{i}", 9 - i, "member", "lastName", "not_null", None, "middleInitial", "const", str(i)) for i in range(5)]
    found = rule_pass({"ruleError": None, "rulesTriggered": [], "members": members}, table, E.RULE_MODEL)
    assert found["members"][0]["rulesTriggered"] == [f"R{i}" for i in range(5)] and members.reads == 1


def test_nested_values_are_read_by_column():
    import pyarrow as pa

    made = [{"a": 1, "b": [{"c": "x", "d": []}, None, {"c": None, "d": ["y", None]}]}, {"a": None, "b": None}, None, {"a": 2, "b": []}]
    for values in (pa.array(made), pa.array(made)[1:], pa.array(made)[2:3], pa.array(made)[:0]):
        assert python_values(values) == values.to_pylist()


def test_entity_failure_is_caught_per_entity(spark):
    records = E.ENGINE.prepare(E.records_from_flat(rows(spark, [base(sub_id="A"), base(sub_id="B")])))

    def fn(entity):
        if entity["subscriberID"] == "A":
            raise RuntimeError("made-up failure for the test")
        entity["grpState"] = "OK"
        return entity

    out = {r["subscriberID"]: r for r in map_entities(records, fn, error_field="ruleError").collect()}
    assert out["A"]["ruleError"] == "RuntimeError" and out["A"]["grpState"] is None
    assert out["B"]["ruleError"] is None and out["B"]["grpState"] == "OK"


def test_descendant_rules_run_to_a_fixed_point(spark):
    # A policy rule reading descendants, fed by a coverage rule that runs after it.
    rules = [
        Rule(
            name="P_ANY",
            level="policy",
            priority=2,
            when=lambda s: F.exists(s.descendants("coverage"), lambda c: c["coverageCode"] == F.lit("FAM")),
            set=(("grpState", lambda s: F.lit("HAS_FAM")),),
        ),
        Rule(
            name="C_FAM",
            level="coverage",
            priority=1,
            when=lambda s: s["policyFamilyComponentCode"] == F.lit("A"),
            set=(("coverageCode", lambda s: F.lit("FAM")),),
        ),
    ]
    records = E.records_from_flat(rows(spark, [base(plcy_fam_compnt_cd="A"), base(sub_id="S2", plcy_fam_compnt_cd="B")]))
    out = {r["subscriberID"]: r for r in E.apply_rules(records, rules, group=None, passes=None).collect()}
    assert out["S1"]["grpState"] == "HAS_FAM" and out["S1"]["firingPasses"] == 2
    assert out["S2"]["grpState"] is None and out["S2"]["firingPasses"] == 0


# Fields the random rule tables draw from: per level, fields they may read and targets they may write.
READ_FIELDS = {
    "policy": ["subscriberID", "corporationEntityCode", "memberID", "memberGID", "grpState"],
    "member": ["relationshipCodeSource", "middleName", "gender", "homeState", "middleInitial", "relationshipCodeTarget", "maritalStatus"],
    "coverage": ["policyFamilyComponentCode", "coverageEndDateSource", "paidThruDate", "sectionNumberSource",
                 "coverageCode", "subGroup", "coverageEndDateTarget", "payThruDate", "pendThruDate"],
}
TARGET_FIELDS = {
    "policy": ["memberID", "memberGID", "grpState"],
    "member": ["middleInitial", "relationshipCodeTarget", "maritalStatus"],
    "coverage": ["coverageCode", "subGroup", "coverageEndDateTarget", "payThruDate", "pendThruDate"],
}
LEVELS = ["policy", "member", "coverage"]


def random_rule_table(rng, n):
    rows = []
    for i in range(n):
        level = rng.choice(LEVELS)
        readable = [f for lv in LEVELS[: LEVELS.index(level) + 1] for f in READ_FIELDS[lv]]
        cond_field = rng.choice(readable)
        op = rng.choice(["is_null", "not_null", "equals", "in"])
        value = {"equals": rng.choice(["A", "SP", "F", "X"]), "in": "A,B,SB,SP,M"}.get(op)
        target = rng.choice(TARGET_FIELDS[level])
        set_op = rng.choice(["const", "copy", "join", "first_char", "map", "add_days"])
        arg = {
            "const": rng.choice(["X", "9999-12-31", "2020-01-31"]),
            "copy": rng.choice(readable),
            "join": ",".join(rng.sample(readable, 2)),
            "first_char": rng.choice(readable),
            "map": "A=1,SP=2,F=3",
            "add_days": rng.choice(["paidThruDate", "payThruDate", "coverageEndDateSource", "coverageEndDateTarget"]) + ",30",
        }[set_op]
        if set_op == "add_days" and level != "coverage":
            set_op, arg = "const", "Y"
        require = rng.choice(["paidThruDate", "coverageEndDateSource", None, None, None]) if level == "coverage" else None
        rows.append(RuleRow(f"R{i:02d}", "g", rng.randint(1, 5), level, cond_field, op, value, target, set_op, arg, require, True))
    return rows


def test_random_rule_tables_agree_with_the_python_function(spark):
    import random

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    records = E.ENGINE.prepare(E.records_from_flat(source_rows(spark, folder))).cache()
    rng = random.Random(7)
    for _ in range(6):
        table = random_rule_table(rng, rng.randint(4, 9))
        rules = order_rules(compile_rule_table(table, E.RULE_MODEL, records.schema), "g")
        bound = stable_pass_bound(rules)
        passes = bound or len(rules) + 1  # a rule fires once on a node, so no chain of firings is longer
        ordered_rows = sorted(table, key=lambda r: (-r.priority, r.rule_name))
        by_columns = E.apply_rules(records, rules, "g", passes)
        by_python = map_entities(records, lambda e, rows=ordered_rows, p=passes: rule_pass(e, rows, E.RULE_MODEL, p), error_field="ruleError")
        assert spark_rows(by_python) == spark_rows(by_columns.select(*by_python.columns)), [r.rule_name for r in ordered_rows]
        if bound is None:
            assert spark_rows(E.apply_rules(records, rules, "g", None)) == spark_rows(by_columns)
    records.unpersist()


def test_date_arithmetic_past_year_9999(spark):
    from canopy.functions.scalar import add_days
    from canopy.operators.rule_function import add_days as add_days_py, parse_date

    df = spark.createDataFrame([("9999-12-31",), ("2020-02-29",), ("2000-02-30",), (None,)], "d string")
    got = [r[0] for r in df.select(add_days(F.col("d"), 31)).collect()]
    assert got == ["10000-01-31", "2020-03-31", None, None]
    assert [add_days_py(parse_date(v), 31) for v in ("9999-12-31", "2020-02-29", "2000-02-30", None)] == got
