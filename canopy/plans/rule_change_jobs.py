"""What rules would still do: after a pass limit, or with one of them switched on or off."""

from __future__ import annotations

from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.rules import compile_rule_table, load_rule_table, order_rules, stable_pass_bound, still_to_fire
from canopy.operators.switched_rules import switched_changes
from canopy.plans import enrollment as E
from canopy.plans.extract_jobs import EXTRACT_GROUP, rule_book, source_rows
from canopy.plans.flat_rule_jobs import POLICY, flat_records
from canopy.plans.rule_jobs import firing_events

#: Passes of the extract.
PASS_LIMIT = 1


def rules_pending(spark: SparkSession, data_dir: str, limit: int = PASS_LIMIT) -> DataFrame:
    """Per policy: the rules that would still fire, and how often, if passes went on after ``limit``."""
    records = E.records_from_flat(source_rows(spark, data_dir))
    rules = order_rules(E.rules_from_table(rule_book(spark, data_dir), records), EXTRACT_GROUP)
    fired = F.transform(firing_events(), lambda e: e["rule"])
    within = E.apply_rules(records, rules, EXTRACT_GROUP, limit).withColumns({"__error": F.col("ruleError"), "__within": fired})
    bound = stable_pass_bound(rules)
    after = E.apply_rules(within, still_to_fire(rules) if limit else rules, EXTRACT_GROUP, None if bound is None else max(bound - limit, 0))

    def times(rule: Column, names: str) -> Column:
        return F.size(F.filter(names, lambda x: x == rule))

    found = after.select("subscriberID", "corporationEntityCode", "__error", "__within", fired.alias("__all"))
    more = F.size("__all") - F.size("__within")
    return found.select(
        F.col("subscriberID").alias("sub_id"),
        F.col("corporationEntityCode").alias("corp_ent_cd"),
        F.col("__error").alias("ruleError"),
        (more > 0).alias("pending"),
        F.array_sort(F.filter(F.array_distinct("__all"), lambda r: times(r, "__all") > times(r, "__within"))).alias("pending_rules"),
        more.cast("long").alias("pending_firings"),
    )


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule of the extract: the rows, policies and columns that change if it alone is switched on or off."""
    return impact_of_switching(source_rows(spark, data_dir), rule_book(spark, data_dir))


def impact_of_switching(flat: DataFrame, rule_table: DataFrame) -> DataFrame:
    """What switching each extract rule of ``rule_table`` changes in the extract of ``flat``.

    Each row tells for all rules at once which of its columns would change. These are
    counted by policy, and then the policies.
    """
    schema = E.record_schema(providers=False)
    rows = [r for r in load_rule_table(rule_table) if r.rule_group == EXTRACT_GROUP]
    rules = order_rules(compile_rule_table([replace(r, enabled=True) for r in rows], E.RULE_MODEL, schema))
    enabled = {r.rule_name for r in rows if r.enabled}
    # A column is its field, at most with spaces added, so it changes when the field does.
    changes = switched_changes(flat_records(flat), rules, enabled, E.RULE_MODEL, schema, POLICY, [c.field for c in E.EXTRACT_LAYOUT])

    numbers = range(len(rules))
    in_policy = [[F.count_if(F.col(f"change{i}") != 0).alias(f"rows{i}"), F.bit_or(f"change{i}").alias(f"bits{i}")] for i in numbers]
    in_all = [[F.sum(f"rows{i}").alias(f"rows{i}"), F.count_if(F.col(f"rows{i}") > 0).alias(f"policies{i}"), F.bit_or(f"bits{i}").alias(f"bits{i}")] for i in numbers]
    counted = changes.groupBy(*POLICY).agg(F.count("*"), *chain(*in_policy)).agg(F.count("*"), *chain(*in_all))

    impact = "struct<rule_name: string, enabled: boolean, rows_changed: bigint, policies_changed: bigint, bits: bigint>"
    found = [F.struct(F.lit(r.name), F.lit(r.name in enabled), F.coalesce(f"rows{i}", F.lit(0)), f"policies{i}", F.coalesce(f"bits{i}", F.lit(0))).cast(impact) for i, r in enumerate(rules)]
    columns = F.array(*(F.struct(F.lit(c).alias("name"), F.lit(1 << i).cast("long").alias("bit")) for i, c in enumerate(E.EXTRACT_COLUMNS)))
    changed = F.transform(F.filter(columns, lambda c: F.col("bits").bitwiseAND(c["bit"]) != 0), lambda c: c["name"])
    return counted.select(F.inline(F.array(*found).cast(f"array<{impact}>"))).select("rule_name", "enabled", "rows_changed", "policies_changed", changed.alias("columns_changed"))
