"""One pass of table rules over flat rows, for entities of any size and rule tables of any length.

A flat row holds the fields of a leaf and of all nodes above it. A rule reads a
node and its ancestors, so every row can tell by itself what a rule does to its
nodes. Only one thing must be known about an entity as a whole: the first rule
whose required date failed on any of its nodes, because later rules skip the
entity. That is found beforehand and joined back; it is one small row for each
entity with an error. No entity is ever gathered in one place.

Rules of the form "if a field equals a value, set a field to a constant" may come
in thousands. They stay in their table: rows are joined to it by the value, and of
several rules that match, the one that runs last decides. They are split into runs
only where another rule between them could see or change what they do, so the plan
depends on the other rules and on the pairs of fields, not on how many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.operators.rules import Rule, RuleModel, RuleRow, Scope, compile_rule, load_rule_table, order_rules

STOP = "__stop"

#: The form of a rule that is looked up by value.
FORM = ("level", "cond_field", "set_field")


@dataclass(frozen=True)
class Lookup:
    """A run of rules that set ``target`` to constants, as one table for each condition field: ``value`` and ``found``."""

    target: str
    tables: dict[str, DataFrame]

    @property
    def writes(self) -> frozenset[str]:
        return frozenset([self.target])

    @property
    def uses(self) -> frozenset[str]:
        return frozenset(self.tables)


Step = Rule | Lookup


def _place(rule: Rule | None = None) -> Column:
    """Where a rule of the table, or ``rule``, stands in firing order."""
    if rule is None:
        return F.struct((-F.col("priority").cast("long")).alias("p"), F.col("rule_name").alias("n"))
    return F.struct(F.lit(-rule.priority).cast("long").alias("p"), F.lit(rule.name).alias("n"))


def rule_steps(table: DataFrame, model: RuleModel, entity_schema: StructType, group: str) -> list[Step]:
    """The enabled rules of ``group`` in firing order, with those looked up by value joined into runs.

    Every enabled rule is checked: an unknown field, level or operation, or a
    name that occurs twice, is an error.
    """
    fields = model.level_fields(entity_schema)
    enabled = table.where("enabled").select(*RuleRow.__dataclass_fields__)
    if enabled.groupBy("rule_name").count().where("count > 1").limit(1).count():
        raise ValueError("rule names must be unique")
    simple = (F.col("cond_op") == "equals") & (F.col("set_op") == "const") & F.col("cond_value").isNotNull() & F.col("require_date").isNull()
    simple = F.coalesce(simple, F.lit(False))
    forms = [r.asDict() for r in enabled.where(simple).select(*FORM).distinct().collect()]  # at most one for each pair of fields
    for form in forms:
        compile_rule(RuleRow(f"{form['cond_field']} to {form['set_field']}", group, 0, form["level"], form["cond_field"], "equals", "", form["set_field"], "const", None), model, fields)
    # Where one rule's constant is another's condition, order matters from rule to rule.
    linked = {f["cond_field"] for f in forms} & {f["set_field"] for f in forms}
    looked_up = simple & ~F.col("cond_field").isin(*linked) & ~F.col("set_field").isin(*linked)

    others = order_rules([compile_rule(r, model, fields) for r in load_rule_table(enabled.where(~looked_up))], group)
    runs: dict[int, list[Step]] = {}
    mine = enabled.where(looked_up & (F.col("rule_group") == group))
    for target in sorted({f["set_field"] for f in forms} - linked):
        rules = mine.where(F.col("set_field") == target)
        conditions = {f["cond_field"] for f in forms if f["set_field"] == target} - linked
        breaks = [i for i, r in enumerate(others) if r.require is not None or target in r.writes | r.uses or conditions & r.writes]
        run = reduce(lambda a, b: a + b, [(_place() > _place(others[i])).cast("int") for i in breaks], F.lit(0))
        rules = rules.withColumn("run", run)
        for number, held in sorted((r["run"], r["held"]) for r in rules.groupBy("run").agg(F.collect_set("cond_field").alias("held")).collect()):
            last = F.max(F.struct(_place().alias("place"), F.col("set_arg").alias("constant"))).alias("found")
            tables = {c: rules.where((F.col("run") == number) & (F.col("cond_field") == c)).groupBy(F.col("cond_value").alias("value")).agg(last) for c in sorted(held)}
            runs.setdefault(breaks[number] if number < len(breaks) else len(others), []).append(Lookup(target, tables))
    return [step for i in range(len(others) + 1) for step in (*runs.get(i, ()), *others[i : i + 1])]


def _run(rows: DataFrame, steps: Sequence[tuple[int, Step]], model: RuleModel, fields: list[list[str]]) -> DataFrame:
    """Apply numbered steps. A row whose ``STOP`` holds a number takes no step after it; a failed date sets it if it is null."""
    for number, step in steps:
        runs = F.col(STOP).isNull() | (F.col(STOP) >= number)
        if isinstance(step, Lookup):
            names = []
            for i, (condition, table) in enumerate(step.tables.items()):
                names.append(f"__found{i}")
                rows = rows.join(table.select(F.col("value").alias("__value"), F.col("found").alias(names[-1])), F.col(condition) == F.col("__value"), "left").drop("__value")
            last = F.greatest(*names) if len(names) > 1 else F.col(names[0])
            rows = rows.withColumn(step.target, F.when(runs & last.isNotNull(), last["constant"]).otherwise(F.col(step.target))).drop(*names)
            continue
        scope = Scope(model, fields, [None] * (model.depth(step.level) + 1))  # every field is a column of the row
        fires, changes = runs & F.coalesce(step.when(scope), F.lit(False)), {}
        if step.require is not None:
            holds = F.coalesce(step.require(scope), F.lit(False))
            changes[STOP] = F.when(F.col(STOP).isNull() & fires & ~holds, F.lit(number)).otherwise(F.col(STOP))
            fires = fires & holds
        rows = rows.withColumns(changes | {f: F.when(fires, value(scope)).otherwise(F.col(f)) for f, value in step.set})
    return rows


def apply_flat(rows: DataFrame, steps: Sequence[Step], model: RuleModel, entity_schema: StructType, keys: Sequence[str]) -> DataFrame:
    """One pass of ``steps`` over flat rows that hold all record fields as columns; adds the entity's error.

    Gives each row what ``RuleEngine.apply`` gives its nodes. ``keys`` name the entity;
    nulls are equal. Traces are not kept.
    """
    fields, numbered = model.level_fields(entity_schema), list(enumerate(steps))
    fresh = rows.withColumn(STOP, F.lit(None).cast("int"))
    guards = {i: s.name for i, s in numbered if isinstance(s, Rule) and s.require is not None}
    if not guards:
        return _run(fresh, numbered, model, fields).withColumn(model.error, F.lit(None).cast("string")).drop(STOP)
    # Only what the required dates and their conditions depend on is needed to find the errors.
    needed: set[str] = set()
    before: list[tuple[int, Step]] = []
    for number, step in reversed(numbered):
        if number in guards or step.writes & needed:
            needed |= step.uses
            before.insert(0, (number, step))
    stops = _run(fresh, before, model, fields).where(F.col(STOP).isNotNull())
    stops = stops.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.min(STOP).alias(STOP))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    known = rows.join(stops, same, "left").drop(*[f"__{k}" for k in keys])
    name = F.element_at(F.create_map(*[F.lit(x) for pair in guards.items() for x in pair]), F.col(STOP))
    return _run(known, numbered, model, fields).withColumn(model.error, name).drop(STOP)
