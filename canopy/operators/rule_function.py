"""The rule-table semantics as a plain Python function of one entity.

This is the per-entity counterpart of the expression engine in
``canopy.operators.rules``, used with ``map_entities`` to cross-check it and
as the fallback for rules that need arbitrary code. Same semantics: rules in
order, each once over every node of its level, at most once per node, a
failed ``require_date`` marks the entity and stops all later rules.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import lru_cache
from typing import Sequence

from canopy.operators.rules import COND_OPS, SET_OPS, RuleModel, RuleRow

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


@lru_cache(maxsize=100_000)
def parse_date(value):
    if value is None or not _DATE.fullmatch(value):
        return None
    try:
        return dt.date(int(value[:4]), int(value[5:7]), int(value[8:10]))
    except ValueError:
        return None


def _scopes(entity: dict, model: RuleModel) -> list[list[list[dict]]]:
    """For every level, one list per node: the node, then its ancestors up to the root."""
    levels = [[[entity]]]
    for _, children in model.levels[:-1]:
        levels.append([[child, *scope] for scope in levels[-1] for child in scope[0].get(children) or []])
    return levels


def _lookup(name: str, scope: list[dict]):
    for node in scope:
        if name in node:
            return node[name]
    raise KeyError(name)


def _condition(row: RuleRow, value) -> bool:
    if row.cond_op == "is_null":
        return value is None
    if row.cond_op == "not_null":
        return value is not None
    if value is None or row.cond_value is None:
        return False
    if row.cond_op == "equals":
        return value == row.cond_value
    return value in row.cond_value.split(",")


def _value(row: RuleRow, scope: list[dict]):
    get = lambda f: _lookup(f, scope)
    op, arg = row.set_op, row.set_arg
    if op == "const":
        return arg
    if op == "copy":
        return get(arg)
    if op == "join":
        parts = [get(f) for f in arg.split(",")]
        return None if any(p is None for p in parts) else "-".join(parts)
    if op == "first_char":
        v = get(arg)
        return None if v is None else v[:1]
    if op == "map":
        key = get(row.cond_field)
        for item in arg.split(","):
            k, v = item.split("=", 1)
            if k == key:
                return v
        return None
    field, days = arg.split(",")
    return add_days(parse_date(get(field)), int(days))


def add_days(d, days: int):
    """``d`` plus ``days`` written yyyy-MM-dd, with years past 9999 written in full."""
    if d is None:
        return None
    try:
        return (d + dt.timedelta(days=days)).isoformat()
    except OverflowError:
        # The Gregorian calendar repeats every 400 years: shift back, add, shift forward.
        shifted = dt.date(d.year - 400, d.month, d.day) + dt.timedelta(days=days)
        return f"{shifted.year + 400:04d}-{shifted.month:02d}-{shifted.day:02d}"


def rule_pass(entity: dict, rules: Sequence[RuleRow], model: RuleModel, passes: int = 1) -> dict:
    """Apply enabled rule rows (already in firing order) to one entity in place and return it.

    Passes that fired are counted when more than one pass runs, as the
    expression engine does.
    """
    for row in rules:
        if row.cond_op not in COND_OPS or row.set_op not in SET_OPS:
            raise ValueError(f"rule {row.rule_name}: unknown operation")
    levels = _scopes(entity, model)  # rules set fields and never add or remove nodes
    for _ in range(passes):
        fired_before = _count(levels, model) if passes > 1 else 0
        for row in rules:
            if entity.get(model.error) is not None:
                break
            failing = 0
            for scope in levels[model.depth(row.level)]:
                node = scope[0]
                if row.rule_name in (node.get(model.trace) or []):
                    continue
                if not _condition(row, _lookup(row.cond_field, scope)):
                    continue
                if row.require_date and parse_date(_lookup(row.require_date, scope)) is None:
                    failing += 1
                    continue
                node[row.set_field] = _value(row, scope)
                node[model.trace] = list(node.get(model.trace) or []) + [row.rule_name]
            if failing:
                entity[model.error] = row.rule_name
                entity[model.failures] = failing
        if passes > 1 and _count(levels, model) > fired_before:
            entity[model.passes] = (entity.get(model.passes) or 0) + 1
    return entity


def _count(levels: list[list[list[dict]]], model: RuleModel) -> int:
    return sum(len(scope[0].get(model.trace) or []) for level in levels for scope in level)
