"""What one pass of table rules would give if a single rule were switched on or off, for every rule at once.

Rows are flat, as in ``canopy.operators.flat_rules``. A switched rule can only change
fields that it writes, or that later rules work out from those. So for each rule, only
these fields are worked out again, by the rules that they depend on. The rest of an
entity matters through one thing alone: the first rule whose required date failed on any
of its nodes. Most rules leave that as it is, and then it is found once for all of them.
"""

from __future__ import annotations

from itertools import zip_longest
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopy.operators.rules import Rule, RuleModel, Scope


def deciding(rules: Sequence[Rule], wanted: frozenset[str] = frozenset(), dates: bool = False) -> tuple[Rule, ...]:
    """Those of the ordered rules on which the ``wanted`` fields depend or, with ``dates``, whether a required date fails."""
    found: list[Rule] = []
    for rule in reversed(rules):
        if rule.writes & wanted or (dates and rule.require is not None):
            wanted |= rule.uses
            found.insert(0, rule)
    return tuple(found)


def can_change(rules: Sequence[Rule], switched: Rule, errors_too: bool) -> frozenset[str]:
    """Fields that may end up different once ``switched``, one of the ordered ``rules``, does or doesn't run.

    ``errors_too``: whether it also decides which entities the later rules skip.
    """
    changed = switched.writes
    for rule in rules[rules.index(switched) + 1 :]:
        if errors_too or rule.uses & changed:
            changed |= rule.writes
    return changed


class _Runs:
    """Lists of rules applied to the same rows side by side, each with columns of its own for the fields it has changed.

    What a rule says about a row is worked out once for all lists in which the fields it uses are the same.
    """

    def __init__(self, rules: Sequence[Rule], model: RuleModel, entity_schema: StructType):
        self.numbers = {r.name: i for i, r in enumerate(rules)}
        self.model, self.fields = model, model.level_fields(entity_schema)
        self.said: dict[tuple, str] = {}

    def _say(self, rule: Rule, names: dict[str, str]) -> tuple[str, dict[str, Column]]:
        """The prefix of the columns that hold what ``rule`` says where fields have these ``names``, and those columns if they are new."""
        key = rule.name, *(names.get(f, f) for f in sorted(rule.uses))
        if key in self.said:
            return self.said[key], {}
        prefix = self.said[key] = f"__said{len(self.said)}"
        values = {f: F.col(names.get(f, f)) for level in self.fields for f in level}
        scope = Scope(self.model, self.fields, [values] * (self.model.depth(rule.level) + 1))
        when, holds = (F.coalesce(say(scope), F.lit(False)) if say else F.lit(True) for say in (rule.when, rule.require))
        return prefix, {f"{prefix}_when": when, f"{prefix}_holds": holds} | {f"{prefix}_{f}": value(scope) for f, value in rule.set}

    def apply(self, rows: DataFrame, lists: dict[str, Sequence[Rule]], stops: Sequence[str], find_stops: bool = False) -> tuple[DataFrame, list[dict[str, str]]]:
        """Rows after each of the named ``lists``, and for each the names of the fields it has changed.

        The column in ``stops`` numbers the failed rule of the row's entity, if any; with ``find_stops``, that of the row is put there.
        """
        names: list[dict[str, str]] = [{} for _ in lists]
        for rules in zip_longest(*lists.values()):
            said, new = {}, {}
            for run, stop, rule, changed in zip(lists, stops, rules, names):
                if rule is None:
                    continue
                prefix, columns = self._say(rule, changed)
                said |= columns
                number, when, holds = self.numbers[rule.name], F.col(f"{prefix}_when"), F.col(f"{prefix}_holds")
                fires = (F.col(stop).isNull() | (F.col(stop) >= number)) & when
                new |= {f"{run}_{f}": F.when(fires & holds, F.col(f"{prefix}_{f}")).otherwise(F.col(changed.get(f, f))) for f in rule.writes}
                if find_stops and rule.require is not None:
                    new[stop] = F.when(F.col(stop).isNull() & fires & ~holds, F.lit(number)).otherwise(F.col(stop))
                changed |= {f: f"{run}_{f}" for f in rule.writes}
            rows = rows.withColumns(said).withColumns(new)
        return rows, names


def switched_changes(rows: DataFrame, rules: Sequence[Rule], enabled: set[str], model: RuleModel, entity_schema: StructType, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """``keys`` of every row and, for each rule, the fields of ``compare`` that differ once it alone is switched.

    ``rules`` come in firing order, those not ``enabled`` included; ``change0`` is for the
    first. It is a number with one bit for each field. Nulls are equal.
    """
    runs = _Runs(rules, model, entity_schema)
    lists = [[r for r in rules if r.name in enabled], *([r for r in rules if (r.name in enabled) != (r is switched)] for switched in rules)]

    # Lists with the same rules behind their required dates fail on the same entities.
    behind = [deciding(chosen, dates=True) for chosen in lists]
    stops = {chosen: f"__stop{i}" for i, chosen in enumerate(dict.fromkeys(behind))}
    stop_of = [stops[chosen] for chosen in behind]
    rows = rows.withColumns({stop: F.lit(None).cast("int") for stop in stops.values()})
    if any(stops):
        rows, _ = runs.apply(rows, {f"{stop}_of": chosen for chosen, stop in stops.items()}, list(stops.values()), find_stops=True)
        entity = Window.partitionBy(*keys)
        rows = rows.withColumns({stop: F.min(stop).over(entity) for chosen, stop in stops.items() if chosen})

    changed = [frozenset(compare) & can_change(rules, rule, stop != stop_of[0]) for rule, stop in zip(rules, stop_of[1:])]
    wanted = [frozenset().union(*changed), *changed]
    rows, (stored, *switched) = runs.apply(rows, {f"__run{i}": deciding(chosen, want) for i, (chosen, want) in enumerate(zip(lists, wanted))}, stop_of)

    def differing(names: dict[str, str], want: frozenset[str]) -> Column:
        bits = F.lit(0).cast("long")
        for i, field in enumerate(compare):
            if field in want:
                bits = bits.bitwiseOR(F.when(F.col(stored.get(field, field)).eqNullSafe(F.col(names.get(field, field))), F.lit(0)).otherwise(F.lit(1 << i)).cast("long"))
        return bits

    return rows.select(*keys, *[differing(names, want).alias(f"change{i}") for i, (names, want) in enumerate(zip(switched, changed))])
