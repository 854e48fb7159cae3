"""Declarative rules applied to nested entities as Spark column expressions.

A rule belongs to a group, has a priority and a level, and says *when* it
applies to a node and what it *sets* on that node. It reads its own node and
its ancestors (and, for rules that summarise descendants, their lists) and
writes only its own node; it never sees another entity. Rules run by
descending priority, then by name, each once over every node of its level,
each seeing the writes of earlier rules. Within a rule every assignment reads
the state from before that rule.

A rule fires at most once per node and appends its name to the node's
trace. A rule with a ``require`` guard that does not hold on a node where
the condition holds leaves that node alone, still applies to the entity's
other nodes, and marks the entity with its name as the error; every later
rule and pass then skips the entity, which is still output with the writes
made so far.

Each rule becomes one projection over the entity rows: nested ``transform``
for child levels, ``aggregate``/``exists`` for failure checks. Nothing is
evaluated row by row in Python, the entity never leaves its partition, and
the plan grows linearly with the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from canopy.functions.scalar import add_days, first_char, is_valid_date, join_fields
from canopy.session import checkpoint_root


@dataclass(frozen=True)
class RuleModel:
    """Shape of the entities rules run on.

    ``levels`` lists ``(level_name, children_field)`` root first; the root
    level's fields are top-level columns, deeper levels live in nested lists.
    ``targets`` names the fields each level's rules may write.
    """

    levels: tuple[tuple[str, str | None], ...]
    targets: dict[str, tuple[str, ...]] = field(default_factory=dict)
    trace: str = "rulesTriggered"
    error: str = "ruleError"
    failures: str = "ruleFailures"
    passes: str = "firingPasses"

    def depth(self, level: str) -> int:
        for i, (name, _) in enumerate(self.levels):
            if name == level:
                return i
        raise ValueError(f"unknown level {level!r}; known: {[n for n, _ in self.levels]}")

    def level_fields(self, schema: StructType) -> list[list[str]]:
        """Field names of every level, read from the entity schema."""
        out: list[list[str]] = []
        st: StructType = schema
        for i, (_, children) in enumerate(self.levels):
            out.append([f.name for f in st.fields if f.name != children])
            if children is not None:
                arr = st[children].dataType
                assert isinstance(arr, ArrayType) and isinstance(arr.elementType, StructType)
                st = arr.elementType
        return out


class Scope:
    """Field access for one node: its own fields, then its ancestors' fields."""

    def __init__(self, model: RuleModel, fields: list[list[str]], nodes: list[Column | None]):
        self._model = model
        self._fields = fields
        self._nodes = nodes  # one per depth down to the current node; None for the root

    @property
    def depth(self) -> int:
        return len(self._nodes) - 1

    def _get(self, depth: int, name: str) -> Column:
        node = self._nodes[depth]
        return F.col(name) if node is None else node[name]

    def __getitem__(self, name: str) -> Column:
        for d in range(self.depth, -1, -1):
            if name in self._fields[d]:
                return self._get(d, name)
        raise KeyError(f"field {name!r} is not readable from level {self._model.levels[self.depth][0]!r}")

    def children(self) -> Column:
        """The current node's child list."""
        name = self._model.levels[self.depth][1]
        if name is None:
            raise ValueError("leaf level has no children")
        return self._get(self.depth, name)

    def descendants(self, level: str) -> Column:
        """All nodes of ``level`` below the current node, as one list."""
        target = self._model.depth(level)
        if target <= self.depth:
            raise ValueError(f"{level!r} is not below the current level")
        arr = self.children()
        for d in range(self.depth + 1, target):
            arr = F.flatten(F.transform(arr, _field_getter(self._model.levels[d][1])))
        return arr


def _field_getter(name: str):
    # One-argument lambdas only: Spark reads a second argument as the element index.
    return lambda x: x[name]


Expr = Callable[[Scope], Column]


@dataclass(frozen=True)
class Rule:
    """One rule. ``reads`` lists the fields its condition reads; ``uses`` every
    field its condition, assignments and guard read (None when unknown).

    Rules whose condition reads descendants must leave ``reads`` as None, so
    that repeated passes are driven to a fixed point by checking progress
    instead of by the static bound. Known ``uses`` let consecutive rules of one
    level share a single projection when none reads what an earlier one writes.
    """

    name: str
    level: str
    when: Expr
    set: tuple[tuple[str, Expr], ...]
    priority: int = 0
    group: str = "default"
    require: Expr | None = None
    reads: frozenset[str] | None = None
    uses: frozenset[str] | None = None

    @property
    def writes(self) -> frozenset[str]:
        return frozenset(f for f, _ in self.set)


def order_rules(rules: Iterable[Rule], group: str | None = None) -> list[Rule]:
    """The rules of ``group`` (all if None) in firing order: priority descending, then name."""
    chosen = [r for r in rules if group is None or r.group == group]
    names = [r.name for r in chosen]
    if len(set(names)) != len(names):
        raise ValueError("rule names must be unique")
    return sorted(chosen, key=lambda r: (-r.priority, r.name))


def stable_pass_bound(rules: Sequence[Rule]) -> int | None:
    """Passes after which no further pass can fire, or None when it must be measured.

    A rule can newly fire in a later pass only if a rule that runs after it
    wrote a field its condition reads. If such dependencies form no cycle, the
    number of firing passes is at most one plus the largest number of backward
    steps along a path of the write-read graph. A rule's dependency on itself
    does not count, since it fires at most once on a node.
    """
    if any(r.reads is None for r in rules):
        return None
    after = [{j for j, r in enumerate(rules) if i != j and w.writes & r.reads} for i, w in enumerate(rules)]
    waiting = [sum(j in nexts for nexts in after) for j in range(len(rules))]
    ready = [i for i, n in enumerate(waiting) if not n]
    steps = [0] * len(rules)
    for i in ready:  # grows while rules become free of unvisited writers
        for j in after[i]:
            steps[j] = max(steps[j], steps[i] + (i > j))
            waiting[j] -= 1
            if not waiting[j]:
                ready.append(j)
    return max(steps, default=0) + 1 if len(ready) == len(rules) else None


def still_to_fire(rules: Sequence[Rule]) -> list[Rule]:
    """The ordered rules that can fire anywhere once a whole pass of ``rules`` has run.

    The condition of any other rule reads only what was final when the pass came to it.
    """
    if any(r.reads is None for r in rules):
        return list(rules)
    found = {i for i, r in enumerate(rules) if any(w.writes & r.reads for w in rules[i + 1 :])}
    while more := {i for i, r in enumerate(rules) if i not in found and any(rules[j].writes & r.reads for j in found)}:
        found |= more
    return [r for i, r in enumerate(rules) if i in found]


def fuse_rules(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Split ordered rules into blocks that can share one projection.

    A block holds consecutive rules, of any levels. A rule joins the block
    only if every field it uses is untouched by the earlier rules of the
    block, so evaluating the whole block against the entity as it was before
    the block gives exactly the sequential result. A rule with a guard ends
    its block, because a failure must stop the rules after it.
    """
    blocks: list[list[Rule]] = []
    for r in rules:
        block = blocks[-1] if blocks else None
        if (
            block
            and block[-1].require is None
            and r.uses is not None
            and all(x.uses is not None for x in block)
            and not (r.uses & frozenset().union(*[x.writes for x in block]))
        ):
            block.append(r)
        else:
            blocks.append([r])
    return blocks


class RuleEngine:
    """Applies ordered rules to entity rows shaped as ``model`` describes."""

    def __init__(self, model: RuleModel):
        self.model = model

    # -- validation ---------------------------------------------------------

    def validate(self, rules: Sequence[Rule], schema: StructType) -> None:
        fields = self.model.level_fields(schema)
        for r in rules:
            d = self.model.depth(r.level)
            allowed = self.model.targets.get(r.level)
            for f in r.writes:
                if f not in fields[d]:
                    raise ValueError(f"rule {r.name}: {f!r} is not a field of level {r.level!r}")
                if allowed is not None and f not in allowed:
                    raise ValueError(f"rule {r.name}: {f!r} is not a target field of level {r.level!r}")
            readable = {f for lv in fields[: d + 1] for f in lv}
            for f in r.reads or ():
                if f not in readable:
                    raise ValueError(f"rule {r.name}: {f!r} is not readable from level {r.level!r}")

    # -- expressions --------------------------------------------------------

    def total_fired(self, fields: list[list[str]]) -> Column:
        """Number of rule names recorded on the entity and all its nodes."""
        m = self.model

        def below(depth: int, node: Column) -> Column:
            own = F.size(node[m.trace])
            children = m.levels[depth][1]
            if children is None:
                return own
            return own + F.aggregate(node[children], F.lit(0), lambda acc, x: acc + below(depth + 1, x))

        root_children = m.levels[0][1]
        total = F.size(F.col(m.trace))
        if root_children is not None:
            total = total + F.aggregate(F.col(root_children), F.lit(0), lambda acc, x: acc + below(1, x))
        return total

    def _node_logic(self, rule: Rule, scope: Scope, node_trace: Column):
        name = F.lit(rule.name)
        active = F.coalesce(rule.when(scope), F.lit(False)) & ~F.coalesce(F.array_contains(node_trace, name), F.lit(False))
        if rule.require is None:
            return active, None
        ok = F.coalesce(rule.require(scope), F.lit(False))
        return active & ok, active & ~ok

    def _changes(self, run: Sequence[Rule], fires: Sequence[Column], scope: Scope, node: Column | None) -> dict[str, Column]:
        """New values of the fields a run of rules writes, and of the trace, all
        evaluated on the node as it was; unchanged fields are not rebuilt."""
        m = self.model
        get = (lambda f: F.col(f)) if node is None else (lambda f: node[f])
        writers: dict[str, list[tuple[Column, Column]]] = {}
        for rule, fire in zip(run, fires):
            for f, fn in rule.set:
                writers.setdefault(f, []).append((fire, fn(scope)))
        out: dict[str, Column] = {}
        for f, options in writers.items():
            # The last rule that fires wins.
            expr = None
            for fire, value in reversed(options):
                expr = F.when(fire, value) if expr is None else expr.when(fire, value)
            out[f] = expr.otherwise(get(f))
        trace = get(m.trace)
        if len(run) == 1:
            out[m.trace] = F.when(fires[0], F.array_append(trace, F.lit(run[0].name))).otherwise(trace)
        else:
            fired = F.array_compact(F.array(*[F.when(fire, F.lit(r.name)) for r, fire in zip(run, fires)]))
            out[m.trace] = F.concat(trace, fired)
        return out

    def apply_rule(self, df: DataFrame, rule: Rule, fields: list[list[str]]) -> DataFrame:
        return self.apply_run(df, [rule], fields)

    def apply_run(self, df: DataFrame, block: Sequence[Rule], fields: list[list[str]]) -> DataFrame:
        """One projection applying a block of rules (see ``fuse_rules``).

        Each level's rules rebuild that level's nodes inside one nested
        ``transform``; levels without rules in the block are passed through.
        """
        m = self.model
        by_depth: dict[int, list[Rule]] = {}
        for r in block:
            by_depth.setdefault(m.depth(r.level), []).append(r)
        deepest = max(by_depth)
        guarded = block[-1] if block[-1].require is not None else None
        guard_depth = m.depth(guarded.level) if guarded is not None else None
        ok = F.col(m.error).isNull()

        def fires_for(depth: int, scope: Scope, trace: Column) -> list[Column]:
            return [self._node_logic(r, scope, trace)[0] for r in by_depth.get(depth, [])]

        out: dict[str, Column] = {}
        root_scope = Scope(m, fields, [None])
        if 0 in by_depth:
            fires = [ok & f for f in fires_for(0, root_scope, F.col(m.trace))]
            for f, c in self._changes(by_depth[0], fires, root_scope, None).items():
                out[f] = c.alias(f)

        def rebuild_list(depth: int, nodes: list[Column | None], arr: Column) -> Column:
            # ``arr`` holds the nodes at ``depth``; rebuild each of them.
            def per_node(x: Column) -> Column:
                sc_nodes = nodes + [x]
                scope = Scope(m, fields, sc_nodes)
                changes = self._changes(by_depth[depth], fires_for(depth, scope, x[m.trace]), scope, x) if depth in by_depth else {}
                children = m.levels[depth][1]
                if depth < deepest and children is not None:
                    changes[children] = rebuild_list(depth + 1, sc_nodes, x[children])
                # Only the changed fields are replaced; the others keep their place.
                node = x
                for f, c in changes.items():
                    node = node.withField(f, c)
                return node

            return F.transform(arr, per_node)

        root_children = m.levels[0][1]
        if deepest > 0:
            new_children = rebuild_list(1, [None], F.col(root_children))
            out[root_children] = F.when(ok, new_children).otherwise(F.col(root_children)).alias(root_children)

        def count_failures(depth: int, nodes: list[Column | None], arr: Column) -> Column:
            if depth == guard_depth:
                def failing(x: Column) -> Column:
                    scope = Scope(m, fields, nodes + [x])
                    _, fail = self._node_logic(guarded, scope, x[m.trace])
                    return fail

                return F.size(F.filter(arr, failing))
            children = m.levels[depth][1]
            return F.aggregate(arr, F.lit(0), lambda acc, x: acc + count_failures(depth + 1, nodes + [x], x[children]))

        if guarded is None:
            return df.select(*[out.get(c, F.col(c)) for c in df.columns])
        if guard_depth == 0:
            _, fail = self._node_logic(guarded, root_scope, F.col(m.trace))
            n_fail = F.when(ok & fail, F.lit(1)).otherwise(F.lit(0))
        else:
            # The failure count reads the entity as it was before the block, in the same projection.
            n_fail = F.when(ok, count_failures(1, [None], F.col(root_children))).otherwise(F.lit(0))
        staged = df.select(*[out.get(c, F.col(c)) for c in df.columns], n_fail.alias("__fail"))
        failed = F.col("__fail") > 0
        return staged.select(
            *[
                F.when(failed, F.lit(guarded.name)).otherwise(F.col(c)).alias(c)
                if c == m.error
                else F.when(failed, F.col("__fail")).otherwise(F.col(c)).alias(c)
                if c == m.failures
                else F.col(c)
                for c in df.columns
            ]
        )

    # -- passes -------------------------------------------------------------

    def prepare(self, df: DataFrame) -> DataFrame:
        m = self.model
        add = {}
        if m.error not in df.columns:
            add[m.error] = F.lit(None).cast(StringType())
        if m.failures not in df.columns:
            add[m.failures] = F.lit(None).cast(IntegerType())
        if m.passes not in df.columns:
            add[m.passes] = F.lit(0)
        return df.withColumns(add) if add else df

    def run_pass(self, df: DataFrame, rules: Sequence[Rule], track: bool = True) -> DataFrame:
        """One pass of ordered rules; with ``track`` it also counts the pass if it fired."""
        m = self.model
        fields = m.level_fields(df.schema)
        cur = df.withColumn("__fired_before", self.total_fired(fields)) if track else df
        for run in fuse_rules(rules):
            cur = self.apply_run(cur, run, fields)
        if not track:
            return cur
        progressed = self.total_fired(fields) > F.col("__fired_before")
        return cur.withColumn(m.passes, F.col(m.passes) + F.when(progressed, 1).otherwise(0)).drop("__fired_before")

    def apply(self, df: DataFrame, rules: Iterable[Rule], group: str | None = None, passes: int | None = 1) -> DataFrame:
        """Apply the rules of ``group``; ``passes=None`` repeats passes until none fires.

        Adds the entity columns ``ruleError`` (first failed rule), ``ruleFailures``
        (nodes that failed it) and ``firingPasses`` (passes that fired a rule;
        counted when more than one pass may run).
        """
        ordered = order_rules(rules, group)
        self.validate(ordered, df.schema)
        cur = self.prepare(df)
        if not ordered:
            return cur
        if passes is None:
            passes = stable_pass_bound(ordered)
            if passes is None:
                return self._until_stable(cur, ordered)
            for _ in range(passes):
                cur = self.run_pass(cur, ordered, track=True)
            return cur
        for _ in range(passes):
            cur = self.run_pass(cur, ordered, track=passes > 1)
        return cur

    def _until_stable(self, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        # No static bound: run a pass, keep the result in the shared checkpoint
        # folder (cutting the lineage), and stop after the first pass that
        # fires nothing anywhere. Rules fire at most once per node, so this ends.
        checkpoint_root(df.sparkSession)
        cur, before = df, 0
        while True:
            cur = self.run_pass(cur, rules).checkpoint(eager=True)
            after = cur.select(F.sum(self.model.passes)).first()[0] or 0
            if after == before:
                return cur
            before = after


# ---------------------------------------------------------------------------
# Rules kept in a table

COND_OPS = ("is_null", "not_null", "equals", "in")
SET_OPS = ("const", "copy", "join", "first_char", "map", "add_days")


@dataclass(frozen=True)
class RuleRow:
    """One row of a rule table (see ``compile_rule_table``)."""

    rule_name: str
    rule_group: str
    priority: int
    level: str
    cond_field: str
    cond_op: str
    cond_value: str | None
    set_field: str
    set_op: str
    set_arg: str | None
    require_date: str | None = None
    enabled: bool = True


def _readable(model: RuleModel, fields: list[list[str]], level: str) -> set[str]:
    d = model.depth(level)
    return {f for lv in fields[: d + 1] for f in lv if f != model.trace}


def compile_rule(row: RuleRow, model: RuleModel, fields: list[list[str]]) -> Rule:
    """Turn one rule-table row into a Rule, rejecting unknown fields, levels and operations."""
    name = row.rule_name
    if row.level not in [lv for lv, _ in model.levels]:
        raise ValueError(f"rule {name}: unknown level {row.level!r}")
    readable = _readable(model, fields, row.level)
    d = model.depth(row.level)

    def need(f: str, what: str) -> str:
        if f not in readable:
            raise ValueError(f"rule {name}: {what} {f!r} is not a field readable at level {row.level!r}")
        return f

    cf = need(row.cond_field, "condition field")
    op = row.cond_op
    if op not in COND_OPS:
        raise ValueError(f"rule {name}: unknown condition operation {op!r}")
    value = row.cond_value
    if op == "is_null":
        when = lambda s: s[cf].isNull()
    elif op == "not_null":
        when = lambda s: s[cf].isNotNull()
    elif op == "equals":
        when = lambda s: s[cf] == F.lit(value)
    else:
        options = [] if value is None else value.split(",")
        when = lambda s: s[cf].isin(options)

    sf = row.set_field
    allowed = model.targets.get(row.level)
    if sf not in fields[d] or sf == model.trace or (allowed is not None and sf not in allowed):
        raise ValueError(f"rule {name}: {sf!r} is not a target field of level {row.level!r}")
    sop, arg = row.set_op, row.set_arg
    if sop not in SET_OPS:
        raise ValueError(f"rule {name}: unknown set operation {sop!r}")
    used = {cf}
    if sop == "const":
        setter = lambda s: F.lit(arg).cast(StringType())
    elif sop == "copy":
        src = need(arg or "", "source field")
        used.add(src)
        setter = lambda s: s[src]
    elif sop == "join":
        parts = [need(p, "joined field") for p in (arg or "").split(",")]
        used.update(parts)
        setter = lambda s: join_fields([s[p] for p in parts])
    elif sop == "first_char":
        src = need(arg or "", "source field")
        used.add(src)
        setter = lambda s: first_char(s[src])
    elif sop == "map":
        pairs = []
        for item in (arg or "").split(","):
            if "=" not in item:
                raise ValueError(f"rule {name}: map entry {item!r} is not K=V")
            k, v = item.split("=", 1)
            pairs.append((k, v))

        def setter(s: Scope, pairs=tuple(pairs)) -> Column:
            key = s[cf]
            expr = None
            for k, v in pairs:
                expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
            return expr if expr is not None else F.lit(None).cast(StringType())
    else:
        try:
            src_name, days_text = (arg or "").split(",")
            days = int(days_text)
        except ValueError as exc:
            raise ValueError(f"rule {name}: add_days needs 'field,N', got {arg!r}") from exc
        src = need(src_name, "date field")
        used.add(src)
        setter = lambda s: add_days(s[src], days)

    require = None
    if row.require_date:
        rf = need(row.require_date, "required date field")
        used.add(rf)
        require = lambda s: is_valid_date(s[rf])

    return Rule(
        name=name,
        level=row.level,
        when=when,
        set=((sf, setter),),
        priority=int(row.priority),
        group=row.rule_group,
        require=require,
        reads=frozenset({cf}),
        uses=frozenset(used),
    )


def compile_rule_table(rows: Iterable[RuleRow], model: RuleModel, entity_schema: StructType) -> list[Rule]:
    """Compile the enabled rows of a rule table. Disabled rules never run."""
    fields = model.level_fields(entity_schema)
    out = [compile_rule(r, model, fields) for r in rows if r.enabled]
    names = [r.name for r in out]
    if len(set(names)) != len(names):
        raise ValueError("rule names must be unique")
    return out


def load_rule_table(table: DataFrame) -> list[RuleRow]:
    """Read a rule table (a small, fixed-size catalog of rules) to the driver.

    Rules are code, not data: they are compiled into the query plan once.
    """
    cols = [f.name for f in RuleRow.__dataclass_fields__.values()]
    rows = table.select(*cols).collect()
    return [RuleRow(**r.asDict()) for r in rows]
