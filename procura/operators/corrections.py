"""Hand-written correction rules: drops, then fixes.

Rules are a small specification written by people (one JSON object per rule),
so they are read once on the driver and compiled into ``Column`` expressions:
the corrected table is a single projection and filter chain over the input, no
join and no shuffle.  The rule table is control data; it never grows with the
register.

Semantics:

* Drop rules run first, in position order.  A row is dropped when every key's
  column equals the rule's value.  Empty rules do nothing; NULL never matches.
* Fix rules then run in position order.  Keys ending ``_new`` assign to the
  column without the suffix, the other keys are conditions.  A rule without
  assignments does nothing; one without conditions applies to all rows.  Each
  assignment is applied on its own, on the rows that meet all conditions at that
  moment, so an assignment that changes a condition column keeps the rule's
  later assignments from matching.
* Rule keys name columns in any letter case; an unknown column is an error.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.binding import let

ASSIGN_SUFFIX = "_new"


@dataclass(frozen=True)
class Rule:
    """One correction rule: ordered (key, value) pairs as written."""

    section: str
    position: int
    items: tuple[tuple[str, Any], ...]
    rule_id: int | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def conditions(self) -> list[tuple[str, Any]]:
        if self.section == "Drop":
            return list(self.items)
        return [(k, v) for k, v in self.items if not k.endswith(ASSIGN_SUFFIX)]

    @property
    def assignments(self) -> list[tuple[str, Any]]:
        if self.section == "Drop":
            return []
        return [(k[: -len(ASSIGN_SUFFIX)], v) for k, v in self.items if k.endswith(ASSIGN_SUFFIX)]


def _as_list(section: Any) -> list[dict]:
    if section is None:
        return []
    if isinstance(section, dict):
        return [section]
    return list(section)


def rules_from_spec(spec: dict) -> list[Rule]:
    """Rules from a ``{"Fix": [...], "Drop": [...]}`` document; either section may be
    absent, a list or a single object."""
    rules = []
    for section in ("Drop", "Fix"):
        for i, obj in enumerate(_as_list(spec.get(section)), start=1):
            rules.append(Rule(section, i, tuple(obj.items())))
    return rules


def rules_from_table(fix_rules: DataFrame) -> list[Rule]:
    """Read the rule table (``rule_id, section, position, rule``) in section and
    position order.  The table is hand-written control data, read on the driver."""
    rows = (
        fix_rules.select("rule_id", "section", "position", "rule")
        .orderBy("section", "position", "rule_id")
        .collect()
    )
    rules = []
    for r in rows:
        section = (r["section"] or "").strip().capitalize()
        obj = json.loads(r["rule"]) if r["rule"] else {}
        if not isinstance(obj, dict):
            raise ValueError(f"rule {r['rule_id']} is not a JSON object")
        rules.append(Rule(section, int(r["position"]), tuple(obj.items()), rule_id=r["rule_id"]))
    return ordered(rules)


def ordered(rules: Iterable[Rule]) -> list[Rule]:
    """Drops first, then fixes, each by position."""
    rules = list(rules)
    drops = sorted((r for r in rules if r.section == "Drop"), key=lambda r: r.position)
    fixes = sorted((r for r in rules if r.section == "Fix"), key=lambda r: r.position)
    return drops + fixes


class _Resolver:
    def __init__(self, df: DataFrame):
        self.schema = {f.name: f.dataType for f in df.schema.fields}
        self.by_lower: dict[str, str] = {}
        for name in df.columns:
            self.by_lower.setdefault(name.lower(), name)

    def column(self, key: str) -> str:
        name = self.by_lower.get(key.lower())
        if name is None:
            raise KeyError(f"correction rule names unknown column {key!r}")
        return name

    def value(self, name: str, v: Any) -> Column:
        if v is None:
            return F.lit(None).cast(self.schema[name])
        if isinstance(v, (dict, list)):
            v = json.dumps(v, ensure_ascii=False)
        return F.lit(v).try_cast(self.schema[name])


def _condition(res: _Resolver, conditions: Sequence[tuple[str, Any]]) -> Column:
    """All conditions hold; NULL (on either side) never matches."""
    cond = F.lit(True)
    for key, value in conditions:
        name = res.column(key)
        cond = cond & F.coalesce(F.col(f"`{name}`") == res.value(name, value), F.lit(False))
    return cond


def _check(res: _Resolver, rules: Sequence[Rule]) -> None:
    for r in rules:
        for k, _ in r.conditions:
            res.column(k)
        for k, _ in r.assignments:
            res.column(k)


def _drop_condition(res: _Resolver, drops: Sequence[Rule]) -> Column:
    """True for rows some drop rule matches.

    Rules are grouped by the columns they test; each group becomes one membership
    test of a struct of those columns, so every column is referenced once per
    group however many rules there are.  A rule with a NULL value never matches
    and is left out.
    """
    shapes: dict[tuple[str, ...], list[list[Any]]] = {}
    for r in drops:
        if any(v is None for _, v in r.conditions):
            continue
        cols = tuple(res.column(k) for k, _ in r.conditions)
        order = sorted(range(len(cols)), key=lambda i: cols[i])
        shape = tuple(cols[i] for i in order)
        shapes.setdefault(shape, []).append([r.conditions[i][1] for i in order])
    match = F.lit(False)
    for shape, values in shapes.items():
        row = F.struct(*[F.col(f"`{c}`").alias(f"f{i}") for i, c in enumerate(shape)])
        rules = [
            F.struct(*[res.value(c, v).alias(f"f{i}") for i, (c, v) in enumerate(zip(shape, vals))])
            for vals in values
        ]
        not_null = F.lit(True)
        for c in dict.fromkeys(shape):
            not_null = not_null & F.col(f"`{c}`").isNotNull()
        match = match | (not_null & row.isin(*rules))
    return match


def apply_drops(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    res = _Resolver(df)
    drops = [r for r in ordered(rules) if r.section == "Drop" and r.items]
    _check(res, drops)
    if not drops:
        return df
    return df.where(~F.coalesce(_drop_condition(res, drops), F.lit(False)))


def _state_condition(res: _Resolver, state: Column, conditions: Sequence[tuple[str, Any]]) -> Column:
    cond = F.lit(True)
    for key, value in conditions:
        name = res.column(key)
        cond = cond & F.coalesce(state[name] == res.value(name, value), F.lit(False))
    return cond


def apply_fixes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply fix rules in order, one assignment at a time.

    The columns the rules read or write travel as one struct; every assignment
    is a step that binds the previous struct once (``let``) and rebuilds it.
    The plan therefore grows linearly with the number of assignments, also when
    a later filter on an assigned column is pushed down through the rules.
    """
    res = _Resolver(df)
    fixes = [r for r in ordered(rules) if r.section == "Fix"]
    _check(res, fixes)
    steps = [
        (r, res.column(key), value)
        for r in fixes
        if r.items and r.assignments
        for key, value in r.assignments
    ]
    if not steps:
        return df
    assigned = list(dict.fromkeys(name for _, name, _ in steps))
    involved = list(dict.fromkeys(assigned + [res.column(k) for r, _, _ in steps for k, _ in r.conditions]))
    state = F.struct(*[F.col(f"`{c}`").alias(c) for c in involved])
    def step(rule: Rule, name: str, value: Any):
        def body(s: Column) -> Column:
            cond = _state_condition(res, s, rule.conditions)
            return F.struct(
                *[
                    (F.when(cond, res.value(name, value)).otherwise(s[c]) if c == name else s[c]).alias(c)
                    for c in involved
                ]
            )

        return body

    for rule, name, value in steps:
        state = let(state, step(rule, name, value))
    # Conditions on columns no rule assigns hold or fail for good, so rows that
    # meet none of them skip the chain; the rules only touch the rows they name.
    may_match = F.lit(False)
    rules_with_steps = list({id(r): r for r, _, _ in steps}.values())
    for rule in rules_with_steps:
        fixed_conds = [(k, v) for k, v in rule.conditions if res.column(k) not in assigned]
        may_match = may_match | _condition(res, fixed_conds)
    original = F.struct(*[F.col(f"`{c}`").alias(c) for c in involved])
    state = F.when(may_match, state).otherwise(original)
    fixed = df.withColumn("__fixed", state)
    return fixed.select(
        *[F.col("__fixed")[c].alias(c) if c in assigned else F.col(f"`{c}`") for c in df.columns]
    )


def apply_corrections(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All drops, then all fixes."""
    return apply_fixes(apply_drops(df, rules), rules)


def rule_effects(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule, rows it matched and changed when it ran, measured in one pass.

    Every rule's effect is tracked as boolean columns along the same projection
    chain that applies the rules, then counted by a single aggregation.
    """
    res = _Resolver(df)
    rules = ordered(rules)
    _check(res, rules)
    out = df.withColumn("__dropped", F.lit(False))
    flags: list[tuple[int, str, str]] = []
    for i, r in enumerate(rules):
        m, ch = f"__m{i}", f"__c{i}"
        flags.append((i, m, ch))
        if r.section == "Drop":
            if not r.items:
                out = out.withColumns({m: F.lit(False), ch: F.lit(False)})
                continue
            hit = ~F.col("__dropped") & _condition(res, r.conditions)
            out = out.withColumn(m, hit).withColumn(ch, F.col(m)).withColumn(
                "__dropped", F.col("__dropped") | F.col(m)
            )
            continue
        if not r.items or not r.assignments:
            out = out.withColumns({m: F.lit(False), ch: F.lit(False)})
            continue
        alive = ~F.col("__dropped")
        out = out.withColumn(m, alive & _condition(res, r.conditions))
        assigned = list(dict.fromkeys(res.column(k) for k, _ in r.assignments))
        out = out.withColumns({f"__old{i}_{j}": F.col(f"`{a}`") for j, a in enumerate(assigned)})
        for key, value in r.assignments:
            name = res.column(key)
            cond = alive & _condition(res, r.conditions)
            out = out.withColumn(name, F.when(cond, res.value(name, value)).otherwise(F.col(f"`{name}`")))
        changed = F.lit(False)
        for j, a in enumerate(assigned):
            changed = changed | ~F.col(f"`{a}`").eqNullSafe(F.col(f"__old{i}_{j}"))
        out = out.withColumn(ch, alive & changed)
    if not flags:
        return df.sparkSession.createDataFrame(
            [], "rule_id bigint, section string, position int, matched bigint, changed bigint"
        )
    counts = out.agg(*[F.count_if(F.col(m)).alias(m) for _, m, _ in flags], *[F.count_if(F.col(c)).alias(c) for _, _, c in flags])
    entries = [
        F.struct(
            F.lit(r.rule_id).cast("bigint").alias("rule_id"),
            F.lit(r.section).alias("section"),
            F.lit(r.position).cast("int").alias("position"),
            F.col(m).cast("bigint").alias("matched"),
            F.col(c).cast("bigint").alias("changed"),
        )
        for (i, m, c), r in zip(flags, rules)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("s")).select("s.*")
