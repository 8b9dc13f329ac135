"""Conflicting rules, against a comparison of every rule with every row and every other rule."""

import json
import os
import random
from itertools import combinations

import pytest

from procura.operators import rule_conflicts

KINDS = {"bigint": int, "int": int, "double": float, "string": str}


def plain(rows, types, rules):
    """``rules`` are ``(source, id, section, text)`` in list order."""
    column = {c.lower(): c for c in types}

    def typed(key, value):
        return column[key.lower()], None if value is None else KINDS[types[column[key.lower()]]](value)

    parsed = []
    for source, number, section, text in rules:
        fix = section.strip().capitalize() == "Fix"
        items = json.loads(text).items()
        needs = dict(typed(k, v) for k, v in items if not (fix and k.endswith("_new")))
        sets = dict(typed(k[:-4], v) for k, v in items if fix and k.endswith("_new"))
        if (sets if fix else needs) and None not in needs.values():
            met = {i for i, r in enumerate(rows) if all(r[c] == v for c, v in needs.items())}
            parsed.append((source, number, needs, sets, met))
    out = set()
    for (s, i, needs, sets, met), (t, j, needs2, sets2, met2) in combinations(parsed, 2):
        both = needs.keys() & needs2.keys()
        back = {c for c in both if needs[c] != needs2[c] and sets.get(c) == needs2[c] and sets2.get(c) == needs[c]}
        undo = bool(back) and all(c in back or needs[c] == needs2[c] for c in both)
        if undo or met & met2:
            out.add((s, i, t, j, len(met & met2), undo))
    return out


def test_made_up_rules(spark):
    rng = random.Random(3)
    types = {"ContractId": "bigint", "Service": "string", "Amount": "double"}
    pick = {"ContractId": lambda: rng.randrange(4), "service": lambda: rng.choice("ab"), "AMOUNT": lambda: rng.choice([0, 1, 2.0])}
    rows = [(None if rng.random() < 0.1 else rng.randrange(4), rng.choice(["a", "b", None]), float(rng.randrange(3))) for _ in range(200)]
    rules = []
    for i in range(120):
        section = rng.choice(["Fix", "Fix", "fix ", "Drop"])
        rule = {c: pick[c]() for c in rng.sample(sorted(pick), rng.randrange(4))}
        if section != "Drop":
            rule |= {f"{c}_new": pick[c]() for c in rng.sample(sorted(pick), rng.randrange(3))}
        rules.append((i, section, json.dumps(rule)))
    rules += [(200, "Drop", '{"Service": null}'), (201, "Fix", '{"Service": null, "Service_new": "a"}'), (202, "Fix", '{"Service": "a", "Service_new": null}')]
    files, proposals = (spark.createDataFrame(part, "id bigint, section string, rule string") for part in (rules[::2], rules[1::2]))
    listed = rule_conflicts.rule_list([("file", files, "id"), ("proposal", proposals, "id")])
    found = rule_conflicts.rule_conflicts(spark.createDataFrame(rows, ", ".join(map(" ".join, types.items()))), listed).collect()
    expected = plain([dict(zip(types, r, strict=True)) for r in rows], types, [("file", *r) for r in rules[::2]] + [("proposal", *r) for r in rules[1::2]])
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert any(r.undo for r in found)


def test_conditions_that_exclude_each_other(spark):
    """One column named twice, in two letter cases, and values that don't fit the column."""
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "Service string, Amount double")
    rules = [(1, "Drop", '{"Service": "a", "service": "b"}'), (2, "Drop", '{"Amount": 1}'), (3, "Drop", '{"Amount": "much"}'), (4, "Drop", '{"Service": "a", "SERVICE": "a"}')]
    listed = rule_conflicts.rule_list([("file", spark.createDataFrame(rules, "id bigint, section string, rule string"), "id")])
    assert [tuple(r) for r in rule_conflicts.rule_conflicts(rows, listed).collect()] == [("file", 2, "file", 4, 1, False)]
    assert rule_conflicts.rule_conflicts(rows, listed.limit(0)).collect() == []
    assert rule_conflicts.rule_conflicts(rows.limit(0), listed).collect() == []
