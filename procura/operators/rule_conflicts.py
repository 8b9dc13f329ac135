"""Correction rules that get in each other's way.

Two rules conflict if some rows meet the conditions of both, or if one undoes what the other
does.  No rule is compared with all rows, nor with all rules:

* Rules with equal conditions form a group.  A row finds its groups by hash joins, one for
  each set of columns that conditions name, so it has at most one group from each.
* Rows with the same groups are counted together, and pairs of groups within these few
  distinct sets give the rows that two rules share.
* Rules that undo each other meet in a join on the reversed values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.operators.rule_tables import RuleTable
from procura.session import materialize


def rule_list(lists: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Several rule tables, each given as ``(source, table, name of its id)``, as one list."""
    parts = [
        table.select(
            F.struct(F.lit(i).alias("list"), F.lit(source).alias("source"), F.col(key).cast("bigint").alias("id")).alias("rule_id"),
            "section",
            F.lit(0).alias("position"),
            "rule",
        )
        for i, (source, table, key) in enumerate(lists)
    ]
    return reduce(DataFrame.unionByName, parts)


def _value(entries: Column, column: Column) -> Column:
    """The value that conditions or assignments name for a column; null if none."""
    return F.try_element_at(F.filter(entries, lambda e: e["column"] == column), F.lit(-1))["value"]


def _agree(name: str, table: RuleTable, value: Column) -> Column:
    """All conditions on a column ask for this value."""
    return F.forall("conditions", lambda e: (e["column"] != name) | e["value"].try_cast(table.types[name]).eqNullSafe(value))


def shared_rows(rows: DataFrame, table: RuleTable) -> DataFrame:
    """``(a, b, shared_rows)`` for all pairs of rules that some row meets together."""
    tested = sorted({c for shapes in table.shapes.values() for shape in shapes for c in shape})
    rows = rows.groupBy(*(f"`{c}`" for c in tested)).agg(F.count(F.lit(1)).alias("__rows"))
    members, found = [], []
    for i, (section, shape) in enumerate((s, shape) for s, shapes in table.shapes.items() for shape in shapes):
        keys = {c: f"__set{i}_{c}" for c in dict.fromkeys(shape)}
        rules = table.of_shape(section, shape, f"__set{i}_").dropna(subset=[*keys.values()])
        for c in (c for c in keys if shape.count(c) > 1):  # named twice, in different letter case
            rules = rules.where(_agree(c, table, F.col(keys[c])))
        group = f"__group{i}"
        rules = materialize(rules.select(*keys.values(), "rule_id", F.min("rule_id").over(Window.partitionBy(*keys.values())).alias(group)))
        members.append(rules.select(F.col(group).alias("group"), "rule_id"))
        found.append(F.col(group))
        groups = rules.select(*keys.values(), group).distinct()
        if keys:
            rows = rows.join(groups, reduce(and_, (F.col(f"`{c}`") == F.col(k) for c, k in keys.items())), "left")
        else:  # rules for all rows
            rows = rows.withColumn(group, groups.select(group).scalar())
    sets = rows.groupBy(F.array_sort(F.array_compact(F.array(*found))).alias("groups")).agg(F.sum("__rows").alias("n"))
    pairs = sets.select("groups", "n", F.explode("groups").alias("g"))
    pairs = pairs.select("g", "n", F.explode(F.filter("groups", lambda h: h >= F.col("g"))).alias("h")).groupBy("g", "h").agg(F.sum("n").alias("n"))
    rules = reduce(DataFrame.unionByName, members)
    first, second = (rules.select(F.col("group").alias(g), F.col("rule_id").alias(r)) for g, r in (("g", "r"), ("h", "s")))
    both = pairs.join(first, "g").join(second, "h").where((F.col("g") != F.col("h")) | (F.col("r") < F.col("s")))
    return both.select(F.least("r", "s").alias("a"), F.greatest("r", "s").alias("b"), F.col("n").alias("shared_rows"))


def undoing(table: RuleTable) -> DataFrame:
    """``(a, b)`` for all pairs of fixes of which one sets back what the other sets.

    Some column goes from x to y by one and from y to x by the other, and every other column
    that both name in conditions has one value in both or is set back as well.
    """

    def typed(entry: Column) -> Column:
        """The value as text in its column's type, so that 5 and 5.0 are equal amounts."""
        value = F.lit(None).cast("string")
        for name, kind in table.types.items():
            cast = entry["value"].try_cast(kind)
            if kind.typeName() in ("double", "float"):
                cast = cast + F.lit(0.0)  # one zero
            value = F.when(entry["column"] == name, cast.cast("string")).otherwise(value)
        return F.struct(entry["column"].alias("column"), value.alias("value"))

    rules = table.rules.where("section = 'Fix'").select(
        "rule_id", F.transform("conditions", typed).alias("needs"), F.transform("assignments", typed).alias("sets")
    )
    changes = materialize(
        rules.select("*", F.explode("needs").alias("need"))
        .select("rule_id", "needs", "sets", F.col("need.column").alias("column"), F.col("need.value").alias("x"), _value(F.col("sets"), F.col("need.column")).alias("y"))
        .where("x != y")
    )
    a, b = changes.alias("a"), changes.alias("b")
    reverse = (F.col("a.column") == F.col("b.column")) & (F.col("a.x") == F.col("b.y")) & (F.col("a.y") == F.col("b.x"))

    def agrees(need: Column) -> Column:
        other = F.filter("b.needs", lambda e: e["column"] == need["column"])
        back = (_value(F.col("a.sets"), need["column"]) == _value(F.col("b.needs"), need["column"])) & (_value(F.col("b.sets"), need["column"]) == need["value"])
        return F.forall(other, lambda e: F.coalesce(e["value"] == need["value"], F.lit(False)) | F.coalesce(back, F.lit(False)))

    pairs = a.join(b, reverse & (F.col("a.rule_id") < F.col("b.rule_id"))).where(F.forall("a.needs", agrees))
    return pairs.select(F.col("a.rule_id").alias("a"), F.col("b.rule_id").alias("b")).distinct()


def rule_conflicts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of rules of a ``rule_list`` that share rows or undo each other, the earlier rule first.

    Rows are taken as they are before any rule runs.  Rules that do nothing have no conflicts;
    a rule that names an unknown column is an error.
    """
    table = RuleTable(rows, rules)
    no_pairs = "a struct<list:int,source:string,id:bigint>, b struct<list:int,source:string,id:bigint>, shared_rows bigint"
    shared = shared_rows(rows, table) if any(table.shapes.values()) else rows.sparkSession.createDataFrame([], no_pairs)
    pairs = shared.withColumn("undo", F.lit(False)).unionByName(undoing(table).select("a", "b", F.lit(0).cast("bigint").alias("shared_rows"), F.lit(True).alias("undo")))
    pairs = pairs.groupBy("a", "b").agg(F.sum("shared_rows").alias("shared_rows"), F.bool_or("undo").alias("undo"))
    return pairs.select(
        F.col("a.source").alias("source_a"), F.col("a.id").alias("id_a"), F.col("b.source").alias("source_b"), F.col("b.id").alias("id_b"), "shared_rows", "undo"
    )
