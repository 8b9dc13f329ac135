import pytest

from procura.operators.corrections import Rule, apply_corrections, rule_effects


def _run(spark, rules):
    df = spark.createDataFrame([(1, 10.0, "x")], "ID bigint, a double, b string")
    return [tuple(r) for r in apply_corrections(df, rules).collect()]


def fix(i, **kv):
    return Rule("Fix", i, tuple(kv.items()))


def drop(i, **kv):
    return Rule("Drop", i, tuple(kv.items()))


def test_assignment_that_changes_its_condition(spark):
    assert _run(spark, [fix(1, a=10, a_new=5, b_new="y")]) == [(1, 5.0, "x")]


def test_rules_see_earlier_results(spark):
    assert _run(spark, [fix(1, a=10, a_new=5), fix(2, a=5, a_new=1)]) == [(1, 1.0, "x")]


def test_rule_without_conditions(spark):
    assert _run(spark, [fix(1, b_new="z")]) == [(1, 10.0, "z")]


def test_drops_run_first(spark):
    assert _run(spark, [fix(1, a=10, a_new=5), drop(1, a=5)]) == [(1, 5.0, "x")]


def test_empty_and_null_drops_keep_rows(spark):
    assert _run(spark, [drop(1)]) == [(1, 10.0, "x")]
    assert _run(spark, [drop(1, b=None)]) == [(1, 10.0, "x")]


def test_keys_in_any_case(spark):
    assert _run(spark, [drop(1, id=1)]) == []


def test_unknown_column_is_an_error(spark):
    with pytest.raises(KeyError):
        _run(spark, [drop(1, nope=1)])


def test_rule_effects(spark):
    # A made-up table of two rows for counting rule effects.
    df = spark.createDataFrame([(1, 10.0, "x"), (2, 10.0, "y")], "ID bigint, a double, b string")
    rules = [
        Rule("Drop", 1, (("ID", 2),), rule_id=1),
        Rule("Drop", 2, (), rule_id=2),
        Rule("Fix", 1, (("a", 10), ("a_new", 5)), rule_id=3),
        Rule("Fix", 2, (("a", 10), ("a_new", 5)), rule_id=4),
        Rule("Fix", 3, (("b_new", "x"),), rule_id=5),
        Rule("Fix", 4, (("b", "x"),), rule_id=6),
    ]
    got = {r["rule_id"]: (r["matched"], r["changed"]) for r in rule_effects(df, rules).collect()}
    assert got == {1: (1, 1), 2: (0, 0), 3: (1, 1), 4: (0, 0), 5: (1, 0), 6: (0, 0)}
