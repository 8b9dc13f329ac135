import statistics

import pytest
from pyspark.sql import functions as F
from procura.operators.medians import group_medians

# Amount sets per contractor key with hand-worked statistics.
CASES = {
    "a": [9999, 10000, 11000, 12000, 13000, 1000000],
    "b": [20000, 20000, 20000, 9000000],
    "c": [10000, 9000000],
    "d": [10000, 500000, 501000, 502000, 503000],
}


@pytest.fixture(scope="module")
def rows(spark):
    data = [(k, float(a), i) for k, amounts in CASES.items() for i, a in enumerate(amounts)]
    data.append(("a", None, 99))
    return spark.createDataFrame(data, "normalized_Contractors string, AmountToPay double, ContractId bigint")


def test_medians_match_brute_force(spark):
    import random

    rng = random.Random(3)
    data = []
    for k in range(30):
        for _ in range(rng.choice([1, 2, 3, 7, 40, 300])):
            data.append((f"k{k}", float(rng.choice([rng.randint(0, 4), round(rng.lognormvariate(8, 2), 2)]))))
    data.append(("empty", None))
    df = spark.createDataFrame(data, "k string, v double")
    expected = {}
    for k, v in data:
        if v is not None:
            expected.setdefault(k, []).append(v)
    got = {r["k"]: (r["n"], r["median"]) for r in group_medians(df, ["k"], "v").collect()}
    assert set(got) == set(expected)
    for k, vs in expected.items():
        assert got[k][0] == len(vs)
        assert got[k][1] == pytest.approx(statistics.median(vs))


def test_median_of_a_group_spread_over_partitions(spark):
    # One group of nearly equal values, and one whose values all differ.
    rows = spark.range(40001).select(F.explode(F.array(
        F.struct(F.lit("tied").alias("k"), F.when(F.col("id") < 100, F.col("id")).otherwise(7000).alias("v")),
        F.struct(F.lit("even").alias("k"), F.when(F.col("id") > 0, F.col("id")).alias("v")),
    )).alias("r")).select("r.*")
    got = {r["k"]: (r["n"], r["median"]) for r in group_medians(rows, ["k"], "v").collect()}
    assert got == {"tied": (40001, 7000.0), "even": (40000, 20000.5)}
