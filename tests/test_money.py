"""Sums of money and estimated counts through the reports that use them."""

import datetime
from collections import Counter

from procura.functions.money import exact_sum
from procura.operators import periods, sketches


def test_cents_cancel_out(spark):
    amounts = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (None,), (float("nan"),)], "a double")
    assert amounts.select(exact_sum("a")).first()[0] == 0.0


def test_contractor_without_spending_is_not_counted(spark):
    rows = spark.createDataFrame(
        [(i, "A", 1, "2025-03-01", a) for i, a in enumerate((0.1, 0.2, -0.3))],
        "ContractId long, Contractors string, EntityId long, DateOfGrant string, AmountToPay double",
    )
    terms = spark.createDataFrame(
        [("now", datetime.date(2025, 1, 1), datetime.date(2025, 12, 31))], "period string, date_from date, date_to date"
    )
    (found,) = periods.contractor_concentration(rows, terms).collect()
    assert (found["contractors"], found["total_amount"], found["top_share_pct"]) == (0, 0.0, None)


def test_heavy_hitters(spark):
    names = ["big"] * 3000 + ["mid"] * 150 + [""] * 800 + [None] * 50 + [f"n{i}" for i in range(6000)]
    rows = spark.createDataFrame([(n,) for n in names], "normalized_Contractors string").repartition(5)
    found = {r["name_key"]: r["rows_est"] for r in sketches.heavy_hitter_contractors(rows).collect()}
    counts = Counter(names)
    assert set(found) == {"big", "mid"}
    assert all(abs(n - counts[k]) <= len(names) / 1000 for k, n in found.items())
