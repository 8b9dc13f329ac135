import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from procura.operators import classifier
from procura.plans import cleaning


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_year_equals_all_years_restricted(spark, small_root):
    rules = cleaning.load_rules(spark, small_root)
    every = cleaning.clean_contracts(cleaning.load_records(spark, small_root), rules)
    one = cleaning.clean_contracts(cleaning.load_records(spark, small_root, years=[2025]), rules)
    assert _rows(one) == _rows(every.where(F.col("year") == 2025))


def test_cleaning_keeps_row_count_without_drops(spark, small_root):
    raw = cleaning.load_records(spark, small_root)
    assert cleaning.merged_rows(raw).count() == raw.count()


def test_classifier_separates_thousandfold_amounts(spark):
    rng = random.Random(11)
    rows, reviews = [], []
    # Made-up contracts: every fifth contractor key, some amounts typed 1000 times too large.
    for cid in range(1, 1501):
        key = f"k{cid % 40}"
        base = round(rng.uniform(10000, 90000), 2)
        wrong = rng.random() < 0.3
        rows.append((key, base * 1000 if wrong else base, cid))
        for _ in range(rng.randint(0, 2)):
            rows.append((key, round(rng.uniform(10000, 90000), 2), cid))
        reviews.append((cid, cid, "2026-01-01 00:00:00", "rv01", "fix" if wrong else " Keep", base, base if wrong else None))
    df = spark.createDataFrame(rows, "normalized_Contractors string, AmountToPay double, ContractId bigint")
    rv = spark.createDataFrame(
        reviews,
        "review_id bigint, ContractId bigint, reviewed_at string, reviewer string, decision string, "
        "amount_seen double, corrected_amount double",
    ).withColumn("reviewed_at", F.col("reviewed_at").cast("timestamp"))
    scores, auc = classifier.train_and_score(df, rv)
    assert auc is not None and auc >= 0.85
    got = scores.collect()
    assert len(got) == 1500 and all(0.0 <= r["p_fix"] <= 1.0 for r in got)
    again, _ = classifier.train_and_score(df, rv)
    assert _rows(again) == _rows(scores)
