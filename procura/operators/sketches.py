"""Approximate summaries with stated error bounds.

Each is a single aggregation whose per-group buffer is a mergeable sketch
(HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles, a frequent-items sketch for heavy hitters), so map tasks combine partial sketches and no group's values are
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / QUANTILE_ACCURACY of a group.
QUANTILE_ACCURACY = 10000
# Keys that the frequent-items sketch tracks: counts are off by at most 0.03% of the rows.
TRACKED_KEYS = 10000


def approx_distinct_contractors_by_entity(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per agency: exact rows and an estimate of distinct non-empty contractor keys."""
    key = F.col("normalized_Contractors")
    return df.groupBy("EntityId").agg(
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
        F.approx_count_distinct(F.when(key.isNotNull() & (key != F.lit("")), key), rsd)
        .cast("double")
        .alias("distinct_contractors_est"),
    )


def approx_amount_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per service group: 10th, 50th and 90th percentiles of non-NULL amounts."""
    q = F.percentile_approx(F.col("AmountToPay").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        df.where(F.col("AmountToPay").isNotNull())
        .groupBy(F.col("ServiceGroup").alias("service_group"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("service_group", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def heavy_hitter_contractors(df: DataFrame, share: float = 0.01, tracked: int = TRACKED_KEYS) -> DataFrame:
    """Contractor keys holding more than ``share`` of all rows, with estimated counts.

    One pass with a frequent-items sketch of bounded size.  Keys within the sketch's error
    below ``share`` may be reported too, so that none above it is missed.
    """
    key = F.when(F.col("normalized_Contractors") != F.lit(""), F.col("normalized_Contractors"))
    most = int(1 / share) + 1
    sketch = df.select(key.alias("name_key")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(name_key, {most}, {tracked})").alias("top")
    )
    found = sketch.select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.item").isNotNull() & (F.col("t.count") > F.col("n") * F.lit(share - 4 / tracked))).select(
        F.col("t.item").alias("name_key"), F.col("t.count").alias("rows_est")
    )
