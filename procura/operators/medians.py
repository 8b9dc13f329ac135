"""Exact per-group medians that do not gather a group into one task.

Spark's exact ``median`` keeps every distinct value of a group in one aggregation
buffer, so a group holding a large share of the rows would land in a single task.

``group_medians`` counts equal values first, with partial counts in the map tasks, so
tied values cost one row.  The counted values are then dealt by range of group and
value: a large group spans several partitions, each holding one stretch of its values.
Totals per group and partition tell which partition holds the middle, and only that
stretch is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.session import materialize


def group_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-NULL values) and the exact ``median``.

    The median is the middle value, or the mean of the two middle values for an
    even count.  Groups without non-NULL values, or with a NULL key, are absent.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).dropna()
    counted = rows.groupBy(*keys, "__v").agg(F.count("*").alias("__c"))
    dealt = materialize(counted.repartitionByRange(*keys, "__v").withColumn("__part", F.spark_partition_id()))

    group = Window.partitionBy(*keys)
    earlier = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    stretches = (
        dealt.groupBy(*keys, "__part")
        .agg(F.sum("__c").alias("__size"))
        .select("*", F.sum("__size").over(group).alias("n"), F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__below"))
        .where((F.col("__below") < high) & (F.col("__below") + F.col("__size") >= low))
        .drop("__size")
    )
    rank = F.sum("__c").over(Window.partitionBy(*keys, "__part").orderBy("__v")) + F.col("__below")
    ranked = dealt.join(stretches, [*keys, "__part"]).withColumn("__rank", rank)

    def at(place):
        return F.max(F.when((F.col("__rank") >= place) & (F.col("__rank") - F.col("__c") < place), F.col("__v")))

    return ranked.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).alias("median"))
