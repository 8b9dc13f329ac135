"""How long contracts bind an agency: contracts in force by month, and unbroken engagements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.dates import iso_date

MONEY = "decimal(28,4)"


def contract_spans(rows: DataFrame, by: Sequence[str] = ("EntityId",)) -> DataFrame:
    """``(*by, ContractId, start, end, value)`` of the contracts, by default of each agency.

    A contract lasts from its earliest start to its latest end, or to its cancellation if that
    comes first.  Contracts without a start or an end, or with an end before the start, are left out.
    """
    dated = rows.where(F.col("ContractId").isNotNull()).select(
        *by,
        "ContractId",
        *(iso_date(F.col(c)).alias(c) for c in ("EffectiveDateFrom", "EffectiveDateTo", "CancellationDate")),
        F.coalesce(F.col("AmountToPay").try_cast(MONEY), F.lit(0)).alias("amount"),
    )
    whole = dated.groupBy(*by, "ContractId").agg(
        F.min("EffectiveDateFrom").alias("start"),
        F.max("EffectiveDateTo").alias("until"),
        F.min("CancellationDate").alias("cancelled"),
        F.sum("amount").alias("value"),
    )
    end = F.when(F.col("until").isNotNull(), F.least("until", "cancelled")).alias("end")
    return whole.select(*by, "ContractId", "start", end, "value").where(F.col("start") <= F.col("end"))


def contracts_in_force(rows: DataFrame) -> DataFrame:
    """Per agency and month: how many contracts are in force on some day, and their whole values.

    Contracts are counted by a sweep: each adds one in its first month and takes one away after
    its last.  Running sums over these changes give the months in which something changed;
    the months between two changes repeat the earlier.  So the work grows with the changes and
    the result, not with how long contracts last.
    """
    spans = contract_spans(rows)
    changes = spans.select(
        "EntityId",
        F.explode(
            F.array(
                F.struct(F.trunc("start", "month").alias("month"), F.lit(1).alias("n"), F.col("value").alias("v")),
                F.struct(F.add_months(F.trunc("end", "month"), 1).alias("month"), F.lit(-1).alias("n"), (-F.col("value")).alias("v")),
            )
        ).alias("c"),
    )
    changes = changes.groupBy("EntityId", "c.month").agg(F.sum("c.n").alias("n"), F.sum("c.v").alias("v"))
    # One row for each month with a change: an agency has as many as its calendar has months.
    order = Window.partitionBy("EntityId").orderBy("month")
    running = changes.select(
        "EntityId", "month", F.lead("month").over(order).alias("next"), F.sum("n").over(order).alias("contracts"), F.sum("v").over(order).alias("amount")
    ).where("contracts > 0")
    months = F.explode(F.sequence("month", F.add_months("next", -1), F.expr("interval 1 month")))
    return running.select("EntityId", months.alias("month"), "contracts", F.col("amount").cast("double").alias("amount"))


def contractor_engagements(rows: DataFrame) -> DataFrame:
    """The unbroken spans that successive contracts of one agency and contractor cover.

    Contracts belong together if they share a day or one starts on the day after the other ends.
    Contracts that start on one day are put together first, so an agency and contractor have at
    most one row for each day to bring in order, however many contracts they have.
    """
    by = ("EntityId", "normalized_Contractors")
    days = contract_spans(rows.where("normalized_Contractors != ''"), by).groupBy(*by, "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("contracts"), F.sum("value").alias("value")
    )
    order = Window.partitionBy(*by).orderBy("start")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.date_add(covered, 1), F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("engagement", F.sum("begins").over(order))
    return numbered.groupBy(*by, "engagement").agg(
        F.min("start").alias("date_from"), F.max("end").alias("date_to"), F.sum("contracts").alias("contracts"), F.sum("value").cast("double").alias("amount")
    ).drop("engagement")
