"""Reports over named terms (governors' terms of office).

Rows are tagged with the term holding their grant date by ``tag_terms``: a
broadcast range join against the terms table, which holds a handful of
non-overlapping date ranges.  Everything after that is grouping on small keys
(term, agency, contractor), with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.dates import iso_date
from procura.functions.money import exact_sum
from procura.operators.reports import METRICS, tag_terms
from procura.session import materialize


def _amount0() -> Column:
    return F.coalesce(F.col("AmountToPay").cast("double"), F.lit(0.0))


def _grant() -> Column:
    return iso_date(F.col("DateOfGrant"))


def _cancelled() -> Column:
    return iso_date(F.col("CancellationDate")).isNotNull()


def _terms(terms: DataFrame) -> DataFrame:
    return terms.select(
        "period", F.col("date_from").cast("date").alias("date_from"), F.col("date_to").cast("date").alias("date_to")
    )


def with_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows with ``grant_date`` and their term (rows in no term dropped)."""
    return tag_terms(df.withColumn("grant_date", _grant()).where(F.col("grant_date").isNotNull()), terms)


def period_counts(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows, distinct contracts and amount per term; terms without rows give zeros."""
    per = (
        with_terms(df, terms)
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ContractId").alias("contracts"),
            exact_sum(_amount0()).alias("amount"),
        )
    )
    return F.broadcast(_terms(terms)).join(per, on="period", how="left").select(
        "period",
        "date_from",
        "date_to",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def service_group_spend_by_period(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (term, service group): rows, contracts, amount and share of the term's amount."""
    per = (
        with_terms(df, terms)
        .groupBy("period", F.col("ServiceGroup").alias("service_group"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("ContractId").cast("bigint").alias("contracts"),
            exact_sum(_amount0()).alias("amount"),
        )
    )
    total = exact_sum("amount", Window.partitionBy("period"))
    return per.withColumn(
        "share_pct", F.when(total == 0, F.lit(0.0)).otherwise(F.col("amount") / total * 100.0)
    )


def _per_entity_contractor(df: DataFrame, terms: DataFrame) -> DataFrame:
    return (
        with_terms(df, terms)
        .groupBy("period", "EntityId", F.col("Contractors").alias("contractor"))
        .agg(exact_sum(_amount0()).alias("amount"), F.count_distinct("ContractId").cast("bigint").alias("contracts"))
    )


def top_contractors_per_entity(df: DataFrame, terms: DataFrame, top: int = 10) -> DataFrame:
    """Per (term, agency): the ``top`` contractors by amount, with their share of the
    agency's amount in the term (over all its rows)."""
    # Rows without a contractor count in the agency's amount only.
    every = materialize(_per_entity_contractor(df, terms))
    entity_total = every.groupBy("period", "EntityId").agg(exact_sum("amount").alias("entity_amount"))
    per = every.where(F.col("contractor").isNotNull())
    w = Window.partitionBy("period", "EntityId").orderBy(
        F.col("amount").desc(), F.col("contracts").desc(), F.col("contractor").asc()
    )
    ranked = per.withColumn("contractor_rank", F.row_number().over(w)).where(F.col("contractor_rank") <= top)
    return ranked.join(entity_total, on=["period", "EntityId"], how="left").select(
        "period",
        "EntityId",
        F.col("contractor_rank").cast("int").alias("contractor_rank"),
        "contractor",
        "amount",
        "contracts",
        F.when(F.col("entity_amount") == 0, F.lit(0.0))
        .otherwise(F.col("amount") / F.col("entity_amount") * 100.0)
        .alias("share_pct"),
    )


def contractor_concentration(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (term, agency): contractors with positive amounts, total, top share and HHI."""
    tagged = with_terms(df, terms)
    present = tagged.select("period", "EntityId").distinct()
    positive = _per_entity_contractor(df, terms).where(F.col("contractor").isNotNull() & (F.col("amount") > 0))
    stats = positive.groupBy("period", "EntityId").agg(
        F.count(F.lit(1)).cast("bigint").alias("contractors"),
        exact_sum("amount").alias("total_amount"),
        F.max("amount").alias("top_amount"),
        F.sum(F.col("amount") * F.col("amount")).alias("sum_sq"),
    )
    return present.join(stats, on=["period", "EntityId"], how="left").select(
        "period",
        "EntityId",
        F.coalesce("contractors", F.lit(0)).cast("bigint").alias("contractors"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        (F.col("top_amount") / F.col("total_amount") * 100.0).alias("top_share_pct"),
        (F.col("sum_sq") / (F.col("total_amount") * F.col("total_amount")) * 10000.0).alias("hhi"),
    )


def _active_keys(df: DataFrame, terms: DataFrame) -> DataFrame:
    key = F.col("normalized_Contractors")
    return with_terms(df.where(key.isNotNull() & (key != F.lit(""))), terms)


def new_contractors_per_period(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term: active contractor keys, keys first seen in the term and their amount there."""
    key = F.col("normalized_Contractors")
    keyed = df.where(key.isNotNull() & (key != F.lit("")))
    first_seen = (
        keyed.withColumn("grant_date", _grant())
        .groupBy("normalized_Contractors")
        .agg(F.min("grant_date").alias("first_grant"))
        .where(F.col("first_grant").isNotNull())
    )
    first_term = tag_terms(first_seen, terms, "first_grant").select(
        "normalized_Contractors", F.col("period").alias("first_period")
    )
    # One row per contractor and term meets the join.
    active = _active_keys(df, terms).groupBy("period", "normalized_Contractors").agg(exact_sum(_amount0()).alias("amount"))
    is_new = F.col("first_period") == F.col("period")
    per = active.join(first_term, on="normalized_Contractors", how="left").groupBy("period").agg(
        F.count_distinct("normalized_Contractors").cast("bigint").alias("active"),
        F.count_distinct(F.when(is_new, key)).cast("bigint").alias("new_contractors"),
        exact_sum(F.when(is_new, F.col("amount"))).alias("new_amount"),
    )
    return F.broadcast(_terms(terms)).join(per, on="period", how="left").select(
        "period",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("new_contractors", F.lit(0)).cast("bigint").alias("new_contractors"),
        F.coalesce("new_amount", F.lit(0.0)).alias("new_amount"),
    )


def _previous_terms(terms: DataFrame) -> DataFrame:
    w = Window.orderBy("date_from", "period")
    return _terms(terms).select("period", F.lag("period").over(w).alias("previous_period"))


def contractor_retention(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term with a previous term: the previous term's contractors active again."""
    active = _active_keys(df, terms).select("period", "normalized_Contractors").distinct()
    prev = _previous_terms(terms).where(F.col("previous_period").isNotNull())
    prev_active = active.select(
        F.col("period").alias("previous_period"), "normalized_Contractors"
    ).join(F.broadcast(prev), on="previous_period", how="inner")
    now = active.withColumn("here", F.lit(True))
    both = prev_active.join(now, on=["period", "normalized_Contractors"], how="left")
    per = both.groupBy("period", "previous_period").agg(
        F.count(F.lit(1)).cast("bigint").alias("previous_contractors"),
        F.count_if(F.col("here").isNotNull()).cast("bigint").alias("retained"),
    )
    return F.broadcast(prev).join(per, on=["period", "previous_period"], how="left").select(
        "period",
        "previous_period",
        F.coalesce("previous_contractors", F.lit(0)).cast("bigint").alias("previous_contractors"),
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
        F.when(F.coalesce("previous_contractors", F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.col("retained") / F.col("previous_contractors") * 100.0)
        .alias("retention_pct"),
    )


def cancellation_rate_by_entity(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (term, agency): share of its contracts cancelled, and its share of all cancellations."""
    tagged = with_terms(df.where(F.col("ContractId").isNotNull()), terms)
    per_contract = tagged.groupBy("period", "EntityId", "ContractId").agg(
        F.max(_cancelled().cast("int")).alias("c")
    )
    per = per_contract.groupBy("period", "EntityId").agg(
        F.count(F.lit(1)).cast("bigint").alias("contracts"),
        F.sum("c").cast("bigint").alias("cancelled"),
    )
    term_cancelled = (
        tagged.where(_cancelled()).groupBy("period").agg(F.count_distinct("ContractId").alias("term_cancelled"))
    )
    return per.join(F.broadcast(term_cancelled), on="period", how="left").select(
        "period",
        "EntityId",
        "contracts",
        "cancelled",
        (F.col("cancelled") / F.col("contracts") * 100.0).alias("rate_pct"),
        F.when(F.coalesce("term_cancelled", F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.col("cancelled") / F.col("term_cancelled") * 100.0)
        .alias("share_pct"),
    )


# Amount bands: label and lower bound (inclusive), in ascending order; the
# 'null', 'negative' and 'zero' bands are matched first.
AMOUNT_BANDS = (
    ("lt_1k", 0.0),
    ("1k_10k", 1000.0),
    ("10k_100k", 10000.0),
    ("100k_1m", 100000.0),
    ("1m_10m", 1000000.0),
    ("ge_10m", 10000000.0),
)


def amount_band(a: Column) -> Column:
    band = F.when(a.isNull(), F.lit("null")).when(a < 0, F.lit("negative")).when(a == 0, F.lit("zero"))
    for label, lower in reversed(AMOUNT_BANDS[1:]):
        band = band.when(a >= F.lit(lower), F.lit(label))
    return band.otherwise(F.lit(AMOUNT_BANDS[0][0]))


def amount_bands_by_period(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (term, band): rows and summed amounts over fixed amount bands."""
    return (
        with_terms(df, terms)
        .groupBy("period", amount_band(F.col("AmountToPay")).alias("band"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), exact_sum(_amount0()).alias("amount"))
    )


def contracts_spanning_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Contracts granted in one term whose effective period ends in another."""
    per = (
        df.where(F.col("ContractId").isNotNull())
        .groupBy("ContractId")
        .agg(
            F.min(_grant()).alias("first_grant"),
            F.min(iso_date(F.col("EffectiveDateFrom"))).alias("effective_start"),
            F.max(iso_date(F.col("EffectiveDateTo"))).alias("effective_end"),
            exact_sum(_amount0()).alias("amount"),
        )
        .where(
            F.col("first_grant").isNotNull()
            & F.col("effective_start").isNotNull()
            & F.col("effective_end").isNotNull()
            & (F.col("effective_end") >= F.col("effective_start"))
        )
    )
    t = _terms(terms)
    g = per.join(
        F.broadcast(t.select(F.col("period").alias("grant_term"), F.col("date_from").alias("gf"), F.col("date_to").alias("gt"))),
        on=F.col("first_grant").between(F.col("gf"), F.col("gt")),
    )
    e = g.join(
        F.broadcast(t.select(F.col("period").alias("end_term"), F.col("date_from").alias("ef"), F.col("date_to").alias("et"))),
        on=F.col("effective_end").between(F.col("ef"), F.col("et")),
    )
    return e.where(F.col("grant_term") != F.col("end_term")).select(
        "ContractId", "effective_start", "effective_end", "grant_term", "end_term", "amount"
    )


def share_shift_between_terms(reports: DataFrame, terms: DataFrame, metric: str = "EntityName") -> DataFrame:
    """Per (term, category): change in amount share from the previous term."""
    r = reports.where(F.col("metric") == F.lit(metric)).select("period", "category", "amount_pct")
    prev = F.broadcast(_previous_terms(terms).where(F.col("previous_period").isNotNull()))
    cur = r.join(prev, on="period", how="inner").select(
        "period", "previous_period", "category", F.col("amount_pct").alias("pct")
    )
    before = r.select(F.col("period").alias("previous_period"), "category", F.col("amount_pct").alias("pct_prev")).join(
        prev, on="previous_period", how="inner"
    )
    both = cur.join(before, on=["period", "previous_period", "category"], how="full_outer")
    shifted = both.select(
        "period",
        "category",
        F.coalesce("pct_prev", F.lit(0.0)).alias("pct_prev"),
        F.coalesce("pct", F.lit(0.0)).alias("pct"),
    ).withColumn("shift", F.col("pct") - F.col("pct_prev"))
    w = Window.partitionBy("period").orderBy(F.abs("shift").desc(), F.col("category").asc())
    return shifted.withColumn("shift_rank", F.row_number().over(w).cast("bigint"))


def correction_impact_on_shares(
    before: DataFrame, after: DataFrame, terms: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Groups whose amount or amount share moves when corrections are applied."""
    from procura.operators.reports import period_share_reports

    cols = ["period", "metric", "category"]
    b = period_share_reports(before, terms, METRICS).select(
        *cols, F.col("amount").alias("amount_before"), F.col("amount_pct").alias("pct_before")
    )
    a = period_share_reports(after, terms, METRICS).select(
        *cols, F.col("amount").alias("amount_after"), F.col("amount_pct").alias("pct_after")
    )
    j = b.join(a, on=cols, how="full_outer").select(
        *cols,
        F.coalesce("amount_before", F.lit(0.0)).alias("amount_before"),
        F.coalesce("amount_after", F.lit(0.0)).alias("amount_after"),
        F.coalesce("pct_before", F.lit(0.0)).alias("pct_before"),
        F.coalesce("pct_after", F.lit(0.0)).alias("pct_after"),
    )

    def moved(x: str, y: str) -> Column:
        scale = F.greatest(F.abs(F.col(x)), F.abs(F.col(y)))
        return F.abs(F.col(x) - F.col(y)) > F.lit(tolerance) * scale

    return j.where(moved("amount_before", "amount_after") | moved("pct_before", "pct_after"))


# Reference SQL (DuckDB) for period_counts over cleaned rows in a view named
# clean_rows and the terms table.
PERIOD_COUNTS_SQL = """
WITH r AS (
  SELECT TRY_CAST(regexp_extract(DateOfGrant, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS g,
         ContractId, COALESCE(AmountToPay, 0.0) AS amount
  FROM clean_rows
)
SELECT t.period, t.date_from, t.date_to, COUNT(r.g) AS rows, COUNT(DISTINCT r.ContractId) AS contracts,
       COALESCE(SUM(r.amount), 0.0) AS amount
FROM terms t LEFT JOIN r ON r.g BETWEEN t.date_from AND t.date_to
GROUP BY t.period, t.date_from, t.date_to
"""

AMOUNT_BANDS_SQL = """
WITH r AS (
  SELECT TRY_CAST(regexp_extract(DateOfGrant, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS g, AmountToPay AS a
  FROM clean_rows
)
SELECT t.period,
       CASE WHEN a IS NULL THEN 'null' WHEN a < 0 THEN 'negative' WHEN a = 0 THEN 'zero'
            WHEN a < 1000 THEN 'lt_1k' WHEN a < 10000 THEN '1k_10k' WHEN a < 100000 THEN '10k_100k'
            WHEN a < 1000000 THEN '100k_1m' WHEN a < 10000000 THEN '1m_10m' ELSE 'ge_10m' END AS band,
       COUNT(*) AS rows, SUM(COALESCE(a, 0.0)) AS amount
FROM r JOIN terms t ON r.g BETWEEN t.date_from AND t.date_to
GROUP BY ALL
"""

CANCELLATION_RATE_SQL = """
WITH r AS (
  SELECT t.period, EntityId, ContractId,
         TRY_CAST(regexp_extract(CancellationDate, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) IS NOT NULL AS c
  FROM clean_rows
  JOIN terms t ON TRY_CAST(regexp_extract(DateOfGrant, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) BETWEEN t.date_from AND t.date_to
  WHERE ContractId IS NOT NULL
), per AS (
  SELECT period, EntityId, COUNT(DISTINCT ContractId) AS contracts, COUNT(DISTINCT ContractId) FILTER (WHERE c) AS cancelled
  FROM r GROUP BY ALL
), term AS (
  SELECT period, COUNT(DISTINCT ContractId) FILTER (WHERE c) AS term_cancelled FROM r GROUP BY period
)
SELECT per.period, EntityId, contracts, cancelled, cancelled / contracts * 100 AS rate_pct,
       CASE WHEN term_cancelled = 0 THEN 0.0 ELSE cancelled / term_cancelled * 100 END AS share_pct
FROM per JOIN term USING (period)
"""
