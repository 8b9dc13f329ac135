"""Per-contractor, per-agency and per-contract summaries.

All are groupings with map-side partial aggregation.  Distinct counts run as
two-level aggregations (Spark's expand-based distinct aggregation), and
"most frequent spelling" picks use a ``min`` over ``(-rows, spelling)`` rather
than a sort.  Lists in outputs (ids, spellings) are per-key distinct values,
pre-aggregated before they are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.dates import iso_date
from procura.functions.money import exact_sum
from procura.operators.medians import group_medians
from procura.operators.names import pick_canonical
from procura.session import materialize


def _amount0() -> Column:
    return F.coalesce(F.col("AmountToPay").cast("double"), F.lit(0.0))


def _grant() -> Column:
    return iso_date(F.col("DateOfGrant"))


def _nonempty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def _top_text(df: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``text`` per ``key``; ties to the smallest."""
    counts = (
        df.where(F.col(text).isNotNull())
        .groupBy(key, F.col(text).cast("string").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return pick_canonical(counts, [key]).select(key, F.col("canonical").alias(out))


def contractor_spend_by_year(df: DataFrame) -> DataFrame:
    """Per (contractor text, grant year): rows, contracts, amount, cancelled contracts."""
    g = _grant()
    cancelled = iso_date(F.col("CancellationDate")).isNotNull()
    return (
        df.where(F.col("Contractors").isNotNull())
        .withColumn("grant_year", F.year(g))
        .where(F.col("grant_year").isNotNull())
        .groupBy(F.col("Contractors").alias("contractor"), "grant_year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("ContractId").cast("bigint").alias("contracts"),
            exact_sum(_amount0()).alias("amount"),
            F.count_distinct(F.when(cancelled, F.col("ContractId"))).cast("bigint").alias("cancelled"),
        )
        .select("contractor", F.col("grant_year").cast("int").alias("grant_year"), "rows", "contracts", "amount", "cancelled")
    )


def entity_spend_by_year(df: DataFrame) -> DataFrame:
    """Per (agency id, grant year): name, rows, contracts, amount and change from the year before."""
    per = (
        df.withColumn("grant_year", F.year(_grant()))
        .where(F.col("grant_year").isNotNull())
        .groupBy("EntityId", F.col("grant_year").cast("int").alias("grant_year"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("ContractId").cast("bigint").alias("contracts"),
            exact_sum(_amount0()).alias("amount"),
        )
    )
    prev = per.select(
        "EntityId", (F.col("grant_year") + 1).alias("grant_year"), F.col("amount").alias("prev_amount")
    )
    names = _top_text(df, "EntityId", "EntityName", "entity_name")
    return (
        per.join(prev, on=["EntityId", "grant_year"], how="left")
        .join(names, on="EntityId", how="left")
        .select(
            "EntityId",
            "grant_year",
            "entity_name",
            "rows",
            "contracts",
            "amount",
            F.when(F.col("prev_amount") != 0, F.col("amount") / F.col("prev_amount") - 1).alias("yoy"),
        )
    )


def monthly_grant_volume(df: DataFrame) -> DataFrame:
    """Per calendar month of the grant date: rows, contracts, amount, cancelled rows."""
    return (
        df.withColumn("month", F.trunc(_grant(), "month"))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("ContractId").cast("bigint").alias("contracts"),
            exact_sum(_amount0()).alias("amount"),
            F.count_if(iso_date(F.col("CancellationDate")).isNotNull()).cast("bigint").alias("cancelled_rows"),
        )
    )


def cumulative_spend_by_contractor(df: DataFrame) -> DataFrame:
    """Per (contractor key, grant date): rows, amount and running amount.

    The running total is a window over the key's dates after aggregation, so a
    key's window holds at most one row per calendar day.
    """
    daily = (
        df.where(_nonempty("normalized_Contractors"))
        .withColumn("grant_date", _grant())
        .where(F.col("grant_date").isNotNull())
        .groupBy(F.col("normalized_Contractors").alias("name_key"), "grant_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), exact_sum(_amount0()).alias("amount"))
    )
    w = Window.partitionBy("name_key").orderBy("grant_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_amount", exact_sum("amount", w))


def contractor_profile(df: DataFrame) -> DataFrame:
    """One row per contractor key: dates, rows, contracts, amount, agencies, services, spelling."""
    keyed = df.where(_nonempty("normalized_Contractors"))
    g = _grant()
    svc = F.when(_nonempty("normalized_Service"), F.col("normalized_Service"))
    stats = keyed.groupBy(F.col("normalized_Contractors").alias("name_key")).agg(
        F.min(g).alias("first_grant"),
        F.max(g).alias("last_grant"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("ContractId").cast("bigint").alias("contracts"),
        exact_sum(_amount0()).alias("amount"),
        F.count_distinct("EntityId").cast("bigint").alias("entities"),
        F.count_distinct(svc).cast("bigint").alias("services"),
    )
    top = _top_text(keyed.withColumnRenamed("normalized_Contractors", "name_key"), "name_key", "Contractors", "top_spelling")
    return stats.join(top, on="name_key", how="left")


def contract_rollup(df: DataFrame) -> DataFrame:
    """One row per contract id: rows, amount, grant span, cancellation, spellings."""
    g = _grant()
    return (
        df.where(F.col("ContractId").isNotNull())
        .groupBy("ContractId")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            exact_sum(_amount0()).alias("amount"),
            F.min(g).alias("first_grant"),
            F.max(g).alias("last_grant"),
            F.max(iso_date(F.col("CancellationDate")).isNotNull()).alias("cancelled"),
            F.sort_array(F.collect_set("Contractors")).alias("contractors"),
            # Counting distinct values would triple the rows before they are shuffled.
            F.size(F.collect_set("EntityId")).cast("bigint").alias("entity_ids"),
            F.size(F.collect_set("year")).cast("bigint").alias("years"),
        )
    )


def amendment_sequence(df: DataFrame) -> DataFrame:
    """Each contract's rows in grant-date order with a running amount."""
    rows = (
        df.where(F.col("ContractId").isNotNull())
        .withColumn("grant_date", _grant())
        .where(F.col("grant_date").isNotNull())
    )
    order = [
        F.col("grant_date").asc(),
        F.col("ContractNumber").asc_nulls_last(),
        F.col("AmountToPay").asc_nulls_last(),
    ]
    w = Window.partitionBy("ContractId").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "ContractId",
        F.row_number().over(w).cast("int").alias("seq"),
        "ContractNumber",
        "grant_date",
        "AmountToPay",
        exact_sum(_amount0(), running).alias("running_amount"),
    )


def entity_name_variants_by_id(df: DataFrame) -> DataFrame:
    """Per agency id: rows, NULL names, distinct names and keys, most frequent name."""
    key = F.when(_nonempty("normalized_EntityName"), F.col("normalized_EntityName"))
    stats = df.groupBy("EntityId").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("EntityName").isNull()).cast("bigint").alias("null_names"),
        F.count_distinct("EntityName").cast("bigint").alias("names"),
        F.count_distinct(key).cast("bigint").alias("keys"),
    )
    return stats.join(_top_text(df, "EntityId", "EntityName", "top_name"), on="EntityId", how="left")


def contract_id_conflicts(df: DataFrame) -> DataFrame:
    """Contract ids whose rows disagree on the agency or on the base contract number."""
    base = F.regexp_replace(F.upper(F.trim(F.col("ContractNumber"))), r"-[A-Z]$", "")
    rows = df.where(F.col("ContractId").isNotNull())
    counts = rows.groupBy("ContractId").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    entities = (
        rows.select("ContractId", "EntityId").where(F.col("EntityId").isNotNull()).distinct()
        .groupBy("ContractId").agg(F.sort_array(F.collect_list("EntityId")).alias("entity_ids"))
    )
    numbers = (
        rows.select("ContractId", base.alias("n")).where(F.col("n").isNotNull()).distinct()
        .groupBy("ContractId").agg(F.sort_array(F.collect_list("n")).alias("numbers"))
    )
    out = counts.join(entities, on="ContractId", how="left").join(numbers, on="ContractId", how="left")
    out = out.select(
        "ContractId",
        F.coalesce("entity_ids", F.array().cast("array<bigint>")).alias("entity_ids"),
        F.coalesce("numbers", F.array().cast("array<string>")).alias("numbers"),
        "rows",
    )
    return out.where((F.size("entity_ids") >= 2) | (F.size("numbers") >= 2))


def service_group_conflicts(df: DataFrame) -> DataFrame:
    """Service keys filed under several service group keys, with rows per group."""
    per = (
        df.where(_nonempty("normalized_Service") & _nonempty("normalized_ServiceGroup"))
        .groupBy(F.col("normalized_Service").alias("service_key"), F.col("normalized_ServiceGroup").alias("group_key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    n_groups = F.count(F.lit(1)).over(Window.partitionBy("service_key"))
    w = Window.partitionBy("service_key").orderBy(F.col("rows").desc(), F.col("group_key").asc())
    return (
        per.withColumn("n_groups", n_groups)
        .where(F.col("n_groups") >= 2)
        .select("service_key", "group_key", "rows", F.row_number().over(w).cast("int").alias("group_rank"))
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows appearing two or more times (all columns equal, NULLs equal), with copies."""
    cols = df.columns
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


# Multiplier of the audit sample's hash: Knuth's multiplicative constant.
SAMPLE_MULTIPLIER = 2654435761
SAMPLE_MODULUS = 4294967296


def sampled_audit_by_entity(df: DataFrame, per_entity: int = 20) -> DataFrame:
    """A fixed, repeatable sample of up to ``per_entity`` contracts per agency.

    Contracts are ordered by a multiplicative hash of their id.  The rank filter is
    planned as a per-partition group limit ahead of the shuffle.
    """
    per = (
        df.where(F.col("ContractId").isNotNull())
        .groupBy("EntityId", "ContractId")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), exact_sum(_amount0()).alias("amount"))
    )
    h = F.pmod(F.col("ContractId").cast("decimal(38,0)") * F.lit(SAMPLE_MULTIPLIER), F.lit(SAMPLE_MODULUS))
    w = Window.partitionBy("EntityId").orderBy(h.asc(), F.col("ContractId").asc())
    return (
        per.withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= per_entity)
        .select("EntityId", "ContractId", F.col("sample_rank").cast("int").alias("sample_rank"), "rows", "amount")
    )


def start_lag_by_entity(df: DataFrame) -> DataFrame:
    """Per agency: days from grant to effective start, as an exact median, with extremes."""
    # Written first: a filter on the lag would parse both dates again, as would each reader.
    lags = materialize(df.select("EntityId", F.datediff(iso_date(F.col("EffectiveDateFrom")), _grant()).alias("lag")))
    rows = lags.where(F.col("lag").isNotNull())
    stats = rows.groupBy("EntityId").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("negative_lags"),
        F.max("lag").cast("bigint").alias("max_lag_days"),
    )
    med = group_medians(rows, ["EntityId"], "lag").select("EntityId", F.col("median").alias("median_lag_days"))
    return stats.join(med, on="EntityId", how="left").select(
        "EntityId", "rows", "median_lag_days", "negative_lags", "max_lag_days"
    )


def contract_duration_by_service(df: DataFrame) -> DataFrame:
    """Per service: exact median and maximum length of the effective period in days."""
    rows = (
        df.where(F.col("Service").isNotNull())
        .select(
            F.col("Service").alias("service"),
            F.datediff(iso_date(F.col("EffectiveDateTo")), iso_date(F.col("EffectiveDateFrom"))).alias("duration"),
        )
        .where(F.col("duration").isNotNull() & (F.col("duration") >= 0))
    )
    stats = rows.groupBy("service").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.max("duration").cast("bigint").alias("max_days")
    )
    med = group_medians(rows, ["service"], "duration").select("service", F.col("median").alias("median_days"))
    return stats.join(med, on="service", how="left").select("service", "rows", "median_days", "max_days")


# Reference SQL (DuckDB) over the raw register table, used by the tests.
DUPLICATE_ROWS_SQL = """
SELECT ContractId, ContractNumber, Contractors, DateOfGrant, EffectiveDateFrom, EffectiveDateTo,
       AmountToPay, Service, ServiceGroup, EntityId, EntityName, CancellationDate, year,
       COUNT(*) AS copies
FROM contract_records
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

CONTRACT_ID_CONFLICTS_SQL = """
WITH r AS (
  SELECT ContractId, EntityId,
         regexp_replace(upper(trim(ContractNumber)), '-[A-Z]$', '') AS base
  FROM contract_records WHERE ContractId IS NOT NULL
)
SELECT ContractId,
       list_sort(list(DISTINCT EntityId) FILTER (WHERE EntityId IS NOT NULL)) AS entity_ids,
       list_sort(list(DISTINCT base) FILTER (WHERE base IS NOT NULL)) AS numbers,
       COUNT(*) AS rows
FROM r GROUP BY ContractId
HAVING COUNT(DISTINCT EntityId) >= 2 OR COUNT(DISTINCT base) >= 2
"""

SAMPLED_AUDIT_SQL = """
WITH per AS (
  SELECT EntityId, ContractId, COUNT(*) AS rows, SUM(COALESCE(AmountToPay, 0)) AS amount
  FROM contract_records WHERE ContractId IS NOT NULL GROUP BY EntityId, ContractId
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY EntityId
    ORDER BY (CAST(ContractId AS HUGEINT) * 2654435761) % 4294967296, ContractId) AS sample_rank
  FROM per
)
SELECT EntityId, ContractId, CAST(sample_rank AS INTEGER) AS sample_rank, rows, amount
FROM ranked WHERE sample_rank <= 20
"""

ENTITY_NAME_VARIANTS_SQL = """
WITH k AS (
  SELECT EntityId, EntityName,
         regexp_replace(lower(coalesce(EntityName, '')), '[^0-9a-z]+', '', 'g') AS key
  FROM contract_records
), top AS (
  SELECT EntityId, EntityName AS top_name,
         ROW_NUMBER() OVER (PARTITION BY EntityId ORDER BY COUNT(*) DESC, EntityName) AS rn
  FROM k WHERE EntityName IS NOT NULL GROUP BY EntityId, EntityName
)
SELECT k.EntityId, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE EntityName IS NULL) AS null_names,
       COUNT(DISTINCT EntityName) AS names,
       COUNT(DISTINCT key) FILTER (WHERE key <> '') AS keys,
       any_value(top.top_name) AS top_name
FROM k LEFT JOIN top ON top.EntityId = k.EntityId AND top.rn = 1
GROUP BY k.EntityId
"""

SERVICE_GROUP_CONFLICTS_SQL = """
WITH k AS (
  SELECT regexp_replace(lower(coalesce(Service, '')), '[^0-9a-z]+', '', 'g') AS service_key,
         regexp_replace(lower(coalesce(ServiceGroup, '')), '[^0-9a-z]+', '', 'g') AS group_key
  FROM contract_records
), per AS (
  SELECT service_key, group_key, COUNT(*) AS rows FROM k
  WHERE service_key <> '' AND group_key <> '' GROUP BY ALL
)
SELECT service_key, group_key, rows,
       CAST(ROW_NUMBER() OVER (PARTITION BY service_key ORDER BY rows DESC, group_key) AS INTEGER) AS group_rank
FROM per
WHERE service_key IN (SELECT service_key FROM per GROUP BY service_key HAVING COUNT(*) >= 2)
"""

# Reference SQL (DuckDB) over cleaned rows in a view named clean_rows.
CONTRACTOR_SPEND_BY_YEAR_SQL = """
WITH r AS (
  SELECT Contractors AS contractor, ContractId, COALESCE(AmountToPay, 0.0) AS amount,
         year(TRY_CAST(regexp_extract(DateOfGrant, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS grant_year,
         TRY_CAST(regexp_extract(CancellationDate, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) IS NOT NULL AS cancelled
  FROM clean_rows
)
SELECT contractor, CAST(grant_year AS INTEGER) AS grant_year, COUNT(*) AS rows, COUNT(DISTINCT ContractId) AS contracts,
       SUM(amount) AS amount, COUNT(DISTINCT ContractId) FILTER (WHERE cancelled) AS cancelled
FROM r WHERE contractor IS NOT NULL AND grant_year IS NOT NULL
GROUP BY ALL
"""

ENTITY_SPEND_BY_YEAR_SQL = """
WITH r AS (
  SELECT EntityId, EntityName, ContractId, COALESCE(AmountToPay, 0.0) AS amount,
         year(TRY_CAST(regexp_extract(DateOfGrant, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)) AS grant_year
  FROM clean_rows
), per AS (
  SELECT EntityId, CAST(grant_year AS INTEGER) AS grant_year, COUNT(*) AS rows,
         COUNT(DISTINCT ContractId) AS contracts, SUM(amount) AS amount
  FROM r WHERE grant_year IS NOT NULL GROUP BY ALL
), names AS (
  SELECT EntityId, EntityName AS entity_name,
         ROW_NUMBER() OVER (PARTITION BY EntityId ORDER BY COUNT(*) DESC, EntityName) AS rn
  FROM r WHERE EntityName IS NOT NULL GROUP BY EntityId, EntityName
)
SELECT p.EntityId, p.grant_year, n.entity_name, p.rows, p.contracts, p.amount,
       CASE WHEN q.amount IS NOT NULL AND q.amount <> 0 THEN p.amount / q.amount - 1 END AS yoy
FROM per p
LEFT JOIN per q ON q.EntityId = p.EntityId AND q.grant_year = p.grant_year - 1
LEFT JOIN names n ON n.EntityId = p.EntityId AND n.rn = 1
"""
