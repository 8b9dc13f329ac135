"""Cleaning stage one and two: date and contractor rewriting, name keys.

Each operator is a narrow projection next to the Parquet scan: no shuffle, no
Python.  Date rewriting and keys are plain Catalyst expressions; contractor
lists that are not a single ``{"Name": ...}`` object go through variant
functions and lambdas, which Spark evaluates without generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from procura.functions.contractors import flatten_contractors
from procura.functions.dates import (
    MILLIS_CUTOFF,
    epoch_number_text,
    is_iso_timestamp_text,
    normalize_date_text,
    register_date,
)
from procura.functions.keys import NAME_COLUMNS, key_column, name_key
from procura.schema import DATE_COLUMNS

CONTRACTORS = "Contractors"


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def normalize_dates(
    df: DataFrame,
    date_columns: Sequence[str] = DATE_COLUMNS,
    contractors_column: str | None = CONTRACTORS,
    cutoff: int = MILLIS_CUTOFF,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Rewrite date columns to ISO text and the contractor list to ``"A; B"``.

    Numeric date columns hold epoch milliseconds or seconds; ``formats`` lists further
    patterns of text dates, tried after the usual ones.  Rows, row count and all other
    columns are unchanged; absent columns are skipped.
    """
    changes = {
        c: epoch_number_text(c, cutoff) if isinstance(df.schema[c].dataType, NumericType) else normalize_date_text(c, cutoff, formats)
        for c in _present(df, date_columns)
    }
    if contractors_column and contractors_column in df.columns:
        changes[contractors_column] = flatten_contractors(F.col(contractors_column))
    return df.withColumns(changes) if changes else df


def date_change_audit(
    raw: DataFrame,
    date_columns: Sequence[str] = DATE_COLUMNS,
    contractors_column: str = CONTRACTORS,
    cutoff: int = MILLIS_CUTOFF,
) -> DataFrame:
    """Per rewritten column, rows whose value changes (NULL-safe) out of all rows.

    One aggregation pass computes every column's count; partial aggregation keeps
    the shuffle to one row per task.
    """
    cols = _present(raw, list(date_columns) + [contractors_column])
    flags = raw.select(
        *[(~F.col(c).eqNullSafe(_rewrite(c, date_columns, cutoff))).alias(c) for c in cols]
    )
    totals = flags.agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(c)).alias(c) for c in cols]
    )
    if not cols:
        return totals.select(
            F.lit(None).cast("string").alias("column_name"),
            F.lit(0).cast("bigint").alias("changed"),
            F.col("total"),
        ).where(F.lit(False))
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("changed"))
                    for c in cols
                ]
            )
        ).alias("s"),
        F.col("total"),
    ).select("s.column_name", "s.changed", "total")


def _rewrite(c: str, date_columns: Sequence[str], cutoff: int):
    if c in date_columns:
        return normalize_date_text(F.col(c), cutoff)
    return flatten_contractors(F.col(c))


def add_name_keys(
    df: DataFrame, columns: Sequence[str] = NAME_COLUMNS, first_run_only: bool = False
) -> DataFrame:
    """Add ``normalized_<col>`` match keys; a missing source column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"no column to make a key from: {missing}")
    return df.withColumns({key_column(c): name_key(F.col(c), first_run_only) for c in columns})


def unreadable_dates(
    raw: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS, cutoff: int = MILLIS_CUTOFF
) -> DataFrame:
    """Per (year, column): values the cleaning cannot read, with a sample.

    A value is unreadable when it is not NULL, the rewrite leaves it unchanged and it
    is not already ISO timestamp text.
    """
    cols = _present(raw, date_columns)
    long = raw.select(
        "year",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("s"),
    ).select("year", "s.column_name", "s.value")
    v = F.col("value")
    bad = long.where(
        v.isNotNull() & (normalize_date_text(v, cutoff) == v) & ~is_iso_timestamp_text(v)
    )
    # Pre-aggregate per distinct text so the final count-distinct works on a small input.
    per_value = bad.groupBy("year", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("year", "column_name")
        .agg(
            F.sum("n").cast("bigint").alias("unreadable"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_values"),
            F.min("value").alias("sample"),
        )
    )


def effective_period_problems(raw: DataFrame, cutoff: int = MILLIS_CUTOFF, max_gap_days: int = 365) -> DataFrame:
    """Raw rows whose effective period is impossible or implausible against the grant date."""
    g = register_date(F.col("DateOfGrant"), cutoff)
    f = register_date(F.col("EffectiveDateFrom"), cutoff)
    t = register_date(F.col("EffectiveDateTo"), cutoff)
    dated = raw.select(
        "ContractId", "ContractNumber", "year", g.alias("grant_date"), f.alias("effective_from"), t.alias("effective_to")
    )
    gap = F.datediff(F.col("effective_from"), F.col("grant_date"))
    problems = F.array_compact(
        F.array(
            F.when(F.col("effective_to") < F.col("effective_from"), F.lit("end_before_start")),
            F.when(gap < F.lit(-max_gap_days), F.lit("start_long_before_grant")),
            F.when(gap > F.lit(max_gap_days), F.lit("start_long_after_grant")),
        )
    )
    return dated.withColumn("problems", problems).where(F.size("problems") > 0)


def misfiled_rows(raw: DataFrame, cutoff: int = MILLIS_CUTOFF) -> DataFrame:
    """Raw rows whose year file differs from the year of their grant date."""
    g = register_date(F.col("DateOfGrant"), cutoff)
    return (
        raw.select("ContractId", "ContractNumber", "year", g.alias("grant_date"))
        .where(F.col("grant_date").isNotNull() & (F.year("grant_date") != F.col("year")))
    )


# Reference SQL (DuckDB) for the date-reading queries, used by the tests.
# REGISTER_TS reads one raw date text ({c}) as a timestamp, NULL when unreadable.
REGISTER_TS = r"""
CASE
  WHEN regexp_matches({c}, '^/Date\((-?[0-9]+).*\)/$') THEN (
    SELECT CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(CAST(ms * 1000 AS BIGINT)) END
    FROM (SELECT CASE WHEN abs(n) > 1000000000000 THEN n ELSE n * 1000 END AS ms
          FROM (SELECT TRY_CAST(regexp_extract({c}, '^/Date\((-?[0-9]+)', 1) AS HUGEINT) AS n)))
  WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?)?$')
    THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP)
  WHEN regexp_matches({c}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
    THEN coalesce(try_strptime({c}, '%m/%d/%Y'), try_strptime({c}, '%d/%m/%Y'))
END
"""

MISFILED_ROWS_SQL = f"""
SELECT ContractId, ContractNumber, year, grant_date FROM (
  SELECT ContractId, ContractNumber, year,
         CAST({REGISTER_TS.format(c="DateOfGrant")} AS DATE) AS grant_date
  FROM contract_records)
WHERE grant_date IS NOT NULL AND year(grant_date) <> year
"""

_ISO_TEXT = "strftime({t}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({t}) % 1000000 <> 0 THEN '.' || strftime({t}, '%f') ELSE '' END"

UNREADABLE_DATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT year, '{col}' AS column_name, {col} AS value,
       coalesce({_ISO_TEXT.format(t="(" + REGISTER_TS.format(c=col) + ")")}, {col}) AS rewritten
FROM contract_records"""
    for col in DATE_COLUMNS
)
UNREADABLE_DATES_SQL = f"""
SELECT year, column_name, COUNT(*) AS unreadable, COUNT(DISTINCT value) AS distinct_values, MIN(value) AS sample
FROM ({UNREADABLE_DATES_SQL})
WHERE value IS NOT NULL AND rewritten = value
  AND NOT regexp_matches(value, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$')
GROUP BY year, column_name
"""
