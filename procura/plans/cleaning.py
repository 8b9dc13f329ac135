"""The cleaning job: raw yearly rows to corrected, name-merged rows.

Stages, each a DataFrame operator:

1. ``normalize_dates``  - dates to ISO text, contractor lists to ``"A; B"``.
2. ``add_name_keys``    - match keys for the four name columns.
3. ``merge_names``      - per year, every spelling to its key's canonical spelling.
4. ``apply_corrections``- hand-written drop and fix rules.

The whole chain is one lazy plan: stages 1, 2 and 4 are narrow projections
that fuse with the scan; stage 3 adds one small aggregation per name column
and the map joins, broadcast when the measured map is small.  Writing intermediate stages is optional.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.keys import NAME_COLUMNS
from procura.operators.corrections import Rule, apply_corrections, rule_effects, rules_from_table
from procura.operators.names import DEFAULT_SCOPE, merge_impact, merge_names, variant_summary
from procura.operators.normalize import add_name_keys, date_change_audit, normalize_dates
from procura.schema import CONTRACT_SCHEMA, DATE_COLUMNS
from procura.sources.tables import conform, read_table, write_stage


def load_records(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Raw register rows (``contract_records``) of one, several or all years."""
    df = conform(read_table(spark, root, "contract_records"), CONTRACT_SCHEMA)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return spread(df)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    Cleaning is CPU-bound per row (JSON and date parsing).  A large register is
    read as many splits and is left alone; a table stored as one row group would
    otherwise be cleaned by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        # Hash placement is repeatable on retry without the sort that a
        # round-robin shuffle needs for that.
        return df.repartition(cores, "ContractId", "DateOfGrant", "AmountToPay")
    return df


def load_rules(spark: SparkSession, root: str) -> list[Rule]:
    return rules_from_table(read_table(spark, root, "fix_rules"))


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Stages 1 and 2."""
    return add_name_keys(normalize_dates(raw))


def merged_rows(raw: DataFrame, scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """Stages 1 to 3: the rows the anomaly check reads (merged, not corrected)."""
    return merge_names(keyed_rows(raw), NAME_COLUMNS, scope)


def clean_contracts(raw: DataFrame, rules: Sequence[Rule], scope: Sequence[str] = DEFAULT_SCOPE) -> DataFrame:
    """All four stages."""
    return apply_corrections(merged_rows(raw, scope), rules)


def cleaning_report(raw: DataFrame, rules: Sequence[Rule], scope: Sequence[str] = DEFAULT_SCOPE) -> dict[str, DataFrame]:
    """The figures a cleaning run reports: date changes, name merges and rule effects."""
    keyed = keyed_rows(raw)
    return {
        "date_changes": date_change_audit(raw, DATE_COLUMNS),
        "name_variants": variant_summary(keyed, NAME_COLUMNS, scope),
        "name_merges": merge_impact(keyed, NAME_COLUMNS, scope),
        "rule_effects": rule_effects(merge_names(keyed, NAME_COLUMNS, scope), rules),
    }


def run_cleaning(
    spark: SparkSession,
    raw_path: str,
    rules: Sequence[Rule],
    out_path: str,
    years: Iterable[int] | None = None,
    stage_paths: dict[str, str] | None = None,
) -> DataFrame:
    """Clean one, several or all years and write the final stage partitioned by year.

    ``stage_paths`` optionally names folders for the intermediate stages
    (``dates``, ``keys``, ``merged``).  Rerunning over unchanged input writes the
    same rows: every stage is a deterministic function of its input.
    """
    from procura.sources.tables import scan_contracts

    years = list(years) if years is not None else None
    raw = scan_contracts(spark, raw_path, years)
    dates = normalize_dates(raw)
    keyed = add_name_keys(dates)
    merged = merge_names(keyed)
    fixed = apply_corrections(merged, rules)
    for name, stage in (("dates", dates), ("keys", keyed), ("merged", merged)):
        if stage_paths and name in stage_paths:
            write_stage(stage, stage_paths[name], years)
    write_stage(fixed, out_path, years)
    return spark.read.schema(fixed.schema).parquet(out_path)
