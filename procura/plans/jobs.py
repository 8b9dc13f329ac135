"""Jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the register tables as ``<name>.parquet``
(``contract_records``, ``fix_rules``, ``terms``, ``result_pages``,
``reload_batches``, ``reviews``, ``rule_proposals``).  Every job reads whole tables and leaves
writing to the caller (or to the ``write_*`` helpers), except the streaming
jobs, which run their stream to completion into the folder ``work`` and return the
final table.  Called again with the same folder, they go on where they stopped; without
one they start afresh under the session's checkpoint folder.

Parametrised reports use the defaults below: the newest named term and the
contractor grouping.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.functions.keys import NAME_COLUMNS
from procura.operators import (
    anomalies,
    classifier,
    commitments,
    corrections,
    graphs,
    names,
    normalize,
    periods,
    profiles,
    reports,
    reviews,
    rule_conflicts as conflicts,
    rule_tables,
    sketches,
)
from procura.plans import build, cleaning, refresh
from procura.schema import CONTRACT_COLUMNS, CONTRACT_SCHEMA, KEY_COLUMNS, KEYED_SCHEMA, RELOAD_SCHEMA, RESULT_PAGES_SCHEMA
from procura.session import configure, materialize, scratch_dir
from procura.sources import pages as landing
from procura.sources import reload
from procura.sources.report_files import ReportFiles
from procura.sources.tables import conform, read_table, table_path
from procura.sources.versions import YearlyTable
from procura.streaming import jobs as streams

# The register's current named term and the grouping reported first.
DEFAULT_FROM = "2025-01-02"
DEFAULT_TO = "2029-01-01"
DEFAULT_METRIC = "Contractors"
# Year the daily reloads refresh.
RELOAD_YEAR = 2026
# What reports on spending read.  Dates of other columns needn't be parsed for them.
SPENDING_COLUMNS = (
    "ContractId",
    "DateOfGrant",
    "CancellationDate",
    "AmountToPay",
    "year",
    "EntityId",
    "EntityName",
    "Contractors",
    "Service",
    "ServiceGroup",
    "normalized_Contractors",
)
# What share reports and their breakdown read.
SHARE_COLUMNS = ("ContractId", "DateOfGrant", "CancellationDate", "AmountToPay", "EntityName", "Contractors", "Service")


def _records(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return cleaning.load_records(spark, root)


def _rules(spark: SparkSession, root: str):
    return cleaning.load_rules(spark, root)


def _terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "terms")


def _keyed(spark, root):
    return cleaning.keyed_rows(_records(spark, root))


def _keyed_once(spark, root):
    """Keyed rows (stages one and two) written once.  Name merging reads them
    twice (to count spellings and to rewrite rows), as does every report."""
    return materialize(_keyed(spark, root))


def _merged(spark, root, columns=None):
    """Merged rows: all columns, or those given with what the rules and the merge itself read."""
    keyed = _keyed(spark, root)
    if columns:
        ruled = {k for r in _rules(spark, root) for k, _ in r.conditions + r.assignments}
        needed = {c.lower() for c in ("year", *NAME_COLUMNS, *KEY_COLUMNS, *columns, *ruled)}
        keyed = keyed.select(*[c for c in keyed.columns if c.lower() in needed])
    return names.merge_names(materialize(keyed))


def _clean(spark, root, columns=None):
    clean = corrections.apply_corrections(_merged(spark, root, columns), _rules(spark, root))
    return clean.select(*columns) if columns else clean


def _clean_once(spark, root, columns=None):
    """Cleaned rows written once, for jobs that read them in several branches."""
    return materialize(_clean(spark, root, columns))


def _anomaly_rows(spark, root):
    """Rows the anomaly check reads.  Name merging rewrites spellings only; keys,
    amounts and ids are unchanged, so keyed rows give the same scores.  Only the
    three columns the check uses are materialized."""
    keyed = _keyed(spark, root)
    return materialize(keyed.select("normalized_Contractors", "AmountToPay", "ContractId"))


def _reviews(spark, root):
    return read_table(spark, root, "reviews")


# --- cleaning stages ------------------------------------------------------------


def normalize_dates_stage(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_dates(_records(spark, root)).select(*CONTRACT_COLUMNS)


def date_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return normalize.date_change_audit(_records(spark, root))


def name_keys_stage(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(spark, root)



def merge_names_stage(spark: SparkSession, root: str) -> DataFrame:
    return _merged(spark, root)


def apply_fixes_stage(spark: SparkSession, root: str) -> DataFrame:
    return corrections.apply_corrections(_merged(spark, root), _rules(spark, root))


def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def apply_review_decisions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The register corrected by the rule file and by what reviewers decided.

    ``work`` receives the combined rules (``rules``) and the corrected register (``clean``).
    """
    work = work or scratch_dir(spark, "decisions")
    keyed = _keyed_once(spark, root)
    combined = rule_tables.with_decisions(read_table(spark, root, "fix_rules"), reviews.rules_from_reviews(_reviews(spark, root), keyed))
    combined.write.mode("overwrite").parquet(os.path.join(work, "rules"))
    combined = spark.read.parquet(os.path.join(work, "rules"))
    clean = YearlyTable(spark, os.path.join(work, "clean"), KEYED_SCHEMA)
    clean.publish(rule_tables.apply_rule_table(names.merge_names(keyed), combined))
    return clean.read()


def rule_match_report(spark: SparkSession, root: str) -> DataFrame:
    return corrections.rule_effects(_merged(spark, root), _rules(spark, root))


def rule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Rules of the rule file and proposals that share rows or undo each other."""
    listed = conflicts.rule_list([("file", read_table(spark, root, "fix_rules"), "rule_id"), ("proposal", read_table(spark, root, "rule_proposals"), "proposal_id")])
    return conflicts.rule_conflicts(_merged(spark, root), listed)


def unreadable_dates_report(spark: SparkSession, root: str) -> DataFrame:
    return normalize.unreadable_dates(_records(spark, root))


def effective_period_check(spark: SparkSession, root: str) -> DataFrame:
    return normalize.effective_period_problems(_records(spark, root))


def misfiled_year_rows(spark: SparkSession, root: str) -> DataFrame:
    return normalize.misfiled_rows(_records(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return profiles.duplicate_rows(_records(spark, root))


# --- names ----------------------------------------------------------------------


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    return names.name_variants(_keyed(spark, root), "Contractors")


def variant_summary(spark: SparkSession, root: str) -> DataFrame:
    return names.variant_summary(_keyed_once(spark, root))


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    return names.canonical_names(_keyed(spark, root), "Contractors")


def merge_impact(spark: SparkSession, root: str) -> DataFrame:
    return names.merge_impact(_keyed_once(spark, root))


def top_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return names.top_name_conflicts(_keyed_once(spark, root), "Contractors")


def name_splits_across_years(spark: SparkSession, root: str) -> DataFrame:
    return names.name_splits_across_years(_keyed_once(spark, root), "Contractors")


def contractor_key_splits(spark: SparkSession, root: str) -> DataFrame:
    return names.contractor_key_splits(_keyed(spark, root))


def name_variant_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graphs.name_variant_clusters(_keyed(spark, root))


def co_contractor_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.co_contractor_components(materialize(normalize.normalize_dates(_records(spark, root))))


def entity_name_variants_by_id(spark: SparkSession, root: str) -> DataFrame:
    return profiles.entity_name_variants_by_id(_keyed_once(spark, root))


def service_group_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.service_group_conflicts(_keyed(spark, root))


def contract_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.contract_id_conflicts(_records(spark, root))


# --- anomalies and reviews --------------------------------------------------------


def contractor_anomaly_check(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.robust_anomalies(_anomaly_rows(spark, root))


def contractor_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.robust_stats(_anomaly_rows(spark, root))


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = _anomaly_rows(spark, root)
    return anomalies.anomaly_summary(rows, anomalies.robust_stats(rows), anomalies.robust_anomalies(rows))


def approx_robust_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.approx_robust_scores(_anomaly_rows(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_queue(anomalies.robust_anomalies(_anomaly_rows(spark, root)), _reviews(spark, root))


def rules_from_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.rules_from_reviews(_reviews(spark, root), _anomaly_rows(spark, root))


def anomaly_review_agreement(spark: SparkSession, root: str) -> DataFrame:
    return reviews.anomaly_review_agreement(
        anomalies.robust_anomalies(_anomaly_rows(spark, root)), _reviews(spark, root)
    )


def amount_error_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classifier.amount_error_scores(_anomaly_rows(spark, root), _reviews(spark, root))


# --- period reports -----------------------------------------------------------------


def category_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_report(_clean_once(spark, root, SHARE_COLUMNS), DEFAULT_FROM, DEFAULT_TO, DEFAULT_METRIC)


def contracts_in_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.contracts_in_period(_clean(spark, root), DEFAULT_FROM, DEFAULT_TO)


def contract_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.contract_totals(reports.contracts_in_period(_clean_once(spark, root, SHARE_COLUMNS), DEFAULT_FROM, DEFAULT_TO))


def period_counts(spark: SparkSession, root: str) -> DataFrame:
    return periods.period_counts(_clean_once(spark, root, SPENDING_COLUMNS), _terms(spark, root))


def period_share_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_share_reports(_clean_once(spark, root, SHARE_COLUMNS), _terms(spark, root))


def period_report_writer(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the share reports into ``work`` and compare what is read back with a direct run."""
    clean, terms = _clean_once(spark, root, SHARE_COLUMNS), _terms(spark, root)
    files = ReportFiles(spark, work or scratch_dir(spark, "reports"))
    files.write(reports.period_share_reports(clean, terms), terms)
    compared = reports.compare_reports(files.read(), reports.period_share_reports(clean, terms))
    return files.manifest().join(compared, ["period", "metric"], "left").select(
        "period", "metric", F.col("rows").alias("rows_written"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for c, n in (("rows_expected", "rows_direct"), ("mismatches", "mismatches")))
    )


def correction_impact_on_shares(spark: SparkSession, root: str) -> DataFrame:
    merged = materialize(_merged(spark, root, SPENDING_COLUMNS))
    after = corrections.apply_corrections(merged, _rules(spark, root))
    return periods.correction_impact_on_shares(merged, after, _terms(spark, root))


def share_shift_between_terms(spark: SparkSession, root: str) -> DataFrame:
    terms = _terms(spark, root)
    return periods.share_shift_between_terms(
        reports.period_share_reports(_clean_once(spark, root, SHARE_COLUMNS), terms, ["EntityName"]), terms
    )


def service_group_spend_by_period(spark: SparkSession, root: str) -> DataFrame:
    return periods.service_group_spend_by_period(_clean_once(spark, root, SPENDING_COLUMNS), _terms(spark, root))


def top_contractors_per_entity(spark: SparkSession, root: str) -> DataFrame:
    return periods.top_contractors_per_entity(_clean_once(spark, root, ("ContractId", "DateOfGrant", "AmountToPay", "EntityId", "Contractors")), _terms(spark, root))


def contractor_concentration(spark: SparkSession, root: str) -> DataFrame:
    return periods.contractor_concentration(_clean_once(spark, root, SPENDING_COLUMNS), _terms(spark, root))


def new_contractors_per_period(spark: SparkSession, root: str) -> DataFrame:
    return periods.new_contractors_per_period(_clean_once(spark, root, ("DateOfGrant", "AmountToPay", "normalized_Contractors")), _terms(spark, root))


def contractor_retention(spark: SparkSession, root: str) -> DataFrame:
    return periods.contractor_retention(_clean_once(spark, root, SPENDING_COLUMNS), _terms(spark, root))


def cancellation_rate_by_entity(spark: SparkSession, root: str) -> DataFrame:
    return periods.cancellation_rate_by_entity(_clean_once(spark, root, SPENDING_COLUMNS), _terms(spark, root))


def amount_bands_by_period(spark: SparkSession, root: str) -> DataFrame:
    return periods.amount_bands_by_period(_clean_once(spark, root, ("DateOfGrant", "AmountToPay")), _terms(spark, root))


def contracts_spanning_terms(spark: SparkSession, root: str) -> DataFrame:
    return periods.contracts_spanning_terms(_clean_once(spark, root), _terms(spark, root))


def contractor_engagements(spark: SparkSession, root: str) -> DataFrame:
    return commitments.contractor_engagements(_clean(spark, root))


def spending_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.spending_breakdown(_clean(spark, root, SHARE_COLUMNS), _terms(spark, root))


def contracts_in_force(spark: SparkSession, root: str) -> DataFrame:
    return commitments.contracts_in_force(_clean(spark, root))


# --- profiles -------------------------------------------------------------------------


def contractor_spend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.contractor_spend_by_year(_clean_once(spark, root, SPENDING_COLUMNS))


def entity_spend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.entity_spend_by_year(_clean_once(spark, root, SPENDING_COLUMNS))


def monthly_grant_volume(spark: SparkSession, root: str) -> DataFrame:
    return profiles.monthly_grant_volume(normalize.normalize_dates(_records(spark, root)))


def cumulative_spend_by_contractor(spark: SparkSession, root: str) -> DataFrame:
    return profiles.cumulative_spend_by_contractor(_clean_once(spark, root, SPENDING_COLUMNS))


def contractor_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.contractor_profile(_clean_once(spark, root))


def contract_rollup(spark: SparkSession, root: str) -> DataFrame:
    return profiles.contract_rollup(_clean_once(spark, root, SPENDING_COLUMNS))


def amendment_sequence(spark: SparkSession, root: str) -> DataFrame:
    return profiles.amendment_sequence(_clean_once(spark, root, ("ContractId", "ContractNumber", "DateOfGrant", "AmountToPay")))


def start_lag_by_entity(spark: SparkSession, root: str) -> DataFrame:
    return profiles.start_lag_by_entity(normalize.normalize_dates(_records(spark, root)))


def contract_duration_by_service(spark: SparkSession, root: str) -> DataFrame:
    return profiles.contract_duration_by_service(_clean_once(spark, root))


def sampled_audit_by_entity(spark: SparkSession, root: str) -> DataFrame:
    return profiles.sampled_audit_by_entity(_records(spark, root))


def approx_distinct_contractors_by_entity(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_contractors_by_entity(_keyed(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_amount_quantiles(_clean_once(spark, root))


def approx_heavy_hitter_contractors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_contractors(_keyed(spark, root))


# --- landing ------------------------------------------------------------------------------


def _pages(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return conform(read_table(spark, root, "result_pages"), RESULT_PAGES_SCHEMA)


def land_result_pages(spark: SparkSession, root: str) -> DataFrame:
    return landing.land_pages(_pages(spark, root))


def build_register(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The corrected register of the landed pages; a later run with the same ``work`` folder
    goes on where it stopped and lands changed years only."""
    return build.build_register(_pages(spark, root), _rules(spark, root), work or scratch_dir(spark, "build"))


def audit_downloads(spark: SparkSession, root: str) -> DataFrame:
    return landing.audit_downloads(_pages(spark, root))


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    return landing.refetch_plan(_pages(spark, root))


def page_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.quarantine_report(_pages(spark, root))


def table_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """A table of ``root`` read as a file stream.

    A table is a file (``<name>.parquet``) or a folder of that name.  The files that are
    there when a job starts, or goes on, arrive together: every micro-batch looks at what
    earlier ones left, which for a batch of each file would grow with the square of the table.
    """
    configure(spark)
    # Streams read folders, or whatever a pattern finds: this one finds both kinds of table.
    found = table_path(root, name).removesuffix("t") + "[t]"
    return spark.readStream.schema(schema).parquet(found)


def _page_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "result_pages", RESULT_PAGES_SCHEMA)


def stream_land_result_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "land-pages")
    return streams.land_pages_stream(spark, _page_stream(spark, root), work, os.path.join(work, "_checkpoint"))


def windowed_landing_volume(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "landing-volume")
    return streams.landing_volume_stream(spark, _page_stream(spark, root), work, os.path.join(work, "_checkpoint"))


# --- reloads ---------------------------------------------------------------------------------


def _reload_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    current = conform(read_table(spark, root, "contract_records"), CONTRACT_SCHEMA).where(
        F.col("year") == F.lit(RELOAD_YEAR)
    )
    batches = conform(read_table(spark, root, "reload_batches"), RELOAD_SCHEMA)
    return current, batches


def reload_current_year(spark: SparkSession, root: str) -> DataFrame:
    current, batches = _reload_inputs(spark, root)
    return reload.apply_batches(current, batches)


def reload_change_log(spark: SparkSession, root: str) -> DataFrame:
    current, batches = _reload_inputs(spark, root)
    return reload.reload_change_log(current, batches)


def contract_versions(spark: SparkSession, root: str) -> DataFrame:
    current, batches = _reload_inputs(spark, root)
    return reload.contract_versions(current, batches)


def stream_reload_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    current, _ = _reload_inputs(spark, root)
    work = work or scratch_dir(spark, "reload")
    table = YearlyTable(spark, os.path.join(work, "contracts"), CONTRACT_SCHEMA)
    if not table.years:
        table.publish(current)
    source = table_stream(spark, root, "reload_batches", RELOAD_SCHEMA)
    return streams.reload_stream(source, table, RELOAD_YEAR, os.path.join(work, "_checkpoint"))


def refresh_register(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The register after all reload batches, cleaned; a later run with the same ``work``
    folder applies new batches only and cleans the reloaded year only."""
    _, batches = _reload_inputs(spark, root)
    work = work or scratch_dir(spark, "register")
    return refresh.refresh_register(_records(spark, root), batches, _rules(spark, root), RELOAD_YEAR, work)


# --- streams over the register -------------------------------------------------------------------


def _record_stream(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "contract_records", CONTRACT_SCHEMA)


def stream_entity_spend(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "entity-spend")
    return streams.entity_spend_stream(spark, _record_stream(spark, root), work, os.path.join(work, "_checkpoint"))


def stream_anomaly_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or scratch_dir(spark, "anomaly-alerts")
    return streams.anomaly_alert_stream(spark, _record_stream(spark, root), work, os.path.join(work, "_checkpoint"))
