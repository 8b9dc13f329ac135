"""The daily job: reload the current year and clean what changed.

Two yearly tables are kept under one folder: ``raw``, the register as downloaded, and
``clean``, the corrected rows that reports read.  The clean table notes which folder of the
raw table each of its years was made from and by which rules.  A run cleans the years for which
this is no longer so: usually the reloaded one, all after a change of the rules, and none
if there was nothing new.  Names are merged within a year, so years can be cleaned apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from procura.operators.corrections import Rule, apply_corrections, ordered
from procura.operators.names import merge_names
from procura.plans.cleaning import keyed_rows, spread
from procura.schema import CONTRACT_SCHEMA, KEYED_SCHEMA
from procura.session import materialize
from procura.sources.reload import reload_year
from procura.sources.versions import YearlyTable


def clean_changed_years(raw: YearlyTable, clean: YearlyTable, rules: Sequence[Rule]) -> list[int]:
    """Bring the clean table up to date with the raw one; returns the years it cleaned."""
    by = hashlib.sha256(repr([(r.section, r.items) for r in ordered(rules)]).encode()).hexdigest()
    source = {str(y): [folder, by] for y, folder in raw.years.items()}
    known = clean.notes.get("source", {})
    stale = sorted(int(y) for y in source.keys() | known.keys() if source.get(y) != known.get(y))
    if stale:
        # Merging reads the rows twice, to count spellings and to rewrite them.
        keyed = materialize(keyed_rows(spread(raw.read(stale))))
        clean.publish(apply_corrections(merge_names(keyed), rules), stale, source=source)
    return stale


def refresh_register(records: DataFrame, batches: DataFrame, rules: Sequence[Rule], year: int, work: str) -> DataFrame:
    """Apply new reload batches to ``year`` and return the cleaned register, all years.

    ``records`` are the register's rows when the job runs for the first time in ``work``.
    """
    spark = records.sparkSession
    raw, clean = YearlyTable(spark, f"{work}/raw", CONTRACT_SCHEMA), YearlyTable(spark, f"{work}/clean", KEYED_SCHEMA)
    if not raw.years:
        raw.publish(records)
    reload_year(raw, batches, year)
    clean_changed_years(raw, clean, rules)
    return clean.read()
