"""The first download as one job: landed result pages to the corrected register.

Three yearly tables are kept under one folder: ``quarantine``, the landings that were set aside
and why; ``raw``, the rows of the pages used; and ``clean``, the corrected register.  Each table
notes, for every year, a fingerprint of what the year was made from, in the same step that
publishes the rows.  A job that stopped therefore goes on at the first unfinished table, and
one that finds nothing new, or only pages it already has, writes no register rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.operators.corrections import Rule
from procura.plans.refresh import clean_changed_years
from procura.schema import CONTRACT_SCHEMA, KEYED_SCHEMA, RESULT_PAGES_SCHEMA
from procura.session import materialize
from procura.sources import pages as landing
from procura.sources.versions import YearlyTable

QUARANTINE_SCHEMA = T.StructType([*RESULT_PAGES_SCHEMA.fields, T.StructField("reason", T.StringType())])


def fingerprints(landings: DataFrame) -> dict[str, str]:
    """One text per year that changes with the year's set of landings."""
    mark = F.xxhash64("landing_id", "mark", "reason")
    parts = (F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.xxhash64(mark).cast("decimal(38,0)")))
    found = landings.groupBy("year").agg(F.concat_ws(":", *(p.cast("string") for p in parts)).alias("of")).collect()
    return {str(r["year"]): r["of"] for r in found}


def replace_changed(table: YearlyTable, landings: DataFrame, rows: Callable[[DataFrame], DataFrame]) -> list[int]:
    """Replace the years of a table whose landings have changed by ``rows`` of these; returns the years."""
    now, before = fingerprints(landings), table.notes.get("landings", {})
    changed = sorted(int(y) for y in now if now[y] != before.get(y))
    if changed:
        table.publish(rows(landings.where(F.col("year").isin(changed))), changed, landings={**before, **now})
    return changed


def build_register(pages: DataFrame, rules: Sequence[Rule], work: str) -> DataFrame:
    """The corrected register of all landed pages; its tables stay in ``work``."""
    spark = pages.sparkSession
    quarantine, raw, clean = (
        YearlyTable(spark, f"{work}/{name}", schema) for name, schema in (("quarantine", QUARANTINE_SCHEMA), ("raw", CONTRACT_SCHEMA), ("clean", KEYED_SCHEMA))
    )
    judged = landing.used_pages(landing.parse_bodies(pages))
    judged = materialize(judged.select("landing_id", F.col("year").cast("int").alias("year"), F.xxhash64("body", "download_id", "start").alias("mark"), landing.set_aside_reason().alias("reason")))

    def set_aside(landings: DataFrame) -> DataFrame:
        return pages.join(landings.select("landing_id", "reason"), "landing_id")

    def landed(landings: DataFrame) -> DataFrame:
        used = pages.join(landings.select("landing_id"), "landing_id", "left_semi")
        return landing.land_pages_from_parsed(landing.parse_bodies(used).withColumn("used", F.lit(True)))

    replace_changed(quarantine, judged.where("reason is not null"), set_aside)
    replace_changed(raw, judged.where("reason is null"), landed)
    clean_changed_years(raw, clean, rules)
    return clean.read()
