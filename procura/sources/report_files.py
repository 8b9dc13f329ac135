"""Share reports as files: one report for each term and metric, and a manifest of them.

::

    <path>/_versions/0000000003.json                        names the current version
    <path>/version=6f.../rows/report=4/*.parquet            one report
    <path>/version=6f.../manifest/*.parquet                 report, period, metric, rows

A report without rows is written as well, so it replaces an earlier one that had some.  Folders
bear numbers; the manifest holds the terms' names, which may contain any characters.  All
reports of a run replace those of the run before in one step, when everything is written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.operators.reports import METRICS
from procura.sources.versions import Versions


class ReportFiles(Versions):
    def write(self, reports: DataFrame, terms: DataFrame, metrics: Sequence[str] = METRICS) -> None:
        """Replace all reports by the rows of ``period_share_reports`` for these terms and metrics."""
        before = self._state()
        version = f"version={uuid.uuid4().hex}"
        # Terms are a few named date ranges, so the list of reports is short.
        names = sorted((r["period"], m) for r in terms.select("period").distinct().collect() for m in metrics)
        listed = self.spark.createDataFrame([(i, *n) for i, n in enumerate(names)], "report int, period string, metric string")
        rows = reports.join(F.broadcast(listed), ["period", "metric"]).select("report", *reports.columns)
        rows.write.partitionBy("report").parquet(f"{self.path}/{version}/rows")
        filled = set(self._names(f"{version}/rows"))
        for folder in (f"report={i}" for i in range(len(names))):
            if folder not in filled:
                self.spark.createDataFrame([], reports.schema).write.parquet(f"{self.path}/{version}/rows/{folder}")
        counts = self._rows(version, reports.schema).groupBy("report").agg(F.count(F.lit(1)).alias("rows"))
        manifest = listed.join(counts, "report", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
        manifest.coalesce(1).write.parquet(f"{self.path}/{version}/manifest")
        self._point(before["number"] + 1, {"version": version, "schema": reports.schema.json()})

    def _rows(self, version: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("report", T.IntegerType())])).parquet(f"{self.path}/{version}/rows")

    def _current(self) -> tuple[str, T.StructType]:
        state = self._state()
        if "version" not in state:
            raise FileNotFoundError(f"no reports have been written to {self.path}")
        return state["version"], T.StructType.fromJson(json.loads(state["schema"]))

    def manifest(self) -> DataFrame:
        """``(report, period, metric, rows)`` for every report, counted in the written files."""
        return self.spark.read.parquet(f"{self.path}/{self._current()[0]}/manifest")

    def read(self, period: str | None = None, metric: str | None = None) -> DataFrame:
        """The rows of all reports, or of those of one term, one metric or both."""
        version, schema = self._current()
        rows = self._rows(version, schema)
        if period is not None or metric is not None:
            wanted = [r["report"] for r in self.manifest().collect() if period in (None, r["period"]) and metric in (None, r["metric"])]
            rows = rows.where(F.col("report").isin(wanted))
        return rows.select(schema.names)
