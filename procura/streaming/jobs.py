"""Structured Streaming jobs whose final results equal the batch jobs'.

All jobs use ``foreachBatch`` with epoch-versioned output: a micro-batch
writes its results into partitions tagged with its epoch id, with dynamic
partition overwrite.  A micro-batch replayed after a failure therefore
overwrites exactly what it wrote before, so together with the stream's
checkpoint (offsets and state) every input row counts once across restarts.
Readers take the newest epoch per key, or all epochs for appended rows.

* ``land_pages_stream``    - landing of result pages as they arrive.
* ``entity_spend_stream``  - running per-agency totals.
* ``landing_volume_stream``- hourly landing volume (Spark state store).
* ``reload_stream``        - reload batches applied as they arrive.
* ``anomaly_alert_stream`` - anomaly alerts kept current as contractors' rows arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.contractors import flatten_contractors
from procura.functions.keys import name_key
from procura.functions.money import exact_sum
from procura.operators.anomalies import MIN_AMOUNT, MIN_OBS, SCALE, THRESHOLD, _score, _stats
from procura.schema import CONTRACT_COLUMNS, CONTRACT_SCHEMA
from procura.session import exists, materialize, settle
from procura.sources import pages as landing
from procura.sources.reload import reload_year
from procura.sources.versions import YearlyTable

EPOCH = "epoch"


def _write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: Sequence[str] = ()) -> None:
    (
        df.withColumn(EPOCH, F.lit(int(epoch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, EPOCH)
        .parquet(path)
    )


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by all epochs; none if no epoch has written any."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _read_before(spark: SparkSession, path: str, schema: T.StructType, epoch_id: int) -> DataFrame:
    """Rows written by earlier epochs (a replayed epoch never sees its own output)."""
    return _read(spark, path, schema).where(F.col(EPOCH) < F.lit(int(epoch_id)))


def _latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    df = _read(spark, path, _with_epoch(schema))
    newest = F.max(EPOCH).over(Window.partitionBy(*keys))
    return df.withColumn("__newest", newest).where(F.col(EPOCH) == F.col("__newest")).drop("__newest", EPOCH)


def _run(stream_writer, checkpoint: str, fn: Callable[[DataFrame, int], None]):
    q = stream_writer.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- landing -----------------------------------------------------------------

_USED_SCHEMA = T.StructType(
    [
        T.StructField("download_id", T.LongType()),
        T.StructField("start", T.LongType()),
        T.StructField("landing_id", T.LongType()),
        T.StructField(EPOCH, T.LongType()),
    ]
)


def land_pages_stream(
    spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """Land result pages from a streaming source; returns the landed table.

    ``out_root`` receives ``records`` (year and epoch partitions), ``used`` (the
    page keys already used) and ``quarantine`` (rejected landings with reasons).
    A landing whose page key was used by an earlier epoch adds nothing.
    """
    records, used_path, quarantine = (os.path.join(out_root, n) for n in ("records", "used", "quarantine"))

    def fn(batch: DataFrame, epoch_id: int) -> None:
        parsed = landing.parse_bodies(batch)
        earlier = _read_before(spark, used_path, _USED_SCHEMA, epoch_id).select(*landing.PAGE_KEY)
        fresh = parsed.join(earlier, on=list(landing.PAGE_KEY), how="left_anti")
        chosen = landing.used_pages(fresh)
        chosen = chosen.persist()
        try:
            rejected = parsed.where(~F.col("counts")).select(
                "landing_id",
                "download_id",
                F.when(~F.col("ok_status"), F.lit("http_status")).otherwise(F.lit("bad_body")).alias("reason"),
            )
            _write_epoch(rejected, quarantine, epoch_id)
            _write_epoch(
                chosen.where(F.col("used")).select(*landing.PAGE_KEY, "landing_id"), used_path, epoch_id
            )
            rows = landing.land_pages_from_parsed(chosen)
            _write_epoch(rows, records, epoch_id, ["year"])
        finally:
            chosen.unpersist()

    _run(source.writeStream, checkpoint, fn)
    return landed_records(spark, records)


def landed_records(spark: SparkSession, records: str) -> DataFrame:
    return _read(spark, records, _with_epoch(CONTRACT_SCHEMA)).select(*CONTRACT_COLUMNS)


# --- running totals ------------------------------------------------------------


def entity_spend_stream(spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Per agency: rows, distinct contracts, amount and largest amount, over a stream.

    Each epoch writes the totals of the (agency, contract) pairs among its own rows; the
    final figures add those of all epochs.  An epoch thus costs as much as its rows, however
    many contracts came before.
    """
    path = os.path.join(out_root, "pairs")
    schema = "EntityId bigint, ContractId bigint, rows bigint, amount double, max_amount double"

    def fn(batch: DataFrame, epoch_id: int) -> None:
        pairs = batch.groupBy("EntityId", "ContractId").agg(
            F.count(F.lit(1)).alias("rows"),
            exact_sum(F.coalesce(F.col("AmountToPay"), F.lit(0.0))).alias("amount"),
            F.max("AmountToPay").alias("max_amount"),
        )
        _write_epoch(pairs, path, epoch_id)

    _run(source.writeStream, checkpoint, fn)
    return _read(spark, path, T.StructType.fromDDL(schema)).groupBy("EntityId").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("ContractId").cast("bigint").alias("contracts"),
        exact_sum("amount").alias("amount"),
        F.max("max_amount").alias("max_amount"),
    )


def landing_volume_stream(spark: SparkSession, source: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Per hour of ``landed_at``: responses, failures and records of good landings.

    Late rows still count in the hour of their ``landed_at``: the hourly state is
    kept (one entry per hour) and each epoch writes the hours it updated.
    """
    parsed = landing.parse_bodies(source)
    hours = parsed.groupBy(F.window("landed_at", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(~F.col("counts")).cast("bigint").alias("failed"),
        F.sum(F.when(F.col("counts"), F.size("data")).otherwise(F.lit(0))).cast("bigint").alias("records"),
    )
    path = os.path.join(out_root, "hours")

    def fn(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, path, epoch_id)

    _run(hours.writeStream.outputMode("update"), checkpoint, fn)
    return _latest(spark, path, hours.schema, ["hour_start"])


# --- reloads -------------------------------------------------------------------


def reload_stream(source: DataFrame, table: YearlyTable, year: int, checkpoint: str) -> DataFrame:
    """Apply reload batches as they arrive to one year of a table; returns that year.

    Each micro-batch publishes the new year in one step, so the table stays readable and a
    micro-batch that is repeated after a stop finds its batches applied.
    """
    _run(source.writeStream, checkpoint, lambda batch, _: reload_year(table, batch, year))
    return table.read([year])


# --- anomaly alerts ---------------------------------------------------------------

_COUNTED_SCHEMA = T.StructType(
    [
        T.StructField("contractor", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("contract_id", T.StringType()),
        T.StructField(EPOCH, T.LongType()),
    ]
)

_ALERT_SCHEMA = T.StructType(
    [T.StructField("contractor", T.StringType()), T.StructField("contract_id", T.StringType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in ("amount", "median_amount", "mad", "mad_scaled", "abs_dev", "robust_z")
    ]
    + [T.StructField("n_obs", T.LongType())]
)


def anomaly_alert_stream(
    spark: SparkSession,
    source: DataFrame,
    out_root: str,
    checkpoint: str,
    threshold: float = THRESHOLD,
    min_obs: int = MIN_OBS,
    min_amount: float = MIN_AMOUNT,
    scale: float = SCALE,
) -> DataFrame:
    """Keep the anomaly alerts current as register rows arrive.

    Counted rows are kept per contractor in an epoch-partitioned table.  After
    each epoch the statistics of the contractors it touched are recomputed
    exactly over all their rows, and their alerts are rewritten; alerts of a
    contractor that no longer hold disappear with that rewrite.
    """
    key = name_key(flatten_contractors(F.col("Contractors")))
    counted_stream = source.select(
        key.alias("contractor"),
        F.col("AmountToPay").cast("double").alias("amount"),
        F.col("ContractId").cast("string").alias("contract_id"),
    ).where(F.col("amount").isNotNull() & (F.col("amount") >= F.lit(float(min_amount))))
    rows_path = os.path.join(out_root, "rows")
    alerts_path = os.path.join(out_root, "alerts")
    touched_path = os.path.join(out_root, "touched")
    touched_schema = _with_epoch(T.StructType([_COUNTED_SCHEMA["contractor"]]))

    def fn(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(batch, rows_path, epoch_id)
        every = _read(spark, rows_path, _COUNTED_SCHEMA).where(F.col(EPOCH) <= F.lit(int(epoch_id)))
        # What was written is read back, since the batch would parse its rows each time.
        _write_epoch(every.where(F.col(EPOCH) == F.lit(int(epoch_id))).select("contractor").distinct(), touched_path, epoch_id)
        touched = _read(spark, touched_path, touched_schema).where(F.col(EPOCH) == F.lit(int(epoch_id))).drop(EPOCH)

        def alerts() -> DataFrame:
            mine = materialize(every.join(touched, on="contractor", how="left_semi").drop(EPOCH))
            return _score(mine, _stats(mine, min_obs, scale), threshold)

        _write_epoch(settle(alerts), alerts_path, epoch_id)

    _run(counted_stream.writeStream, checkpoint, fn)
    touched = _read(spark, touched_path, touched_schema)
    newest = touched.groupBy("contractor").agg(F.max(EPOCH).alias(EPOCH))
    alerts = _read(spark, alerts_path, _with_epoch(_ALERT_SCHEMA))
    return alerts.join(newest, on=["contractor", EPOCH], how="inner").drop(EPOCH)


# Reference SQL (DuckDB) for the final state of the running agency totals.
ENTITY_SPEND_SQL = """
SELECT EntityId, COUNT(*) AS rows, COUNT(DISTINCT ContractId) AS contracts,
       SUM(COALESCE(AmountToPay, 0)) AS amount, MAX(AmountToPay) AS max_amount
FROM contract_records GROUP BY EntityId
"""
