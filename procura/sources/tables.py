"""Reading and writing register tables and yearly stages.

A stage is a Parquet dataset partitioned by ``year``.  Writes replace only the
years present in the output (dynamic partition overwrite), so a one-year run
never touches other years, and a single year can be replaced even when its new
content is empty.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.schema import CONTRACT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Path of a named table under a data folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order and types; missing columns become NULL."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        col = F.col(f"`{src}`").cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def scan_contracts(
    spark: SparkSession,
    path: str,
    years: Iterable[int] | None = None,
    schema: T.StructType = CONTRACT_SCHEMA,
) -> DataFrame:
    """Read one, several or all years of a register stage.

    The declared schema keeps the column set stable across years whose files
    drift; the ``year`` filter prunes partitions (or row groups, for a single
    file) at the scan.
    """
    df = spark.read.schema(schema).parquet(path)
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    return df


def write_stage(df: DataFrame, path: str, years: Iterable[int] | None = None) -> None:
    """Write a stage partitioned by ``year``, replacing only the years written.

    ``years`` lists years the caller replaces even if the output holds no rows
    for them; those years are overwritten with an empty partition.
    """
    spark = df.sparkSession
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
    if years:
        present = {r["year"] for r in df.select("year").distinct().collect()}
        for y in sorted(set(int(v) for v in years) - present):
            replace_partition(spark, df.limit(0), path, "year", y)


def replace_partition(spark: SparkSession, df: DataFrame, path: str, column: str, value: int) -> None:
    """Replace one partition of a Parquet dataset with ``df``'s rows, even when there are none.

    Uses ``INSERT OVERWRITE ... PARTITION`` on a session-scoped external table over
    ``path``, so Spark itself clears the partition before writing.
    """
    name = f"procura_stage_{uuid.uuid4().hex}"
    view = f"{name}_src"
    data_cols = [c for c in df.columns if c != column]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != column)
    part_type = df.schema[column].dataType.simpleString()
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{column}` {part_type}) USING parquet "
        f"PARTITIONED BY (`{column}`) LOCATION '{path}'"
    )
    try:
        df.select(*data_cols).createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {int(value)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
