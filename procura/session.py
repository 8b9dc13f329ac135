"""Session settings the jobs rely on.

Jobs read dates as UTC wall-clock values and need ANSI-safe expressions; the
settings below are applied to a caller's session by ``configure``.  Only
settings that are unset (or that results depend on) are changed, so a cluster's
own shuffle and checkpoint configuration is kept.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RESULT_SETTINGS = {
    # Dates print as UTC wall-clock text.
    "spark.sql.session.timeZone": "UTC",
}

PERFORMANCE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RESULT_SETTINGS.items():
        spark.conf.set(k, v)
    for k, v in PERFORMANCE_DEFAULTS.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a fresh
    local folder.  On a cluster executors couldn't read each other's local files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="procura-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's staged tables under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


_staged: list = []


def _remove_staged(first: int = 0, last: int | None = None) -> None:
    """Remove the tables that ``materialize`` wrote in this process, or some of them."""
    for path, configuration in _staged[first:last]:
        with contextlib.suppress(Exception):  # the JVM may be gone already
            path.getFileSystem(configuration).delete(path, True)
    del _staged[first:last]


atexit.register(_remove_staged)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Jobs that read an expensive intermediate (the cleaned rows) in several
    branches write it once as Parquet into a new folder under the shared
    checkpoint folder and read it back; a lost executor then re-reads those
    files instead of repeating the cleaning, and later reads are pruned to the
    columns they use.  The folder is removed when the process ends, since the
    result may be read until then.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    df.write.parquet(path)
    _staged.append((spark._jvm.org.apache.hadoop.fs.Path(path), spark._jsc.hadoopConfiguration()))
    return spark.read.schema(df.schema).parquet(path)


def settle(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize what ``build`` returns and remove the tables it materialized on the way."""
    before = len(_staged)
    result = materialize(build())
    _remove_staged(before, -1)
    return result
