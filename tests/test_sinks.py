import os
import tempfile

from procura.schema import CONTRACT_SCHEMA
from procura.sources.tables import conform, replace_partition, scan_contracts, write_stage


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_write_stage_replaces_only_written_years(spark, small_root):
    raw = conform(spark.read.parquet(os.path.join(small_root, "contract_records.parquet")), CONTRACT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="stage-"), "stage")
    write_stage(raw, path)
    assert scan_contracts(spark, path).count() == raw.count()
    only_2025 = raw.where("year = 2025").limit(3)
    write_stage(only_2025, path, years=[2025, 2024])
    back = scan_contracts(spark, path)
    assert back.where("year = 2025").count() == 3
    assert back.where("year = 2024").count() == 0
    assert back.where("year = 2023").count() == raw.where("year = 2023").count()


def test_replace_partition_with_empty_result(spark, small_root):
    raw = conform(spark.read.parquet(os.path.join(small_root, "contract_records.parquet")), CONTRACT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="part-"), "table")
    raw.write.partitionBy("year").parquet(path)
    replace_partition(spark, raw.limit(0), path, "year", 2026)
    back = spark.read.schema(CONTRACT_SCHEMA).parquet(path)
    assert back.where("year = 2026").count() == 0
    assert back.count() == raw.where("year <> 2026").count()
