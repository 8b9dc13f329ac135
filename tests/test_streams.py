import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from procura.plans import jobs
from procura.schema import CONTRACT_SCHEMA, RELOAD_SCHEMA
from procura.sources.tables import conform
from procura.streaming import jobs as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in landing order, one folder each."""
    os.makedirs(folder, exist_ok=True)
    ids = df.withColumn("__part", F.ntile(parts).over(Window.orderBy("landing_id")))
    for p in range(1, parts + 1):
        ids.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def test_entity_spend_stream(spark, small_root):
    work = tempfile.mkdtemp(prefix="entity-stream-")
    records = os.path.join(small_root, "contract_records.parquet")
    source = spark.readStream.schema(CONTRACT_SCHEMA).option("pathGlobFilter", "contract_records.parquet").parquet(small_root)
    got = streams.entity_spend_stream(spark, source, os.path.join(work, "out"), os.path.join(work, "cp"))
    batch = spark.read.parquet(records).groupBy("EntityId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ContractId").alias("contracts"),
        F.sum(F.coalesce("AmountToPay", F.lit(0.0))).alias("amount"),
        F.max("AmountToPay").alias("max_amount"),
    )
    norm = lambda df: sorted((r[0], r[1], r[2], round(r[3], 4), r[4]) for r in df.collect())
    assert norm(got.select("EntityId", "rows", "contracts", "amount", "max_amount")) == norm(batch)


def _table_of_files(spark, root, name, tables):
    """A table stored as a folder, one file for each DataFrame, in order of arrival."""
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for df in tables:
        part = tempfile.mkdtemp(prefix="part-")
        df.coalesce(1).write.mode("overwrite").parquet(part)
        (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        at = len(os.listdir(folder))
        target = os.path.join(folder, f"{at}.parquet")
        shutil.copy(os.path.join(part, file), target)
        os.utime(target, (1_700_000_000 + at, 1_700_000_000 + at))


def test_reload_batch_delivered_again_changes_nothing(spark, small_root):
    root, work = tempfile.mkdtemp(prefix="reload-"), tempfile.mkdtemp(prefix="work-")
    os.symlink(os.path.join(small_root, "contract_records.parquet"), os.path.join(root, "contract_records.parquet"))
    batches = conform(spark.read.parquet(os.path.join(small_root, "reload_batches.parquet")), RELOAD_SCHEMA)
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    early = batches.where(F.col("batch_id") <= ids[len(ids) // 2])
    late = batches.where(F.col("batch_id") > ids[len(ids) // 2])
    _table_of_files(spark, root, "reload_batches", [early, late])
    expected = _rows(jobs.reload_current_year(spark, small_root))
    assert _rows(jobs.stream_reload_batches(spark, root, work)) == expected
    _table_of_files(spark, root, "reload_batches", [early])
    assert _rows(jobs.stream_reload_batches(spark, root, work)) == expected


def test_alerts_of_a_register_without_anomalies(spark):
    root = tempfile.mkdtemp(prefix="quiet-")
    one = spark.createDataFrame([(1, "A", 20000.0)], "ContractId long, Contractors string, AmountToPay double")
    _table_of_files(spark, root, "contract_records", [conform(one, CONTRACT_SCHEMA)])
    assert jobs.stream_anomaly_alerts(spark, root).collect() == []


def test_alerts_equal_the_batch_check(spark, small_root):
    root = tempfile.mkdtemp(prefix="alerts-")
    rows = conform(spark.read.parquet(os.path.join(small_root, "contract_records.parquet")), CONTRACT_SCHEMA)
    _table_of_files(spark, root, "contract_records", [rows.where("year < 2018"), rows.where("year >= 2018 OR year IS NULL")])
    expected = jobs.contractor_anomaly_check(spark, small_root)
    assert _rows(jobs.stream_anomaly_alerts(spark, root).select(expected.columns)) == _rows(expected)


def _epochs(work):
    return len([n for n in os.listdir(os.path.join(work, "_checkpoint", "commits")) if n.isdigit()])


def test_alerts_are_worked_out_once_for_files_that_arrive_together(spark):
    root, work = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="work-")
    # Made-up amounts for the test: only the last contract is far from the others.
    rows = spark.createDataFrame([(i, "A", 20000.0 + i) for i in range(9)] + [(9, "A", 9e6)], "ContractId long, Contractors string, AmountToPay double")
    _table_of_files(spark, root, "contract_records", [conform(rows.where(f"ContractId % 3 = {k}"), CONTRACT_SCHEMA) for k in range(3)])
    assert [r.contract_id for r in jobs.stream_anomaly_alerts(spark, root, work).collect()] == ["9"]
    assert _epochs(work) == 1
    # Among more amounts of its size, the contract stands out no more.
    more = spark.createDataFrame([(i, "A", 9e6 + i * 1e5) for i in range(10, 20)], rows.schema)
    _table_of_files(spark, root, "contract_records", [conform(more, CONTRACT_SCHEMA)])
    found = jobs.stream_anomaly_alerts(spark, root, work)
    assert "9" not in {r.contract_id for r in found.collect()}
    assert _rows(found.select(*jobs.contractor_anomaly_check(spark, root).columns)) == _rows(jobs.contractor_anomaly_check(spark, root))
    assert _epochs(work) == 2


def test_agency_totals_go_on_with_new_files(spark):
    root, work = tempfile.mkdtemp(prefix="spend-"), tempfile.mkdtemp(prefix="work-")
    schema = "EntityId long, ContractId long, AmountToPay double"
    files = [[(1, 1, 5.0), (1, None, 2.5), (2, 1, None)], [(1, 1, 7.0)], [(1, 1, 1.0), (1, 3, None), (2, 1, -4.0)]]
    first, second, third = (conform(spark.createDataFrame(f, schema), CONTRACT_SCHEMA) for f in files)
    _table_of_files(spark, root, "contract_records", [first, second])
    assert _rows(jobs.stream_entity_spend(spark, root, work)) == [(1, 3, 1, 14.5, 7.0), (2, 1, 1, 0.0, None)]
    _table_of_files(spark, root, "contract_records", [third])
    assert _rows(jobs.stream_entity_spend(spark, root, work)) == [(1, 5, 2, 15.5, 7.0), (2, 2, 1, -4.0, -4.0)]
    # An epoch keeps the totals of its own rows only; contracts of earlier ones aren't carried along.
    pairs = spark.read.parquet(os.path.join(work, "pairs"))
    assert {r.epoch: r.n for r in pairs.groupBy("epoch").agg(F.sum("rows").alias("n")).collect()} == {0: 4, 1: 3}


def test_no_python_udfs_in_cleaning(spark, small_root):
    plan = jobs.clean_contracts(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
