"""Daily reloads of the current year.

A reload batch asks the register for the grants of a date window of one year
(``window_from`` to ``window_to``, ``DD/MM``, both inclusive) and replaces that
window of the year table with what it returns.  Applying batches one after the
other in ``batch_id`` order has a closed form, which lets all pending batches
be applied in a single pass:

* a row of the starting state survives unless some batch's window holds its
  grant date;
* a row a batch returned (inside its own window; exact repeats within the
  batch count once) survives unless a *later* batch's window holds its grant
  date.

So every row only needs ``next_cover``: the first batch after its source whose
window holds its grant date.  That depends on the date and the source alone, so it
is worked out once for every day that a batch's window holds (at most a year's days
for each batch) and joined to the rows, whose grant date is read once.

The same ``next_cover`` gives the per-batch change log (the rows a batch
replaced are those whose ``next_cover`` is that batch) and each contract's
version history.

Rows with an unreadable grant date in the starting state are never replaced;
such rows in a batch are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.functions.dates import ddmm_date, register_date
from procura.functions.money import exact_sum
from procura.schema import CONTRACT_COLUMNS
from procura.sources.versions import YearlyTable


def batch_windows(batches: DataFrame) -> DataFrame:
    """One row per batch: id, fetch time and its window as dates."""
    return batches.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("window_from").alias("window_from"),
        F.min("window_to").alias("window_to"),
        F.min("year").alias("year"),
    ).select(
        "batch_id",
        "fetched_at",
        "window_from",
        "window_to",
        "year",
        ddmm_date(F.col("window_from"), F.col("year")).alias("w_from"),
        ddmm_date(F.col("window_to"), F.col("year")).alias("w_to"),
    )


def next_covers(batches: DataFrame) -> DataFrame:
    """``(grant_date, source, next_cover)`` for every day in a batch's window.

    ``source`` is a batch whose window holds the day, or 0 for the starting state, and
    ``next_cover`` the next batch whose window holds it, if any.
    """
    windows = batch_windows(batches).where(F.col("w_from") <= F.col("w_to"))
    held = windows.select(F.explode(F.sequence("w_from", "w_to")).alias("grant_date"), F.col("batch_id").alias("source"))
    start = held.select("grant_date", F.lit(0).cast("bigint").alias("source"))
    following = F.lead("source").over(Window.partitionBy("grant_date").orderBy("source"))
    return held.unionByName(start).distinct().withColumn("next_cover", following)


def candidate_rows(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows that can be in the table at some moment, with their source batch
    (0 for the starting state) and ``next_cover``."""
    grant = register_date(F.col("DateOfGrant")).alias("grant_date")
    start = current.select(*CONTRACT_COLUMNS, F.lit(0).cast("bigint").alias("source"), grant)
    returned = batches.select(*CONTRACT_COLUMNS, F.col("batch_id").alias("source")).distinct().select("*", grant)
    covers = next_covers(batches)
    # A batch's rows outside its own window find no day there and are left out.
    return start.join(covers, ["grant_date", "source"], "left").unionByName(returned.join(covers, ["grant_date", "source"]))


def apply_batches(current: DataFrame, batches: DataFrame) -> DataFrame:
    """The year table after applying every batch in ``batch_id`` order."""
    return candidate_rows(current, batches).where(F.col("next_cover").isNull()).select(*CONTRACT_COLUMNS)


def _row_hash(cols=CONTRACT_COLUMNS) -> Column:
    """Fingerprint of a whole row (all columns, NULL-aware)."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def reload_change_log(current: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: contracts it added, removed, changed or left unchanged in its window."""
    rows = candidate_rows(current, batches).where(F.col("ContractId").isNotNull())
    h = _row_hash()
    before = (
        rows.where(F.col("next_cover").isNotNull())
        .select(F.col("next_cover").alias("batch_id"), "ContractId", h.alias("h"))
        .distinct()
        .groupBy("batch_id", "ContractId")
        .agg(F.sort_array(F.collect_list("h")).alias("before"))
    )
    after = (
        rows.where(F.col("source") > 0)
        .select(F.col("source").alias("batch_id"), "ContractId", h.alias("h"))
        .distinct()
        .groupBy("batch_id", "ContractId")
        .agg(F.sort_array(F.collect_list("h")).alias("after"))
    )
    both = before.join(after, on=["batch_id", "ContractId"], how="full_outer")
    per = both.groupBy("batch_id").agg(
        F.count_if(F.col("before").isNull()).cast("bigint").alias("added"),
        F.count_if(F.col("after").isNull()).cast("bigint").alias("removed"),
        F.count_if(F.col("before").isNotNull() & F.col("after").isNotNull() & (F.col("before") != F.col("after")))
        .cast("bigint")
        .alias("changed"),
        F.count_if(F.col("before") == F.col("after")).cast("bigint").alias("unchanged"),
    )
    windows = batch_windows(batches).select("batch_id", "fetched_at", "window_from")
    return windows.join(per, on="batch_id", how="left").select(
        "batch_id",
        "fetched_at",
        "window_from",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def contract_versions(current: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per version of every contract's set of rows, from the starting
    state through every batch."""
    rows = candidate_rows(current, batches).where(F.col("ContractId").isNotNull())
    inst = rows.select(
        "ContractId",
        _row_hash().alias("h"),
        F.coalesce(F.col("AmountToPay"), F.lit(0.0)).alias("amount"),
        F.col("source").alias("t_start"),
        F.col("next_cover").alias("t_end"),
    ).distinct()
    # The moments at which a contract's state can change: starts and ends of its rows.
    points = (
        inst.select("ContractId", F.col("t_start").alias("t"))
        .unionByName(inst.where(F.col("t_end").isNotNull()).select("ContractId", F.col("t_end").alias("t")))
        .distinct()
    )
    alive = points.join(inst, on="ContractId", how="inner").where(
        (F.col("t_start") <= F.col("t")) & (F.col("t_end").isNull() | (F.col("t") < F.col("t_end")))
    )
    states = (
        alive.select("ContractId", "t", "h", "amount")
        .distinct()
        .groupBy("ContractId", "t")
        .agg(
            F.sort_array(F.collect_list("h")).alias("state"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            exact_sum("amount").alias("amount"),
        )
    )
    timeline = points.join(states, on=["ContractId", "t"], how="left")
    w = Window.partitionBy("ContractId").orderBy("t")
    marked = timeline.withColumn("prev", F.lag("state").over(w)).withColumn(
        "starts", F.col("state").isNotNull() & (F.col("prev").isNull() | (F.col("prev") != F.col("state")))
    ).withColumn("boundary", F.col("prev").isNull() | F.col("state").isNull() | (F.col("prev") != F.col("state")))
    changes = marked.where(F.col("boundary"))
    w2 = Window.partitionBy("ContractId").orderBy("t")
    versions = changes.withColumn("valid_to_batch", F.lead("t").over(w2)).where(F.col("starts"))
    vw = Window.partitionBy("ContractId").orderBy("t")
    return versions.select(
        "ContractId",
        F.row_number().over(vw).cast("int").alias("version"),
        F.col("t").alias("valid_from_batch"),
        F.col("valid_to_batch").cast("bigint").alias("valid_to_batch"),
        "rows",
        "amount",
    )


def reload_year(table: YearlyTable, batches: DataFrame, year: int) -> bool:
    """Apply the batches that aren't in the table yet to one of its years; false if there are none.

    The table notes the last batch together with the new rows, so a job that stopped at any
    point is simply run again, and a batch that is delivered again changes nothing.
    """
    pending = batches.where(F.col("batch_id") > table.notes.get("batch", 0))
    last = pending.agg(F.max("batch_id")).first()[0]
    if last is None:
        return False
    table.publish(apply_batches(table.read([year]), pending), [year], batch=last)
    return True
