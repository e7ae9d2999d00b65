"""Day-by-day keyed merges of arriving invoice lines into daily product units.

Lines are grouped into batches by the calendar date they arrived.  The valid sales of
all days that aren't merged yet are first aggregated in one job, into a folder per
arrival day.  Each batch is then merged by itself, in date order.  The target's commits
are the batch log: a batch in it is skipped, and after a stop the next run goes on with
the first one that isn't.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.exprs import MONEY
from demandkit.operators.sales import valid_sales
from demandkit.session import stable_name, table_path
from demandkit.sources import tables
from demandkit.streaming.sink import AddedTable

KEYS = ["product_code", "ds"]
SUMS = ["quantity", "revenue", "n_lines"]
UNITS = f"product_code string, ds date, quantity bigint, revenue {MONEY}, n_lines bigint, last_batch date"


def daily_units_table(spark: SparkSession, path: str) -> AddedTable:
    return AddedTable(spark, path, UNITS, KEYS, SUMS, "last_batch")


def stage_batches(target: AddedTable, lines: DataFrame, exclusions: DataFrame, today: dt.date | None = None) -> dict[str, str]:
    """Aggregate valid sales per arrival date, product and sale date; return each new batch's folder.

    A day is taken up once it is over, as a batch that is in the target is never read again.
    """
    batch = F.to_date("ingest_ts")
    arrived = lines.withColumn("last_batch", batch).where(batch < (F.lit(today) if today else F.current_date()))
    if target.merged:
        arrived = arrived.where(~batch.isin([F.to_date(F.lit(day)) for day in sorted(target.merged)]))
    folder = f"merge={uuid.uuid4().hex}"
    units = (valid_sales(arrived, exclusions).groupBy("last_batch", *KEYS)
             .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").cast(MONEY).alias("revenue"),
                  F.count(F.lit(1)).alias("n_lines")))
    # Files of one day lie together, and a busy day may have several.
    (units.withColumn("batch", F.col("last_batch")).hint("rebalance", "batch")
     .write.partitionBy("batch").parquet(f"{target.path}/data/{folder}"))
    return {name.removeprefix("batch="): f"{folder}/{name}" for name in target.parts_of(folder)}


def apply_batches(target: AddedTable, staged: dict[str, str], max_batches: int | None = None) -> int:
    """Merge staged batches that aren't in the target yet, one by one, oldest first; returns how many."""
    pending = [day for day in sorted(staged) if day not in target.merged][:max_batches]
    for day in pending:
        target.merge(day, staged[day])
    target.compact()
    return len(pending)


def upsert_daily_product_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every new arrival-day batch of valid sales to the daily product units table."""
    name = stable_name("upsert_daily_product_units", tables_dir)
    target = daily_units_table(spark, table_path(spark, f"added_product_units_{name}"))
    staged = stage_batches(target, tables.invoice_lines(spark, tables_dir), tables.invoice_exclusions(spark, tables_dir))
    apply_batches(target, staged)
    return target.read()
