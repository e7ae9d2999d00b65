"""Streaming and incremental jobs: restarts neither lose nor double count rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F
from demandkit.sources import ingest, tables
from demandkit.streaming import upsert

FOLDER = "sf0.001"


def _land_by_month(src: str, landing: str, months: list[str]) -> None:
    """Copy the lines arriving in the given months into one file per month."""
    con = duckdb.connect()
    for m in months:
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src}/invoice_lines.parquet') "
            f"WHERE strftime(ingest_ts, '%Y-%m') = '{m}' ORDER BY ingest_ts) "
            f"TO '{landing}/lines_{m}.parquet' (FORMAT PARQUET)")


def _lines(spark, *rows):
    """Made-up lines: (arrival, sale, stock code, quantity, country)."""
    day = dt.datetime.fromisoformat
    return spark.createDataFrame(
        [("1", code, "x", n, day(sold), 2, None, country, day(arrived)) for arrived, sold, code, n, country in rows],
        "invoice_no string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, "
        "unit_price int, customer_id long, country string, ingest_ts timestamp_ntz",
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(12,3)"))


def _save_exclusions(spark, folder):
    spark.createDataFrame([], tables.INVOICE_EXCLUSIONS).write.parquet(f"{folder}/invoice_exclusions.parquet")


def test_upsert_takes_up_days_that_arrive_later(spark):
    folder = tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp")
    path = f"{folder}/invoice_lines.parquet"
    _save_exclusions(spark, folder)
    _lines(spark, ("2024-01-01", "2024-01-01", "10001", 5, "United Kingdom")).write.parquet(path)
    assert upsert.upsert_daily_product_units(spark, folder).count() == 1
    _lines(spark, ("2024-01-02", "2024-01-01", "10001A", 2, "United Kingdom"),
           ("2024-01-03", "2024-01-03", "10002", 3, "United Kingdom")).write.mode("append").parquet(path)
    got = sorted(tuple(r) for r in upsert.upsert_daily_product_units(spark, folder)
                 .selectExpr("product_code", "quantity", "n_lines", "string(last_batch)").collect())
    assert got == [("10001", 7, 2, "2024-01-02"), ("10002", 3, 1, "2024-01-03")]


def test_a_day_is_merged_once_it_is_over(spark):
    table = upsert.daily_units_table(spark, os.path.join(tempfile.mkdtemp(prefix="run-upsert-", dir="/tmp"), "t"))
    lines = _lines(spark, *[(f"2024-01-0{k}", "2024-01-01", "10001", k, "United Kingdom") for k in (1, 2)])
    none = spark.createDataFrame([], tables.INVOICE_EXCLUSIONS)
    assert set(upsert.stage_batches(table, lines, none, dt.date(2024, 1, 2))) == {"2024-01-01"}
    assert set(upsert.stage_batches(table, lines, none, dt.date(2024, 1, 3))) == {"2024-01-01", "2024-01-02"}


def test_a_rerun_of_the_ingest_replaces_its_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    lines = _lines(spark, ("2024-01-02", "2024-01-01", "10001", 1, "France"), ("2024-01-02", "2024-01-02", "POST", 1, "France"),
                   ("2024-01-02", "2024-01-02", "10001", -1, "France"))
    tagged = ingest.tag_issues(lines, spark.createDataFrame([], tables.INVOICE_EXCLUSIONS))
    for expected in (3, 3, 2):
        table = ingest.publish_lines(tagged.where("quantity > 0") if expected == 2 else tagged, folder)
        assert table.read().count() == expected
    current = f"{folder}/data/{ingest.ReplacedTable(spark, folder, table.schema).folder}"
    assert sorted(os.listdir(f"{current}/state=curated"))[0] == "ds=2024-01-01"
    assert spark.read.parquet(f"{current}/state=quarantine").select("issue").first()[0] == "non_product_code"
