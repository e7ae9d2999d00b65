"""Workbooks decoded as they land, each file once.

The stream's checkpoint records which source files were read; a log of
(path, content md5) makes a file that arrives again with the same content
add nothing.  Each micro-batch writes its rows, quarantine entries and log
entries into a folder of its own batch id, so a replayed batch rewrites the
same folders instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.session import path_exists, shared_dir, stable_name, table_path
from demandkit.sources import tables, workbooks


def upload_stream(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbook files arriving in an upload folder, as (path, modified_ts, content)."""
    raw = (spark.readStream.format("binaryFile").option("pathGlobFilter", pattern)
           .option("recursiveFileLookup", "true").load(folder))
    return raw.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_ts"), "content")


def workbook_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored upload table read as a stream of arriving files."""
    folder, pattern = tables.stream_location(spark, tables_dir, "workbook_files")
    return spark.readStream.schema(tables.WORKBOOK_FILES).option("pathGlobFilter", pattern).parquet(folder)


def _write_batch(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def ingest_batch(files: DataFrame, batch_id: int, rows_path: str, quarantine_path: str, log_path: str) -> None:
    """Decode the new files of one micro-batch and record them in the log."""
    spark = files.sparkSession
    shared_dir(spark)
    keyed = files.withColumn("content_md5", F.md5("content"))
    if path_exists(spark, log_path):
        seen = spark.read.parquet(log_path).where(F.col("batch_id") != batch_id).select("path", "content_md5")
        keyed = keyed.join(seen, ["path", "content_md5"], "left_anti")
    fresh = keyed.dropDuplicates(["path", "content_md5"]).checkpoint()
    decoded = workbooks.decode_workbooks(fresh.select("path", "content")).checkpoint()
    rows, quarantine = workbooks.split_decoded(decoded)
    tag = F.lit(batch_id).cast("long").alias("batch_id")
    _write_batch(rows.select("*", tag), rows_path)
    _write_batch(quarantine.select("*", tag), quarantine_path)
    _write_batch(fresh.select("path", "content_md5", "modified_ts", tag), log_path)


def stream_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the upload stream into the raw lines table; return its rows."""
    name = stable_name("stream_workbook_ingest", tables_dir)
    rows_path = table_path(spark, f"stream_workbook_lines_{name}")
    quarantine_path = table_path(spark, f"stream_workbook_quarantine_{name}")
    log_path = table_path(spark, f"stream_workbook_log_{name}")
    query = (workbook_table_stream(spark, tables_dir).writeStream
             .option("checkpointLocation", table_path(spark, f"_checkpoints/stream_workbooks_{name}"))
             .foreachBatch(lambda df, bid: ingest_batch(df, bid, rows_path, quarantine_path, log_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, rows_path):
        return spark.createDataFrame([], workbooks.DECODED_SCHEMA).drop("error")
    return spark.read.parquet(rows_path).select(*workbooks.ROW_COLUMNS)
