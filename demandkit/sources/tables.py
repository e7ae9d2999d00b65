"""Explicit schemas and readers for the retail tables.

Every reader passes its schema to ``spark.read`` so no file is sampled for
inference, and Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(12, 3)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

INVOICE_EXCLUSIONS = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_ts", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

DAILY_DEMAND = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
])

SERIES_COMPONENTS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("ds", T.DateType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("season", T.DoubleType()),
    T.StructField("remainder", T.DoubleType()),
])

MODEL_STATES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("slope", T.DoubleType()),
    T.StructField("season", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("fit_end", T.DateType()),
    T.StructField("n_obs", T.IntegerType()),
])

FORECAST_ROWS = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("rep", T.IntegerType()),
    T.StructField("ds", T.DateType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("variance", T.DoubleType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "invoice_exclusions": INVOICE_EXCLUSIONS,
    "workbook_files": WORKBOOK_FILES,
    "daily_demand": DAILY_DEMAND,
    "series_components": SERIES_COMPONENTS,
    "model_states": MODEL_STATES,
    "forecast_rows": FORECAST_ROWS,
}


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table for a file stream, whether it is one file or a folder of them."""
    path = table_location(tables_dir, name)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    return tables_dir, f"{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(tables_dir, name))


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def invoice_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_exclusions")


def daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_demand")


def series_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_components")


def model_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_states")


def forecast_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_rows")


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_files")
