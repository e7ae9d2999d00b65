"""Distributed decoding of uploaded spreadsheet workbooks.

Workbook files are spread over tasks by path and decoded on executors with
``mapInPandas``; a file that cannot be read becomes one quarantine record
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.session import ship_package

DECODED_SCHEMA = (
    "path string, row_number int, invoice_no string, stock_code string, description string, "
    "quantity bigint, invoice_ts timestamp_ntz, unit_price decimal(12,3), customer_id bigint, "
    "country string, error string"
)
ROW_COLUMNS = ["path", "row_number", "invoice_no", "stock_code", "description", "quantity",
               "invoice_ts", "unit_price", "customer_id", "country"]


def _arrow_schema():
    import pyarrow as pa
    return pa.schema([
        ("path", pa.string()), ("row_number", pa.int32()), ("invoice_no", pa.string()),
        ("stock_code", pa.string()), ("description", pa.string()), ("quantity", pa.int64()),
        ("invoice_ts", pa.timestamp("us")), ("unit_price", pa.decimal128(12, 3)),
        ("customer_id", pa.int64()), ("country", pa.string()), ("error", pa.string()),
    ])


def _decode_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    from demandkit.functions import xlsx

    schema = _arrow_schema()
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        # One file at a time, so that only its own rows are held.
        for path, content in zip(paths, contents):
            try:
                out = [rec | {"path": path} for rec in xlsx.decode(bytes(content))]
            except xlsx.WorkbookError as exc:
                out = [{"path": path, "error": str(exc)}]
            cols = {name: [r.get(name) for r in out] for name in schema.names}
            yield pa.RecordBatch.from_arrays([pa.array(cols[f.name], type=f.type) for f in schema], schema=schema)


def decode_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per data row of every readable workbook, plus one error row per bad file."""
    spark = files.sparkSession
    ship_package(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                          spark.sparkContext.defaultParallelism)
    spread = files.select("path", "content").repartition(n, "path")
    return spread.mapInArrow(_decode_batches, DECODED_SCHEMA)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) from ``decode_workbooks`` output."""
    rows = decoded.where(F.col("error").isNull()).select(*ROW_COLUMNS)
    quarantine = decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return rows, quarantine
