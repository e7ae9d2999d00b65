"""Reading the text tables, and moving text through Arrow in pieces of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandkit.session import run_path, ship_package
from demandkit.sources.tables import table_location

# Bytes of text that a Python worker holds at once, but for a single longer text.
# The flat arrays made from it take about thirty times as much.
SLICE_BYTES = 4_000_000
# Column for a row's own key; unlikely among a table's own.
ROW = "_row_key"
# Rows that a table may have to be broadcast: some MB.
FEW_ROWS = 100_000
# Bitmaps of 4 kB that may be broadcast.
FEW_BITMAPS = 4096


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(tables_dir, name))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now, not when garbage is next collected.

    Only files of plans that nothing refers to any more go.
    """
    gc.collect()
    spark._jvm.System.gc()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back, to cut its lineage."""
    spark = df.sparkSession
    release_shuffles(spark)
    path = run_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(df: DataFrame) -> DataFrame:
    """Add ``ROW``, a number that no other row has and that is the same whenever ``df`` is read.

    Ids can be null or occur again, so they don't tell rows apart.  Rows straight from
    Parquet files are numbered by file and place; all others are written to files first.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if not plan.nodeName().startswith("LogicalRelation") or "parquet" not in plan.simpleString(1).lower():
        return keyed(written(df, "rows"))
    place = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    paths = sorted(r[0] for r in place.select("_file").distinct().collect())
    files = df.sparkSession.createDataFrame(pa.table({"_number": pa.array(range(len(paths)), pa.int64()), "_file": paths}))
    return place.join(F.broadcast(files), "_file").select(
        *(F.col(f"`{c}`") for c in df.columns), F.expr("shiftleft(_number, 40) + _index").alias(ROW))


def beside(table: DataFrame) -> DataFrame:
    """A written ``table`` as the smaller side of a join: broadcast while it has few rows, or else shuffled.

    Spark judges tables by their compressed files and would send some through the driver
    that take ten times as much memory as it allows for.
    """
    return F.broadcast(table) if table.count() <= FEW_ROWS else table.hint("merge")


def only_rows(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``ROW`` is in the written table ``ids``.

    Texts needn't be shuffled for it: the keys are broadcast as one bit for each row of a file.
    """
    bitmaps = written(ids.groupBy(F.bitmap_bucket_number(ROW).alias("_bucket"))
                      .agg(F.bitmap_construct_agg(F.bitmap_bit_position(ROW)).alias("_bits")), "row_bits")
    if bitmaps.count() > FEW_BITMAPS:
        return df.join(ids.hint("merge"), ROW, "left_semi")
    at = f"cast(bitmap_bit_position({ROW}) as int)"
    has = F.expr(f"getbit(cast(conv(hex(substring(_bits, int({at} / 8) + 1, 1)), 16, 10) as int), {at} % 8) = 1")
    return df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(ROW) == F.col("_bucket")).where(has).select(*df.columns)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(column)), 0).cast(pa.int64()))
        ends, row, base = ends.to_numpy(), 0, 0
        while row < batch.num_rows:
            stop = max(row + 1, int(ends.searchsorted(base + limit, "right")))
            yield batch.slice(row, stop - row)
            row, base = stop, int(ends[stop - 1])


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType,
              column: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to the rows of ``df`` in Arrow slices of bounded text size."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, column, limit):
            out = work(piece)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is left out of every model's training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows at most, taken by a hash of ``doc_id``, so that a rerun takes the same ones."""
    share = rows / max(df.count(), rows)
    return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
