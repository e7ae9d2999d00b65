"""Batch ingest: raw lines into a curated table and a quarantine table,
and uploaded workbooks into the raw lines table.

Each input has tables of its own under the shared folder.  A run replaces what the run
before it wrote, and readers see the old rows until the new ones are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators.sales import tag_issues
from demandkit.session import stable_name, table_path, written
from demandkit.sources import tables, workbooks
from demandkit.streaming.sink import ReplacedTable

CURATED_COLUMNS = [f.name for f in tables.INVOICE_LINES.fields] + ["ds", "product_code", "revenue", "issue"]


def publish_lines(tagged: DataFrame, path: str) -> ReplacedTable:
    """Write all lines once, into a folder ``state=curated`` and one ``state=quarantine``, each by date.

    Lines of one day lie together in few files, and a busy day is split.
    """
    rows = tagged.select(*CURATED_COLUMNS, F.when(F.col("issue").isNull(), "curated").otherwise("quarantine").alias("state"))
    table = ReplacedTable(tagged.sparkSession, path, rows.schema)
    table.replace(rows.hint("rebalance", "state", "ds"), "state", "ds")
    return table


def ingest_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each raw line's first issue, publish curated and quarantined lines, return all rows."""
    lines = tables.invoice_lines(spark, tables_dir)
    tagged = tag_issues(lines, tables.invoice_exclusions(spark, tables_dir))
    name = stable_name("ingest_invoice_lines", tables_dir)
    return publish_lines(tagged, table_path(spark, f"published_invoice_lines_{name}")).read().select(*CURATED_COLUMNS)


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every uploaded workbook; write the raw lines table and a quarantine list."""
    decoded = written(workbooks.decode_workbooks(tables.workbook_files(spark, tables_dir)), "workbook_decoded")
    rows, quarantine = workbooks.split_decoded(decoded)
    name = stable_name("ingest_workbooks", tables_dir)
    ReplacedTable(spark, table_path(spark, f"workbook_quarantine_{name}"), quarantine.schema).replace(quarantine)
    return ReplacedTable(spark, table_path(spark, f"workbook_lines_{name}"), rows.schema).replace(rows)
