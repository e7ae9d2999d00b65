"""Session helpers: the shared work folder and shipping this package to workers."""

from __future__ import annotations

import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder) as
    the cluster names it.  Only when neither is set does it fall back to a
    folder under the SQL warehouse and register that as the checkpoint dir.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    fallback = warehouse.rstrip("/") + "/_demandkit_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


# Tasks per core for CPU-heavy per-key Python work (model fits, decompositions).
# Per-key cost varies with series length and convergence, and hashing keys to
# partitions is uneven; many small tasks let free cores take the rest.  At
# sf0.1 locally the damped fits took about 60 s with 2 tasks per core and
# 13 s with 8.
TASKS_PER_CORE = 8


def fit_partitions(spark: SparkSession) -> int:
    """Explicit partition count for grouped Python fits (not folded by adaptive execution)."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a table this library writes, under the shared folder."""
    return f"{shared_dir(spark)}/demandkit_tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run's scratch output under the shared folder."""
    return f"{shared_dir(spark)}/demandkit_runs/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table under the shared folder and read it back, which cuts its lineage."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``demandkit`` importable in Python workers (pandas UDFs pickle by module).

    Zips the package once per SparkContext into the shared folder and
    registers it with ``addPyFile``, which is how Spark distributes Python
    code to executors.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = run_path(spark, "pyfiles") + "/demandkit.zip"
    write_bytes(spark, archive, buf.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stable_name(*parts: str) -> str:
    """Short deterministic name for output folders tied to an input location."""
    import hashlib
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
