"""Keyed daily series: day values, structure, gaps, filling, splits and lags.

A series is a long DataFrame ``(key, ds, y)``.  Operators here repartition by
the key once (``by_series``) and then use windows partitioned by the same
key, so the structure checks, gap filling, forward filling, lag pairs and
hold-out labels all run without further shuffles.  No series is collected
to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import written

KEY = "series_id"

# Series that one task works on together, at most and (while cores are idle) at least.
WIDE, NARROW = 5000, 24


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` over an explicit count of partitions.

    Daily values compress so well that one part of a file holds millions of them.  Dealt
    first, rows are grouped in small hash tables, however many a scan or a folded shuffle
    would give one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def by_series(df: DataFrame, key: str = KEY) -> DataFrame:
    """Hash-partition by the series key so later per-series steps reuse it.

    Call it on rows already reduced to at most one per key and date, so a
    key with many copies is combined before it reaches a single task.  The count of
    partitions is explicit: folded by their compressed size, tasks would hold ever more
    rows in their sorts and windows as the table grows.
    """
    return dealt(df, key)


def gathered(df: DataFrame, keys: list[str], narrow: int = NARROW) -> DataFrame:
    """One row per series: its ``keys``, and ``ds`` and ``y`` as arrays in date order.

    The rows are written and counted, then dealt evenly: work on many series at once pays
    best in few wide tasks, as long as every core has one.
    """
    days = F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("_days")
    rows = written(df.groupBy(*keys).agg(days).select(*keys, "_days.ds", "_days.y"), "gathered_series")
    n, cores = rows.count(), df.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(1, min(cores * -(-n // (WIDE * cores)), n // narrow)))


def series_values(column: pa.ListArray) -> list[np.ndarray]:
    """The values of each row of an array column; nulls become NaN."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.split(flat, np.cumsum(column.value_lengths().to_numpy())[:-1]) if len(column) else []


def _w(key: str) -> Window:
    return Window.partitionBy(key).orderBy("ds")


def _running(key: str) -> Window:
    return _w(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def day_values(demand: DataFrame, key: str = KEY, value: str = "y") -> DataFrame:
    """One row per (key, ds): the largest non-null value, null if all are null.

    Also returns ``n_rows`` (rows for that date) and ``n_values`` (distinct
    non-null values), which quality reports use to find repeated dates and
    conflicting corrections.
    """
    # aggregate first: the copies of a date are combined where its rows are dealt to, so a
    # series with many is spread, and only one row per date is partitioned by series
    days = (dealt(demand, key, "ds").groupBy(key, "ds")
            .agg(F.max(value).alias("y"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(value).alias("n_values")))
    return by_series(days, key)


def _day_number(ds: str | Column = "ds") -> Column:
    return F.datediff(F.col(ds) if isinstance(ds, str) else ds, F.lit("1970-01-01").cast("date"))


def describe_series(demand: DataFrame, key: str = KEY) -> DataFrame:
    """Span, row and date counts, repeated and all-null dates, and the regular step."""
    days = day_values(demand, key)
    gaps = days.withColumn("_diff", F.datediff("ds", F.lag("ds").over(_w(key))))
    per = gaps.groupBy(key).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("y").isNull()).alias("n_null"),
        F.collect_set("_diff").alias("_diffs"),
        F.min("_diff").alias("_min_diff"),
    )
    # The step is the largest d <= the smallest difference dividing every difference.
    step = F.expr("array_max(filter(sequence(1, _min_diff), d -> forall(_diffs, x -> x % d = 0)))")
    out = per.select(
        key, "first_ds", "last_ds", "n_rows", "n_dates",
        (F.col("n_rows") - F.col("n_dates")).alias("n_repeated"), "n_null",
        F.when(F.col("_min_diff").isNotNull(), step).cast("int").alias("step"),
    )
    return out.withColumn("is_regular", (F.col("n_repeated") == 0) & F.col("step").isNotNull())


def panel_span(demand: DataFrame) -> DataFrame:
    """One row: the earliest and latest ds of the whole table."""
    return demand.agg(F.min("ds").alias("span_lo"), F.max("ds").alias("span_hi"))


def has_gaps(demand: DataFrame, key: str = KEY) -> DataFrame:
    """Missing-date flags over each series' own span and over the panel's span."""
    per = (demand.groupBy(key)
           .agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"),
                F.count_distinct("ds").alias("n_dates")))
    span = panel_span(demand)
    joined = per.crossJoin(F.broadcast(span))  # one-row side
    return joined.select(
        key,
        (F.col("n_dates") < F.datediff("hi", "lo") + 1).alias("gaps_own"),
        (F.col("n_dates") < F.datediff("span_hi", "span_lo") + 1).alias("gaps_full"),
    )


def gap_runs(present: DataFrame, key: str = KEY, span: DataFrame | None = None) -> DataFrame:
    """Maximal runs of absent dates per key: ``gap_from``, ``gap_to``, ``n``.

    ``present`` holds distinct (key, ds).  With ``span`` (a one-row frame of
    ``span_lo``, ``span_hi``) runs are measured over that shared span,
    including runs at either end; without it, over each key's own span.
    """
    dates = present.select(key, "ds")
    if span is not None:
        keys = dates.select(key).distinct()
        edges = keys.crossJoin(F.broadcast(span)).select(  # one-row side
            key, F.explode(F.array(F.date_sub("span_lo", 1), F.date_add("span_hi", 1))).alias("ds"))
        dates = dates.unionByName(edges)
    nxt = dates.withColumn("_next", F.lead("ds").over(_w(key)))
    runs = nxt.where(F.datediff("_next", "ds") > 1)
    return runs.select(
        key, F.date_add("ds", 1).alias("gap_from"), F.date_sub("_next", 1).alias("gap_to"),
        (F.datediff("_next", "ds") - 1).cast("int").alias("n"),
    )


def count_gaps(demand: DataFrame, key: str = KEY, full: bool = True) -> DataFrame:
    present = by_series(demand.select(key, "ds").distinct(), key)
    return gap_runs(present, key, panel_span(demand) if full else None)


def gap_histogram(gaps: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of run lengths in ``bins`` equal-width bins of log10(length)."""
    logged = gaps.select(F.log10(F.col("n").cast("double")).alias("v"))
    bounds = logged.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = (logged.crossJoin(F.broadcast(bounds))  # one-row side
              .withColumn("bin", F.when(F.col("hi") > F.col("lo"),
                                        F.least(F.floor(F.lit(bins) * (F.col("v") - F.col("lo"))
                                                        / (F.col("hi") - F.col("lo"))).cast("int") + 1,
                                                F.lit(bins))).otherwise(F.lit(1)))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n_gaps")))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    edges = grid.select(
        "bin",
        F.pow(F.lit(10.0), F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * width)
              .otherwise(F.col("lo"))).alias("min_len"),
        F.pow(F.lit(10.0), F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * width)
              .otherwise(F.col("hi"))).alias("max_len"),
    )
    return (edges.join(binned, "bin", "left")
            .select(F.col("bin").cast("int"), "min_len", "max_len",
                    F.coalesce("n_gaps", F.lit(0)).cast("bigint").alias("n_gaps")))


def fill_gaps(days: DataFrame, key: str = KEY, carry: bool = False) -> DataFrame:
    """Regular daily rows over each key's own span; inserted dates get ``was_gap``.

    Each present date expands to itself plus the absent dates up to the next
    present date, so no join is needed.  With ``carry`` inserted and null
    values take the latest earlier non-null value (column ``y_filled``).
    """
    w = _w(key)
    cols = days.withColumns({
        "_next": F.lead("ds").over(w),
        "_carry": F.last("y", ignorenulls=True).over(_running(key)),
    })
    expanded = cols.select(
        key, F.col("ds").alias("_present"), "y", "_carry",
        F.explode(F.sequence(F.col("ds"), F.coalesce(F.date_sub("_next", 1), F.col("ds")))).alias("ds"),
    )
    gap = F.col("ds") != F.col("_present")
    out = expanded.select(key, "ds", F.when(~gap, F.col("y")).alias("y"), gap.alias("was_gap"), "_carry")
    if carry:
        return out.withColumnRenamed("_carry", "y_filled")
    return out.drop("_carry")


def fill_forward(days: DataFrame, key: str = KEY) -> DataFrame:
    """Carry the latest non-null value forward over null values; no dates added."""
    filled = days.withColumn("y_filled", F.last("y", ignorenulls=True).over(_running(key)))
    return filled.select(key, "ds", "y", "y_filled",
                         (F.col("y").isNull() & F.col("y_filled").isNotNull()).alias("was_filled"))


def prepared_series(demand: DataFrame, key: str = KEY) -> DataFrame:
    """Regular series for modelling: gaps filled, nulls carried forward, leading nulls dropped."""
    filled = fill_gaps(day_values(demand, key), key, carry=True)
    return filled.where(F.col("y_filled").isNotNull()).select(key, "ds", F.col("y_filled").alias("y"))


def holdout_split(filled: DataFrame, anchor: Column, key: str = KEY,
                  horizon: int = 28) -> DataFrame:
    """Label each date 'validate', 'test' or 'train' by its age in days from ``anchor``."""
    age = F.datediff(anchor, F.col("ds"))
    split = (F.when(age < horizon, F.lit("validate"))
             .when(age < 2 * horizon, F.lit("test")).otherwise(F.lit("train")))
    return filled.select(key, "ds", "y", split.alias("split"),
                         (split != "validate").alias("fit"))


def lag_pairs(days: DataFrame, key: str = KEY, max_lag: int = 9, skip_month: int | None = 1) -> DataFrame:
    """Pairs (y on ds, y on ds - k days) for k = 1..max_lag, by ISO weekday.

    Uses a RANGE window over the day number, so each row sees only the
    previous ``max_lag`` calendar days of its own series.
    """
    kept = days.where(F.col("y").isNotNull())
    if skip_month is not None:
        kept = kept.where(F.month("ds") != skip_month)
    kept = kept.withColumn("_dn", _day_number("ds"))
    w = Window.partitionBy(key).orderBy("_dn").rangeBetween(-max_lag, -1)
    prior = kept.withColumn("_prior", F.collect_list(F.struct("_dn", F.col("y").alias("_y"))).over(w))
    pairs = prior.select(key, "ds", "_dn", "y", F.explode("_prior").alias("_p"))
    return pairs.select(
        key, "ds", (F.col("_dn") - F.col("_p._dn")).cast("int").alias("k"),
        (F.weekday("ds") + 1).alias("weekday"), "y", F.col("_p._y").alias("y_lag"),
    )


def quartiles_iqr(days: DataFrame, key: str = KEY, value: str = "y") -> DataFrame:
    """Type-7 (linear) quartiles and their spread per key; n = 0 keys keep a row."""
    q = (days.groupBy(key)
         .agg(F.count(value).alias("n"), F.percentile(value, F.array(F.lit(0.25), F.lit(0.75))).alias("_q")))
    return q.select(key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                    (F.col("_q")[1] - F.col("_q")[0]).alias("iqr"))


def linear_trend(days: DataFrame, key: str = KEY) -> DataFrame:
    """Least-squares line y = intercept + slope * t, t days since the first value."""
    vals = days.where(F.col("y").isNotNull())
    t = F.datediff("ds", F.min("ds").over(Window.partitionBy(key))).cast("double")
    with_t = vals.withColumn("_t", t)
    fit = with_t.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("_t").alias("_nt"),
        F.regr_slope("y", "_t").alias("_b"), F.regr_intercept("y", "_t").alias("_a"),
    )
    return fit.select(key, "n",
                      F.when(F.col("_nt") >= 2, F.col("_b")).alias("slope"),
                      F.when(F.col("_nt") >= 2, F.col("_a")).alias("intercept"))


def fence_flags(df: DataFrame, value: str, key: str = KEY, k: float = 3.0) -> DataFrame:
    """Add per-key ``lower``/``upper`` fences (k IQRs beyond the quartiles) and ``is_outlier``."""
    p = Window.partitionBy(key)
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.75))).over(p)
    with_q = df.withColumn("_q", q)
    iqr = F.col("_q")[1] - F.col("_q")[0]
    out = with_q.withColumns({
        "lower": F.col("_q")[0] - F.lit(k) * iqr,
        "upper": F.col("_q")[1] + F.lit(k) * iqr,
    }).drop("_q")
    flag = (F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper"))
    return out.withColumn("is_outlier", F.coalesce(flag, F.lit(False)))


def autocorrelation(series: DataFrame, max_lag: int, key: str = KEY, value: str = "y") -> DataFrame:
    """Sample ACF per key at lags 1..max_lag (one mean, full-series denominator).

    Rows must be consecutive in ``ds``.  Each row gathers the previous
    ``max_lag`` centred values with a ROWS window, the products are summed
    per (key, lag), and a constant series gets a null coefficient.
    """
    p = Window.partitionBy(key)
    centred = series.withColumns({
        "_c": F.col(value) - F.avg(value).over(p),
        "_T": F.count(F.lit(1)).over(p),
    })
    w = Window.partitionBy(key).orderBy("ds").rowsBetween(-max_lag, -1)
    prior = centred.withColumn("_prev", F.collect_list("_c").over(w))
    denom = centred.groupBy(key).agg(F.sum(F.col("_c") * F.col("_c")).alias("_den"),
                                     F.max("_T").alias("_T"),
                                     (F.max(value) > F.min(value)).alias("_varies"))
    prods = prior.select(key, "_c", F.posexplode(F.reverse("_prev")).alias("_i", "_pc"))
    sums = prods.groupBy(key, (F.col("_i") + 1).cast("int").alias("lag")).agg(
        F.sum(F.col("_c") * F.col("_pc")).alias("_num"))
    out = sums.join(denom, key)
    return out.where(F.col("lag") < F.col("_T")).select(
        key, "lag",
        F.when(F.col("_varies") & (F.col("_den") > 0), F.col("_num") / F.col("_den")).alias("acf"),
        (F.lit(1.959964) / F.sqrt(F.col("_T").cast("double"))).alias("band"),
    )


def filter_since(df: DataFrame, start: str, column: str = "ds") -> DataFrame:
    """Keep rows on or after a date given as text (pushed into the scan when possible)."""
    return df.where(F.col(column) >= F.lit(start).cast("date"))


def rekey_check(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per new key set: rows, distinct dates and repeated dates (0 when the keys identify a series)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ds").alias("n_dates"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("n_dates")))
