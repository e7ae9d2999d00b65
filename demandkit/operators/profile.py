"""Column profiles and data-quality audits of raw invoice lines.

Each profile is one aggregation pass over the table (plus, for exact
quantiles, a pass over the distinct values), reshaped to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.exprs import code_length, is_number_text
from demandkit.operators.stats import exact_quantiles, to_long_values

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _stack(agg_row: DataFrame, rows: list[list], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry of ``rows``."""
    return agg_row.select(F.explode(F.array(*[
        F.struct(*[v.alias(n) for v, n in zip(r, names)]) for r in rows
    ])).alias("_r")).select("_r.*")


def profile_overview(df: DataFrame) -> DataFrame:
    """Type, row count, missing count and complete rate of every column."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    rows = [[F.lit(f.name), F.lit(f.dataType.simpleString().lower()), F.col("_n"), F.col(f"_m{i}")]
            for i, f in enumerate(df.schema.fields)]
    out = _stack(counts, rows, ["column_name", "data_type", "n_rows", "n_missing"])
    return out.withColumn("complete_rate",
                          F.try_divide((F.col("n_rows") - F.col("n_missing")).cast("double"),
                                       F.col("n_rows").cast("double")))


def profile_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, mean, sample sd and the 0/25/50/75/100% interpolated quantiles per column."""
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    moments = _stack(
        df.agg(*[a for c in columns for a in (
            F.count(c).alias(f"_n_{c}"),
            F.avg(F.col(c).cast("double")).alias(f"_mean_{c}"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"_sd_{c}"),
        )]),
        [[F.lit(c), F.col(f"_n_{c}"), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")] for c in columns],
        ["column_name", "n", "mean", "sd"],
    )
    values = to_long_values(df, {c: F.col(c) for c in columns})
    qs = exact_quantiles(values, probs).select(
        "column_name", *[F.col(f"q{i}").alias(n) for i, n in enumerate(["p0", "p25", "p50", "p75", "p100"])]
    )
    out = moments.join(qs, "column_name", "left")
    return out.select("column_name", "n",
                      F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
                      F.when(F.col("n") > 1, F.col("sd")).alias("sd"),
                      "p0", "p25", "p50", "p75", "p100")


def profile_histogram(df: DataFrame, columns: list[str], bins: int = 8) -> DataFrame:
    """Equal-width histogram per column; the maximum falls in the last bin."""
    values = to_long_values(df, {c: F.col(c).cast("double") for c in columns})
    bounds = values.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    # bounds has one row per profiled column.
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw_bin = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    binned = (values.join(F.broadcast(bounds), "column_name")
              .withColumn("bin", F.when(F.col("hi") > F.col("lo"), F.least(raw_bin, F.lit(bins))).otherwise(1))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    edges = grid.select(
        "column_name", "bin",
        F.when(F.col("hi") > F.col("lo"), F.col("lo") + (F.col("bin") - 1) * width).otherwise(F.col("lo")).alias("bin_lo"),
        F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * width).otherwise(F.col("hi")).alias("bin_hi"),
    )
    return (edges.join(binned, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), "bin_lo", "bin_hi",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def profile_string(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing, length range, empty, whitespace-only and distinct counts per text column."""
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"_miss_{c}"),
            F.min(F.char_length(x)).alias(f"_minl_{c}"),
            F.max(F.char_length(x)).alias(f"_maxl_{c}"),
            F.count_if(x == "").alias(f"_empty_{c}"),
            F.count_if((x != "") & x.rlike(r"^\s+$")).alias(f"_ws_{c}"),
            F.count_distinct(x).alias(f"_uniq_{c}"),
        ]
    rows = [[F.lit(c), F.col(f"_miss_{c}"), F.col(f"_minl_{c}"), F.col(f"_maxl_{c}"),
             F.col(f"_empty_{c}"), F.col(f"_ws_{c}"), F.col(f"_uniq_{c}")] for c in columns]
    return _stack(df.agg(*aggs), rows,
                  ["column_name", "n_missing", "min_length", "max_length", "n_empty", "n_whitespace", "n_unique"])


def _micros(c: str) -> F.Column:
    # By way of an interval, which knows no time zone and so no hour that a clock change skips.
    return F.expr(f"cast(cast(cast(`{c}` - {EPOCH_NTZ} AS INTERVAL SECOND) AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def _from_micros(c: F.Column) -> F.Column:
    seconds = (c.cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(secs=seconds)


def profile_timestamp(df: DataFrame, columns: list[str]) -> DataFrame:
    """Earliest, latest, median (rounded down to the microsecond) and distinct count."""
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_miss_{c}"),
                 F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count_distinct(c).alias(f"_uniq_{c}")]
    basics = _stack(df.agg(*aggs),
                    [[F.lit(c), F.col(f"_miss_{c}"), F.col(f"_min_{c}"), F.col(f"_max_{c}"), F.col(f"_uniq_{c}")]
                     for c in columns],
                    ["column_name", "n_missing", "min_ts", "max_ts", "n_unique"])
    values = to_long_values(df, {c: _micros(c) for c in columns})
    med = exact_quantiles(values, [0.5]).select(
        "column_name",
        # mean of the two middle values, rounded down
        F.expr("(cast(lo0 AS BIGINT) + cast(hi0 AS BIGINT)"
               " - pmod(cast(lo0 AS BIGINT) + cast(hi0 AS BIGINT), 2)) div 2").alias("_med"),
    )
    out = basics.join(med, "column_name", "left")
    return out.select("column_name", "n_missing", "min_ts", "max_ts",
                      _from_micros(F.col("_med").cast("long")).alias("median_ts"), "n_unique")


def code_length_counts(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(code_length("stock_code").alias("code_length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def audit_short_codes(lines: DataFrame, min_length: int = 5) -> DataFrame:
    return (lines.where(code_length("stock_code") < min_length)
            .select("stock_code", "description").distinct())


def audit_long_codes(lines: DataFrame, max_length: int = 5, n: int = 10) -> DataFrame:
    """First ``n`` distinct (code, description) pairs with codes longer than ``max_length``."""
    pairs = (lines.where(code_length("stock_code") > max_length)
             .select("stock_code", "description").distinct())
    return pairs.orderBy(F.col("stock_code").asc(), F.col("description").asc_nulls_first()).limit(n)


def audit_nonnumeric_codes(sales: DataFrame, width: int = 5) -> DataFrame:
    """Distinct (code, description) among cleaned sales whose prefix is not a number."""
    prefix = F.substring("stock_code", 1, width)
    return sales.where(~is_number_text(prefix)).select("stock_code", "description").distinct()
