"""Jobs over raw invoice lines: profiles, audits, cleaned-sales roll-ups and classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.exprs import to_number
from demandkit.operators import profile, ranking, sales
from demandkit.operators.stats import approx_quantiles as _approx_q
from demandkit.operators.stats import to_long_values
from demandkit.session import written
from demandkit.sources import tables

LINE_COLUMNS = [f.name for f in tables.INVOICE_LINES.fields]
NUMERIC_COLUMNS = ["quantity", "unit_price", "customer_id"]
TEXT_COLUMNS = ["invoice_no", "stock_code", "description", "country"]
TIMESTAMP_COLUMNS = ["invoice_ts", "ingest_ts"]
# Tie-break order for raw-line top-k: after the ranked value, these ascending.
LINE_TIEBREAK = ["invoice_no", "stock_code", "invoice_ts", "quantity",
                 "description", "unit_price", "customer_id", "country", "ingest_ts"]


def _lines(spark, d):
    return tables.invoice_lines(spark, d)


def _excl(spark, d):
    return tables.invoice_exclusions(spark, d)


def _home_sales(spark, d):
    return sales.valid_sales(_lines(spark, d), _excl(spark, d))


def _totals(spark, d):
    return sales.product_totals(sales.invoice_product_rollup(_home_sales(spark, d)))


# --- profiles -----------------------------------------------------------------

def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_overview(_lines(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(_lines(spark, tables_dir), NUMERIC_COLUMNS)


def profile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_histogram(_lines(spark, tables_dir), NUMERIC_COLUMNS, bins=8)


def profile_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_string(_lines(spark, tables_dir), TEXT_COLUMNS)


def profile_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_timestamp(_lines(spark, tables_dir), TIMESTAMP_COLUMNS)


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass quantile sketches of quantity and unit price."""
    values = to_long_values(_lines(spark, tables_dir),
                            {c: F.col(c).cast("double") for c in ["quantity", "unit_price"]})
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    out = _approx_q(values, probs)
    return out.select("column_name", "n",
                      *[F.col("qs")[i].alias(n) for i, n in enumerate(["p01", "p25", "p50", "p75", "p99"])])


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts (relative sd 1%) of four identifier columns."""
    cols = ["invoice_no", "stock_code", "customer_id", "description"]
    row = _lines(spark, tables_dir).agg(*[F.approx_count_distinct(c, 0.01).alias(c) for c in cols])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("n_distinct")) for c in cols
    ])).alias("_r")).select("_r.*")


# --- audits and extreme rows ---------------------------------------------------

def code_length_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.code_length_counts(_lines(spark, tables_dir))


def audit_short_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.audit_short_codes(_lines(spark, tables_dir))


def audit_long_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.audit_long_codes(_lines(spark, tables_dir))


def audit_nonnumeric_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = sales.clean_sales(_lines(spark, tables_dir), _excl(spark, tables_dir))
    return profile.audit_nonnumeric_codes(cleaned)


def _line_order(first):
    rest = [F.col(c).asc() for c in LINE_TIEBREAK if c != "unit_price"]
    return [first] + rest


def bottom_k_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_k(_lines(spark, tables_dir), _line_order(F.col("unit_price").asc()), 10)


def top_k_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_k(_lines(spark, tables_dir), _line_order(F.col("unit_price").desc()), 10)


def top_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.top_k_with_ties(_lines(spark, tables_dir), "quantity", 10)


# --- cleaned sales --------------------------------------------------------------

def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = sales.clean_sales(_lines(spark, tables_dir), _excl(spark, tables_dir))
    return sales.revenue_by_country(cleaned)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten markets with the most revenue, ranked, ties kept.  The lines are added up once, into a small table."""
    by_country = written(revenue_by_country(spark, tables_dir).select("country", "revenue"), "revenue_by_country")
    kept = ranking.top_k_with_ties(by_country, "revenue", 10)
    return ranking.rank_desc(kept, "revenue").select("country", "revenue", "rank")


def count_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.count_products(_home_sales(spark, tables_dir))


def invoice_product_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.invoice_product_rollup(_home_sales(spark, tables_dir))


def net_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product and day that were delivered in the end: cancelled units go off the sales they belong to."""
    keys = ["product_code", "ds"]
    sold = _home_sales(spark, tables_dir).groupBy(*keys).agg(F.sum("quantity").alias("quantity"))
    taken = sales.valid_sales(sales.take_cancelled(_lines(spark, tables_dir)), _excl(spark, tables_dir))
    cancelled = taken.groupBy(*keys).agg(F.sum("cancelled").alias("cancelled"))
    both = sold.join(cancelled, keys, "left").fillna(0, "cancelled")
    return both.select(*keys, "quantity", "cancelled", (F.col("quantity") - F.col("cancelled")).alias("net"))


def daily_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_units(_home_sales(spark, tables_dir))


def monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_units(_home_sales(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir)


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.share_of_total(_totals(spark, tables_dir))


def pareto_class(spark: SparkSession, tables_dir: str, cut=0.8) -> DataFrame:
    return ranking.pareto_class(_totals(spark, tables_dir), cut)


def two_axis_classes(spark: SparkSession, tables_dir: str, cut=0.8) -> DataFrame:
    return ranking.two_axis_classes(_totals(spark, tables_dir), cut)


def class_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.class_crosstab(two_axis_classes(spark, tables_dir))


def scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-line scalar expressions the analysis relies on, side by side for every raw line.

    Code length, the five-character prefix, concatenation, text-to-number and
    integer casts that give null instead of failing, missing tests, sale date,
    month and month label, a week back, a case expression, membership,
    arithmetic with a safe division, comparisons and a base-10 logarithm.
    """
    lines = _lines(spark, tables_dir)
    prefix = F.substring("stock_code", 1, 5)
    ds = F.to_date("invoice_ts")
    return lines.select(
        "invoice_no", "stock_code",
        F.char_length("stock_code").alias("code_length"),
        prefix.alias("prefix"),
        F.concat(F.lit("code "), "stock_code").alias("label"),
        to_number(prefix).alias("prefix_number"),
        F.col("unit_price").try_cast("int").alias("price_int"),
        F.col("description").isNull().alias("description_missing"),
        ds.alias("ds"),
        F.month(ds).alias("month"),
        F.date_sub(ds, 7).alias("week_before"),
        F.date_format(F.trunc(ds, "month"), "MMM yy").alias("month_label"),
        F.when(F.col("quantity") > 0, F.lit("sale")).otherwise(F.lit("return")).alias("kind"),
        F.col("country").isin("United Kingdom").alias("home_market"),
        F.try_divide(F.col("quantity") * F.col("unit_price"), F.col("quantity")).alias("price_back"),
        ((F.col("quantity") >= 1) & ~(F.col("unit_price") <= 0)).alias("positive_sale"),
        F.when(F.col("quantity") > 0, F.log10(F.col("quantity").cast("double"))).alias("log10_quantity"),
    )
