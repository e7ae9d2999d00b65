"""Cleaning rules and roll-ups of invoice lines.

Cleaning keeps positive quantities and prices, codes of five or six
characters, and drops listed invoices.  Roll-ups merge suffix variants into
the parent product code and count one order per product, date and invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.exprs import MONEY, code_length, product_code, revenue, sale_date
from demandkit.operators.joins import exclude_keys, join_checked

HOME_MARKET = "United Kingdom"
PRODUCT_CODE_LENGTHS = (5, 6)

# Data issues in the order they are tested; the first that applies is kept.
ISSUE_ORDER = ("excluded_invoice", "non_positive_quantity", "non_positive_price", "non_product_code")


def sale_rules(code_lengths=PRODUCT_CODE_LENGTHS) -> F.Column:
    """Quantity and price positive, code length among ``code_lengths``."""
    return ((F.col("quantity") > 0) & (F.col("unit_price") > 0)
            & code_length("stock_code").isin(*code_lengths))


def clean_sales(lines: DataFrame, exclusions: DataFrame,
                code_lengths=PRODUCT_CODE_LENGTHS) -> DataFrame:
    """Lines that pass every cleaning rule, in every market."""
    kept = lines.where(sale_rules(code_lengths))
    return exclude_keys(kept, exclusions, "invoice_no")


def valid_sales(lines: DataFrame, exclusions: DataFrame, market: str = HOME_MARKET,
                code_lengths=PRODUCT_CODE_LENGTHS) -> DataFrame:
    """Clean lines of one market, with ``ds``, ``product_code`` and exact ``revenue``."""
    kept = lines.where((F.col("country") == market) & sale_rules(code_lengths))
    return with_sale_columns(exclude_keys(kept, exclusions, "invoice_no"))


def with_sale_columns(lines: DataFrame, width: int = 5) -> DataFrame:
    return lines.withColumns({
        "ds": sale_date("invoice_ts"),
        "product_code": product_code("stock_code", width),
        "revenue": revenue(),
    })


def tag_issues(lines: DataFrame, exclusions: DataFrame,
               code_lengths=PRODUCT_CODE_LENGTHS) -> DataFrame:
    """Every input line with ``ds``, ``product_code``, ``revenue`` and its first ``issue``."""
    listed = (exclusions.select("invoice_no").where(F.col("invoice_no").isNotNull())
              .distinct().withColumn("_listed", F.lit(True)))
    joined = join_checked(lines, listed, "invoice_no", "left")
    issue = (F.when(F.col("_listed"), F.lit(ISSUE_ORDER[0]))
             .when(F.col("quantity") <= 0, F.lit(ISSUE_ORDER[1]))
             .when(F.col("unit_price") <= 0, F.lit(ISSUE_ORDER[2]))
             .when(~code_length("stock_code").isin(*code_lengths), F.lit(ISSUE_ORDER[3])))
    cols = [c for c in lines.columns]
    return with_sale_columns(joined.select(*cols, "_listed")).withColumn("issue", issue).drop("_listed")


def invoice_product_rollup(sales: DataFrame) -> DataFrame:
    """One row per product, date and invoice with unit and exact revenue sums."""
    return (sales.groupBy("product_code", "ds", "invoice_no")
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def product_totals(rollup: DataFrame) -> DataFrame:
    """Revenue, units and orders (rolled-up rows) per product."""
    return (rollup.groupBy("product_code")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("orders")))


def daily_units(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("ds")
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("revenue").cast(MONEY).alias("revenue")))


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units, revenue and invoices per calendar month with a chart label."""
    by_month = (sales.withColumn("month", F.trunc("ds", "month"))
                .groupBy("month")
                .agg(F.sum("quantity").alias("quantity"),
                     F.sum("revenue").cast(MONEY).alias("revenue"),
                     F.count_distinct("invoice_no").alias("n_invoices")))
    return by_month.select("month", F.date_format("month", "MMM yy").alias("label"),
                           "quantity", "revenue", "n_invoices")


def revenue_by_country(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country")
            .agg(F.sum(revenue()).cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines")))


def count_products(sales: DataFrame) -> DataFrame:
    """Distinct parent products and invoices, and the number of lines."""
    return sales.agg(
        F.count_distinct("product_code").alias("n_products"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def daily_product_units(sales: DataFrame) -> DataFrame:
    """Units, exact revenue and line count per product and date."""
    return (sales.groupBy("product_code", "ds")
            .agg(F.sum("quantity").alias("quantity"),
                 F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("n_lines")))


def take_cancelled(lines: DataFrame) -> DataFrame:
    """Sales of every customer and code with a cancellation, and the units ``cancelled`` of each.

    A cancellation takes its units from the latest earlier sales that have any left, as
    from a stack.  So with the running balance of units, which never falls below zero, a
    sale keeps what lies under the lowest balance that follows it.
    """
    keys = ["customer_id", "stock_code"]
    cancels = (F.col("quantity") < 0) & F.col("invoice_no").startswith("C")
    order = Window.partitionBy(*keys).orderBy(
        "invoice_ts", cancels, "invoice_no", "unit_price", "country", "quantity")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = lines.where(F.col("customer_id").isNotNull() & ((F.col("quantity") > 0) | cancels))
    matched = rows.join(rows.where(cancels).select(*keys).distinct(), keys, "left_semi")
    balance = F.col("_sum") - F.least(F.lit(0), F.min("_sum").over(before))
    left = F.greatest(F.lit(0), F.min("_balance").over(after) - (F.col("_balance") - F.col("quantity")))
    return (matched.withColumn("_sum", F.sum("quantity").over(before)).withColumn("_balance", balance)
            .withColumn("cancelled", F.col("quantity") - left).where(F.col("quantity") > 0).drop("_sum", "_balance"))
