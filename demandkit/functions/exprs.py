"""Column expressions for invoice lines and daily series.

Everything here builds a ``Column`` from built-in functions, so it stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,3)"

# Normal quantiles for two-sided 80% and 95% prediction intervals.
Z80 = 1.2815515655446
Z95 = 1.9599639845401

# Half-width factor of the white-noise band for autocorrelations.
ACF_BAND_Z = 1.959964

# A text is a number when it is an optional sign, then decimal digits with at
# most one decimal point and at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_length(stock_code: str | Column = "stock_code") -> Column:
    """Length of a code in Unicode characters, as stored (no trimming)."""
    return F.char_length(col(stock_code))


def product_code(stock_code: str | Column = "stock_code", width: int = 5) -> Column:
    """Parent product code: the first ``width`` characters, merging suffix variants."""
    return F.substring(col(stock_code), 1, width)


def sale_date(ts: str | Column = "invoice_ts") -> Column:
    return F.to_date(col(ts))


def revenue(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """Exact line revenue, ``quantity * unit_price`` in decimals."""
    return (col(quantity).cast("decimal(20,0)") * col(price)).cast(MONEY)


def is_number_text(text: str | Column) -> Column:
    """True when the text reads as a plain decimal number (no exponent or type suffix)."""
    return F.coalesce(col(text).rlike(NUMBER_PATTERN), F.lit(False))


def iso_weekday(ds: str | Column = "ds") -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(col(ds)) + 1


def month_label(month: str | Column) -> Column:
    """English three-letter month and two-digit year, such as 'Jan 24'."""
    return F.date_format(col(month), "MMM yy")


def ape(actual: Column, forecast: Column) -> Column:
    """Absolute percentage error in percent, null for a zero or null actual."""
    return F.when(actual != 0, F.lit(100.0) * F.abs(actual - forecast) / F.abs(actual))


def interval_bounds(mean: Column, variance: Column) -> list[Column]:
    """Normal 80% and 95% bounds, not clipped at zero."""
    sd = F.sqrt(variance)
    return [
        (mean - F.lit(Z80) * sd).alias("lo80"),
        (mean + F.lit(Z80) * sd).alias("hi80"),
        (mean - F.lit(Z95) * sd).alias("lo95"),
        (mean + F.lit(Z95) * sd).alias("hi95"),
    ]


def to_number(text: str | Column) -> Column:
    """Text to double, null unless it is a plain decimal number.

    A bare ``try_cast`` would accept a trailing 'D' or 'F' (the JVM's number
    syntax), which is exactly what a suffixed product code looks like.
    """
    return F.when(is_number_text(text), col(text).try_cast("double"))
