"""Business measures as Spark column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _one() -> Column:
    """The literal 1 as decimal(1,0), so ``1 - discount`` stays decimal(5,3)."""
    return F.lit(1).cast("decimal(1,0)")


def line_revenue(quantity: str = "order_quantity", price: str = "unit_price",
                 discount: str = "discount_applied") -> Column:
    """``quantity * price * (1 - discount)`` as an exact decimal(29,5); null if a factor is null."""
    return F.col(quantity) * F.col(price) * (_one() - F.col(discount))


def line_profit(discount_cost: bool = True) -> Column:
    """Line profit. By default the discount reduces the cost as well as the price:
    ``quantity * (price - cost) * (1 - discount)``; otherwise revenue minus full cost."""
    if discount_cost:
        return F.col("order_quantity") * (F.col("unit_price") - F.col("unit_cost")) * (
            _one() - F.col("discount_applied"))
    return line_revenue() - F.col("order_quantity") * F.col("unit_cost")


def delivery_days(start: str = "order_date", end: str = "delivery_date") -> Column:
    """Signed whole days from order to delivery (negative when delivered before ordered)."""
    return F.datediff(F.col(end), F.col(start))


def month_label(date_col: str = "order_date") -> Column:
    """Month of a date as ``yyyy-MM`` text; null for a null date."""
    return F.date_format(F.col(date_col), "yyyy-MM")


def weekday_name(date_col: str = "order_date") -> Column:
    """English weekday name (Sunday ... Saturday)."""
    return F.date_format(F.col(date_col), "EEEE")


def month_start(date_col: str = "order_date") -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(date_col), "month")


def money(col: Column, places: int = 2) -> Column:
    """Round a decimal half up and widen it to decimal(38, places)."""
    return F.round(col, places).cast(f"decimal(38,{places})")


def exact_sum(col: Column) -> Column:
    """Unrounded decimal sum, typed decimal(38,5)."""
    return F.sum(col).cast("decimal(38,5)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Fractional division that gives null instead of failing on a zero or null divisor."""
    return F.try_divide(numerator, denominator)


def decimal_mean(total: Column, count: Column) -> Column:
    """Mean from a decimal sum and a row count, kept exact to nine decimals like ``avg``."""
    return F.try_divide(total.cast("decimal(38,9)"), count.cast("decimal(20,0)"))
