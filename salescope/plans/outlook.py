"""What is likely to come next: which customers return, and each store's revenue by month.

Both models learn from one year what the next one brought, from all customers or stores together,
and are then applied to the last known year.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import line_revenue, money, month_start
from salescope.outputs import run_folder, write_table

_HABITS = ["log_orders", "log_revenue", "months", "days_since", "late_share"]


def customer_years(order_lines: DataFrame) -> DataFrame:
    """(customer_id, year) with what the customer bought and when; one row per year with orders."""
    late = F.count_if(F.month("order_date") > 9)
    return (order_lines.where("customer_id is not null and order_date is not null")
            .groupBy("customer_id", F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date"),
                 F.sum(line_revenue()).alias("revenue"), F.bit_count(F.bit_or(F.expr(
                     "shiftleft(1, month(order_date))"))).cast("double").alias("months"),
                 late.alias("late"))
            .withColumns({
                "log_orders": F.log1p("orders"),
                "log_revenue": F.log1p(F.greatest(F.lit(0.0), F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))),
                "days_since": F.datediff(F.make_date("year", F.lit(12), F.lit(31)), "last_order_date") / 365.0,
                "late_share": F.col("late") / F.col("orders")}))


def customer_retention_scores(order_lines: DataFrame, year: int = 2019) -> DataFrame:
    """How likely each customer of ``year`` is to order again in the year after, and whether they did.

    The model learns from the customers of the year before which of them came back; orders after
    ``year`` do not affect the score."""
    years = write_table(customer_years(order_lines), run_folder(order_lines.sparkSession, "customer_years"))

    def returning(of: int, name: str) -> DataFrame:
        after = years.where(F.col("year") == of + 1).select("customer_id", F.lit(True).alias(name))
        return years.where(F.col("year") == of).join(after, "customer_id", "left").withColumn(
            name, F.coalesce(name, F.lit(False)))

    vectors = VectorAssembler(inputCols=_HABITS, outputCol="habits")
    past = vectors.transform(returning(year - 1, "returned")).withColumn("label", F.col("returned").cast("double"))
    now = returning(year, "returned")
    if past.select("label").distinct().count() < 2:  # nothing to tell apart: all score the share that returned
        share = past.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
        scored = now.withColumn("return_score", F.lit(float(share)))
    else:
        model = LogisticRegression(featuresCol="habits", regParam=0.001).fit(past)
        scored = model.transform(vectors.transform(now)).withColumn(
            "return_score", vector_to_array("probability")[1])
    return scored.select("customer_id", "orders", "last_order_date", money(F.col("revenue")).alias("revenue"),
                         "return_score", "returned")


_PAST = ["same_month", "year_mean", "last_quarter"]


def store_monthly_forecasts(order_lines: DataFrame, year: int = 2020) -> DataFrame:
    """Each store's monthly revenue in ``year``, forecast from the year before and beside the actual.

    One linear model for all stores learns, from the year before last and the last, how much a month
    owes to the same month a year ago, to the store's yearly mean and to its last quarter."""
    months = write_table(
        order_lines.where("store_id is not null and order_date is not null")
        .groupBy("store_id", month_start().alias("month_start")).agg(F.sum(line_revenue()).alias("revenue")),
        run_folder(order_lines.sparkSession, "store_months"))
    first_day = f"{year}-01-01"
    known = months.where(F.col("month_start") < F.lit(first_day).cast("date"))
    stores = known.select("store_id").distinct()

    def months_of(of: int) -> DataFrame:
        """Every store and month of a year with its revenue and that of the year before."""
        number = F.explode(F.sequence(F.lit(1), F.lit(12)))
        grid = stores.select("store_id", number.alias("m")).select(
            "store_id", F.make_date(F.lit(of), "m", F.lit(1)).alias("month_start"))
        before = known.where(F.year("month_start") == of - 1)
        value = F.col("revenue").cast("double")
        means = before.groupBy("store_id").agg(
            (F.sum(value) / 12).alias("year_mean"),
            (F.sum(F.when(F.month("month_start") > 9, value)) / 3).alias("last_quarter"))
        same = before.select("store_id", F.add_months("month_start", 12).alias("month_start"), value.alias("same_month"))
        rows = (grid.join(months, ["store_id", "month_start"], "left").join(same, ["store_id", "month_start"], "left")
                .join(means, "store_id", "left"))
        return rows.fillna(0.0, _PAST)

    vectors = VectorAssembler(inputCols=_PAST, outputCol="past")
    learned = vectors.transform(months_of(year - 1)).withColumn(
        "label", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))
    ahead = vectors.transform(months_of(year))
    if learned.isEmpty():
        scored = ahead.withColumn("prediction", F.lit(0.0))
    else:
        scored = LinearRegression(featuresCol="past", regParam=0.01).fit(learned).transform(ahead)
    return scored.select("store_id", "month_start", F.greatest(F.lit(0.0), "prediction").alias("forecast"),
                         money(F.coalesce("revenue", F.lit(0).cast("decimal(38,5)"))).alias("actual"))
