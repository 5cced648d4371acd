"""How well sales forecasts would have done in past weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.retail import dated_lines

WEEKS, WEEK_DAYS = 8, 7
# A forecast needs a week of sales before it.
FEWEST_DAYS = 7


def _line_through(days: Column, units: Column, day_units: Column) -> tuple[Column, Column]:
    """Intercept and slope of the least-squares line over days 0 to ``days`` - 1, from the sums of u and t x u."""
    t, tt = days * (days - 1) / 2, (days - 1) * days * (2 * days - 1) / 6
    slope = (days * day_units - t * units) / (days * tt - t * t)
    return (units - slope * t) / days, slope


def forecast_backtest(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Errors of the average and of the trend forecast for each product, over the last eight weeks.

    One pass sums units by product and by the week in which they fall, counted back from the last day; all earlier days
    form a ninth group.  What was known at the end of a week is the sum of the groups before it.
    """
    days = dated_lines(order_lines, shop_orders).withColumns({
        "first": shop_orders.select(F.min("order_date")).scalar(), "last": shop_orders.select(F.max("order_date")).scalar()})
    day = F.datediff("order_date", "first").cast("double")
    last = F.datediff("last", "first")
    week = F.least(F.lit(WEEKS), F.floor(F.datediff("last", "order_date") / WEEK_DAYS)).cast("int")
    sums = (days.groupBy("product_id", last.alias("last"), week.alias("week"))
            .agg(F.sum(F.col("quantity").cast("double")).alias("u"), F.sum(day * F.col("quantity")).alias("tu")))
    # Each group counts towards the forecasts made after it, and is the outcome of the one before it.
    known = sums.select("product_id", "last", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("back"), "week", "u", "tu").where("week >= back - 1")
    before = F.col("week") >= F.col("back")
    at = known.groupBy("product_id", "last", "back").agg(
        F.sum(F.when(before, F.col("u"))).alias("u"), F.sum(F.when(before, F.col("tu"))).alias("tu"),
        F.coalesce(F.sum(F.when(~before, F.col("u"))), F.lit(0.0)).alias("actual"))
    n = (F.col("last") - WEEK_DAYS * F.col("back") + 1).cast("double")
    at = at.withColumn("n", n).where((F.col("n") >= FEWEST_DAYS) & F.col("u").isNotNull())
    intercept, slope = _line_through(F.col("n"), F.col("u"), F.col("tu"))
    fitted = at.withColumns({"a": intercept, "b": slope})
    trend = sum((F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.col("n") + ahead)) for ahead in range(WEEK_DAYS)), F.lit(0.0))
    average = WEEK_DAYS * F.col("u") / F.col("n")
    return fitted.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_weeks"), F.sum("actual").cast("long").alias("actual_units"),
        F.avg(F.abs(average - F.col("actual"))).alias("average_error"), F.avg(F.abs(trend - F.col("actual"))).alias("trend_error"))
