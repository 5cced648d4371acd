"""What customers owe and get back: pending payments over time, and refunds against the lines they reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.retail import LINE_COLUMNS, current_orders, is_pending, line_amount, normalized_status

MONEY18 = "decimal(18,2)"
_DAY_MICROS = 86_400_000_000


def month_of(instant: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(instant) / _DAY_MICROS).cast("int")), "month")


def pending_balances(shop_orders: DataFrame) -> DataFrame:
    """Number and amount of the orders that each customer still has to pay."""
    owed = current_orders(shop_orders, {"customer_id": F.col("customer_id"), "total_amount": F.col("total_amount"), "pending": is_pending()})
    return owed.where("pending AND customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_pending"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY18).alias("pending_amount"))


def receivables_history(shop_orders: DataFrame) -> DataFrame:
    """Orders awaiting payment at the end of each month, by the versions written until then.

    The last version of an order in a month stands until the month of its next one.  These spans are summed up by
    first and last month before they are laid out over the months, so an order that stays pending for
    years adds one row to the shuffle, not one for each month.
    """
    state = F.struct(is_pending().alias("pending"), "total_amount", "order_date")
    monthly = shop_orders.groupBy("order_id", month_of("updated_at").alias("since")).agg(F.max_by(state, "updated_at").alias("state"))
    upcoming = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    spans = (monthly.withColumn("until", upcoming).where("state.pending").groupBy("since", "until")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("state.total_amount").alias("amount"), F.min("state.order_date").alias("oldest")))

    ends = shop_orders.agg(F.min("updated_at").alias("first"), F.max("updated_at").alias("last")).where("first IS NOT NULL")
    month = F.expr("interval 1 month")
    months = ends.select(F.explode(F.sequence(month_of("first"), month_of("last"), month)).alias("month"))
    last = months.agg(F.max("month")).scalar()
    end = F.coalesce(F.add_months("until", -1), last)
    standing = (spans.select(F.explode(F.sequence("since", end, month)).alias("month"), "n", "amount", "oldest").groupBy("month")
                .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.min("oldest").alias("oldest")))
    return months.join(standing, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("long").alias("n_pending"),
        F.coalesce("amount", F.lit(0)).cast(MONEY18).alias("pending_amount"), F.col("oldest").alias("oldest_order_date"))


def refund_reconcile(order_refunds: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Refunds added up for each order line, against what the line sold and charged.

    Only lines with a refund leave the scan of the order lines.
    """
    refunds = order_refunds.select("refund_id", "order_id", "line_no", "quantity", "amount", "refunded_at").distinct()
    totals = refunds.groupBy("order_id", "line_no").agg(
        F.count(F.lit(1)).alias("n_refunds"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("returned_quantity"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY18).alias("refunded_amount"))
    lines = order_lines.join(order_refunds.select("order_id", "line_no"), ["order_id", "line_no"], "left_semi").select(*LINE_COLUMNS).distinct()
    sold = lines.select("order_id", "line_no", F.col("quantity").alias("sold_quantity"), line_amount().alias("line_amount"), F.lit(True).alias("known"))
    verdict = (F.when(F.col("known").isNull(), "unknown line").when(F.col("line_amount").isNull(), "unpriced line")
               .when(F.col("refunded_amount") > F.col("line_amount"), "over amount")
               .when(F.col("returned_quantity") > F.col("sold_quantity"), "over quantity").otherwise("ok"))
    return totals.join(sold, ["order_id", "line_no"], "left").withColumn("verdict", verdict).drop("known")


def monthly_cash_flow(shop_orders: DataFrame, order_refunds: DataFrame) -> DataFrame:
    """Money received for orders and paid back as refunds in each month, with the running balance.

    An order's money came in when it was first paid after it was last unpaid.  Months without movement are included.
    """
    paid = F.coalesce(normalized_status() == "PAID", F.lit(False))
    versions = shop_orders.select("order_id", "updated_at", "total_amount", paid.alias("paid")).distinct()
    unpaid = F.max(F.when(~F.col("paid"), F.col("updated_at"))).over(Window.partitionBy("order_id"))
    # An order that is unpaid now has no version after its last unpaid one.
    received = (versions.withColumn("unpaid", unpaid).where("unpaid IS NULL OR updated_at > unpaid").groupBy("order_id")
                .agg(F.min("updated_at").alias("at"), F.max_by("total_amount", "updated_at").alias("received")))
    refunds = order_refunds.select("refund_id", "refunded_at", "amount").distinct()
    none = F.lit(None).cast("decimal(12,2)")
    moved = received.select("at", "received", none.alias("refunded")).unionAll(refunds.select("refunded_at", none, "amount"))
    sums = (moved.where("received IS NOT NULL OR refunded IS NOT NULL").groupBy(month_of("at").alias("month"))
            .agg(F.sum("received").alias("received"), F.sum("refunded").alias("refunded")))
    # From here on there is one row for each month.
    months = (sums.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
              .select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")))
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY18)
    flow = months.join(sums, "month", "left").select("month", amount("received").alias("received"), amount("refunded").alias("refunded"))
    flow = flow.withColumn("net", (F.col("received") - F.col("refunded")).cast(MONEY18))
    return flow.withColumn("balance", F.sum("net").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY18))
