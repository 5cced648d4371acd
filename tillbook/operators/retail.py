"""Retail reports over order lines, the order change feed, the catalog and stock.

Conventions shared by every report:

* lines are de-duplicated on ``(order_id, line_no)`` (repeated deliveries);
* an order's state is its current version (greatest ``updated_at``);
* the catalog (``products``) and ``stock_levels`` stop at a few thousand rows,
  so the planner broadcasts them by their size while the fact tables shuffle;
* aggregations run before joins wherever the join does not change the groups,
  so hot keys (the best seller, the walk-in account) collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.functions.text import email_key, strip_ws
from tillbook.operators.common import ntile_of, sorted_positions
from tillbook.session import ensure_checkpoint_dir
from tillbook.sources.retail import (current_orders, distinct_lines, in_parts, is_pending,
                                     known_order_ids, line_amount, order_span_days, part_count)

MONEY18 = "decimal(18,2)"
# Reference day for ages and recency in the retail reports.
AS_OF = "2026-01-01"


def catalog_category(c="category") -> Column:
    return F.lower(strip_ws(F.col(c)))


def priced_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct lines with product, quantity and price present."""
    return (distinct_lines(order_lines)
            .filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
                    & F.col("unit_price").isNotNull()))


def dated_lines(order_lines: DataFrame, shop_orders: DataFrame,
                require=("product_id", "quantity")) -> DataFrame:
    """Distinct lines of known orders, dated by the order's current order_date."""
    lines = distinct_lines(order_lines)
    for c in require:
        lines = lines.filter(F.col(c).isNotNull())
    dates = current_orders(shop_orders, ["order_date"]).select("order_id", "order_date")
    return lines.join(dates, "order_id", "inner")


# ---------------------------------------------------------------- profit


def product_profit(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue, cost and profit per catalog product over all sold lines."""
    per_product = (priced_lines(order_lines)
                   .groupBy("product_id")
                   .agg(F.sum("quantity").alias("units"),
                        F.sum(line_amount()).alias("revenue")))
    catalog = products.select("product_id", "unit_cost")
    joined = per_product.join(catalog, "product_id", "inner")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("unit_cost"))
    return joined.select(
        "product_id", F.col("units").cast("long").alias("units"),
        F.col("revenue").cast(MONEY18).alias("revenue"),
        cost.cast(MONEY18).alias("cost"),
        (F.col("revenue") - cost).cast(MONEY18).alias("profit"))


def top_products(order_lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable products (ties by product_id), with their rank."""
    best = (product_profit(order_lines, products)
            .filter(F.col("profit").isNotNull())
            .orderBy(F.col("profit").desc(), F.col("product_id").asc())
            .limit(k))
    # At most k rows remain, so a global window here is trivially small.
    w = Window.orderBy(F.col("profit").desc(), F.col("product_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "profit")


def category_top_products(order_lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most profitable products of every catalog category."""
    profit = product_profit(order_lines, products).filter(F.col("profit").isNotNull())
    cats = products.select("product_id", catalog_category().alias("category"))
    w = Window.partitionBy("category").orderBy(F.col("profit").desc(), F.col("product_id").asc())
    return (profit.join(cats, "product_id")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("category", "rank", "product_id", "profit"))


def below_cost_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products sold under catalog unit cost: lines, units and the loss."""
    lines = (distinct_lines(order_lines)
             .filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull()))
    costs = (products.filter(F.col("unit_cost").isNotNull())
                            .select("product_id", "unit_cost"))
    loss = (F.col("unit_cost") - F.col("unit_price")) * F.col("quantity").cast("decimal(20,0)")
    return (lines.join(costs, "product_id")
            .filter(F.col("unit_price") < F.col("unit_cost"))
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                 F.sum(loss).cast(MONEY18).alias("loss")))


def price_drift_lines(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose price differs from the catalog price, with the relative difference."""
    catalog = (products
                              .filter(F.col("unit_price").isNotNull() & (F.col("unit_price") > 0))
                              .select("product_id", F.col("unit_price").alias("catalog_price")))
    lines = distinct_lines(order_lines).filter(F.col("unit_price").isNotNull())
    diff = ((F.col("unit_price") - F.col("catalog_price")).cast("double")
            / F.col("catalog_price").cast("double") * 100.0)
    return (lines.join(catalog, "product_id")
            .filter(F.col("unit_price") != F.col("catalog_price"))
            .select("order_id", "line_no", "product_id", "unit_price", "catalog_price",
                    diff.alias("diff_pct")))


# ---------------------------------------------------------------- sales rate


def sales_velocity(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Units per product and units per day over the whole observed order span."""
    lines = (distinct_lines(order_lines)
             .filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
             .join(known_order_ids(shop_orders), "order_id", "left_semi"))
    span = order_span_days(shop_orders)
    return (lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
            .select("product_id", "units", span.cast("int").alias("span_days"),
                    (F.col("units") / span).cast("double").alias("units_per_day")))


def stock_with_units(stock_levels: DataFrame, order_lines: DataFrame,
                     shop_orders: DataFrame) -> DataFrame:
    """Stock with a reorder point, the units sold of it and the days over which they were sold."""
    velocity = sales_velocity(order_lines, shop_orders).select("product_id", "units")
    span = order_span_days(shop_orders)
    return (stock_levels.filter(F.col("reorder_point").isNotNull())
            .join(velocity, "product_id", "left")
            .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("long"))
            .withColumn("span_days", span.cast("long")))


def reorder_forecast(stock_levels: DataFrame, order_lines: DataFrame, shop_orders: DataFrame,
                     horizon_days: int = 7) -> DataFrame:
    """Stocked products that reach their reorder point within the horizon.

    Due when ``stock - horizon x units / span <= reorder_point``, evaluated in
    integers as ``(stock - reorder_point) x span <= horizon x units``.
    """
    s = stock_with_units(stock_levels, order_lines, shop_orders)
    due = ((F.col("quantity_in_stock") - F.col("reorder_point")) * F.col("span_days")
           <= F.lit(horizon_days) * F.col("units"))
    return s.filter(due).select("product_id", "quantity_in_stock", "reorder_point", "units")


def days_of_cover(stock_levels: DataFrame, order_lines: DataFrame,
                  shop_orders: DataFrame) -> DataFrame:
    """Days until each stocked product reaches its reorder point at the observed rate."""
    s = stock_with_units(stock_levels, order_lines, shop_orders)
    rate = (F.col("units") / F.col("span_days")).cast("double")
    return s.select(
        "product_id", "quantity_in_stock", "reorder_point", rate.alias("rate"),
        F.when(rate > 0, (F.col("quantity_in_stock") - F.col("reorder_point")) / rate)
        .cast("double").alias("days_to_reorder"))


def daily_product_units(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Units and lines per order day and product."""
    return (dated_lines(order_lines, shop_orders).groupBy("order_date", "product_id")
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n_lines")))


def product_running_units(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Daily units per product and the running total to date.

    The window runs over one product's days (bounded by the calendar), after
    the lines were summed per product and day.
    """
    daily = (dated_lines(order_lines, shop_orders)
             .groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units")))
    w = (Window.partitionBy("product_id").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("product_id", "order_date", "units",
                        F.sum("units").over(w).alias("cumulative_units"))


def sales_trend_forecast(order_lines: DataFrame, shop_orders: DataFrame,
                         horizon_days: int = 7) -> DataFrame:
    """Least-squares daily trend per product and the units forecast for the next days.

    Day ``t`` runs over every date of the order span (days without sales count
    as zero), so the fit needs only per-product sums of ``u`` and ``t x u``;
    the sums over ``t`` and ``t^2`` follow from the span length.  This is one
    partial aggregation, no calendar expansion.
    """
    first_day = shop_orders.select(F.min("order_date")).scalar()
    span = order_span_days(shop_orders)
    lines = (distinct_lines(order_lines)
             .filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()))
    dates = current_orders(shop_orders, ["order_date"]).select("order_id", "order_date")
    per_product = (lines.join(dates, "order_id")
                   .withColumn("t", F.datediff("order_date", first_day).cast("double"))
                   .groupBy("product_id")
                   .agg(F.sum(F.col("quantity").cast("double")).alias("su"),
                        F.sum(F.col("t") * F.col("quantity").cast("double")).alias("stu")))
    n = span.cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * F.col("stu") - st * F.col("su")) / denom).otherwise(F.lit(0.0))
    fitted = per_product.select("product_id", slope.alias("slope"),
                                (F.col("su") / n).alias("_mean_u"))
    fitted = fitted.withColumn("intercept", F.col("_mean_u") - F.col("slope") * (st / n))
    # Days T+1 .. T+horizon are span .. span+horizon-1; the sum is unrolled
    # over the (small, fixed) horizon.
    forecast = F.lit(0.0)
    for i in range(horizon_days):
        t = n + F.lit(float(i))
        forecast = forecast + F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * t)
    return fitted.select("product_id", "intercept", "slope", forecast.alias("forecast_7d"))


def reorder_with_trend(stock_levels: DataFrame, order_lines: DataFrame,
                       shop_orders: DataFrame) -> DataFrame:
    """Products to reorder within the horizon when sales follow the fitted trend."""
    fc = sales_trend_forecast(order_lines, shop_orders).select("product_id", "forecast_7d")
    return (stock_levels.filter(F.col("reorder_point").isNotNull())
            .join(fc, "product_id", "left")
            .withColumn("forecast_7d", F.coalesce(F.col("forecast_7d"), F.lit(0.0)))
            .filter(F.col("quantity_in_stock") - F.col("forecast_7d") <= F.col("reorder_point"))
            .select("product_id", "quantity_in_stock", "reorder_point", "forecast_7d"))


# ---------------------------------------------------------------- orders & customers


def pending_customers(shop_customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Customers with at least one order whose current version is pending."""
    pending = (current_orders(shop_orders, {"customer_id": F.col("customer_id"),
                                            "pending": is_pending()})
               .filter(F.col("pending") & F.col("customer_id").isNotNull())
               .select("customer_id"))
    return shop_customers.join(pending, "customer_id", "left_semi").select("customer_id", "name")


def order_total_check(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each order's stored total against the sum of its line amounts."""
    totals = (distinct_lines(order_lines)
              .filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
              .groupBy("order_id").agg(F.sum(line_amount()).alias("line_total")))
    cur = current_orders(shop_orders, ["total_amount"]).select("order_id", "total_amount")
    line_total = F.coalesce(F.col("line_total"), F.lit(0)).cast(MONEY18)
    return (cur.join(totals, "order_id", "left")
            .select("order_id", "total_amount", line_total.alias("line_total"),
                    F.coalesce(F.col("total_amount") == line_total, F.lit(False)).alias("matches")))


def customer_email_duplicates(shop_customers: DataFrame) -> DataFrame:
    """Accounts sharing an email once case and surrounding spaces are ignored."""
    keyed = (shop_customers.select("customer_id", email_key("email").alias("email_key"))
             .filter(F.col("email_key").isNotNull() & (F.col("email_key") != "")))
    shared = (keyed.groupBy("email_key")
              .agg(F.count(F.lit(1)).alias("n_accounts"),
                   F.min("customer_id").alias("first_customer_id"))
              .filter(F.col("n_accounts") >= 2))
    return keyed.join(shared, "email_key").select("customer_id", "email_key", "n_accounts",
                                                  "first_customer_id")


def customer_lifetime_value(shop_orders: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order date, stored total and pending orders."""
    cur = current_orders(shop_orders, {"customer_id": F.col("customer_id"),
                                       "order_date": F.col("order_date"),
                                       "total_amount": F.col("total_amount"),
                                       "pending": is_pending()})
    return (cur.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY18).alias("total_spent"),
                 F.count_if(F.col("pending")).alias("n_pending")))


def customer_rfm_scores(shop_orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintile scores (1-5) per customer.

    Quintiles need each customer's position in three total orders.  Each
    position comes from a range-partitioned sort (``sorted_positions``), not
    from an un-partitioned window that would pull every customer into one task.
    """
    clv = customer_lifetime_value(shop_orders).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_order")).cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("total_spent").alias("monetary"))
    # The count and the first sort read one result instead of aggregating the orders for each score.
    ensure_checkpoint_dir(shop_orders.sparkSession)
    clv = clv.checkpoint()
    total = clv.select(F.count(F.lit(1))).scalar()
    scored = clv
    for score, order in (("r_score", [F.col("recency_days").desc(), F.col("customer_id").asc()]),
                         ("f_score", [F.col("frequency").asc(), F.col("customer_id").asc()]),
                         ("m_score", [F.col("monetary").asc(), F.col("customer_id").asc()])):
        scored = (sorted_positions(scored, order, pos_col="_pos")
                  .withColumn(score, ntile_of(F.col("_pos"), total, 5))
                  .drop("_pos"))
    return scored.select("customer_id", "recency_days", "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def customer_churn_flags(shop_orders: DataFrame, factor: int = 3) -> DataFrame:
    """Customers who have stayed away longer than ``factor`` times their usual gap between buying days.

    Time away counts up to the latest order of all.  A customer with one buying
    day has no usual gap and no row.
    """
    orders = current_orders(shop_orders, ["customer_id", "order_date"])
    as_of = orders.agg(F.max("order_date").alias("as_of"))
    per_customer = (orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last_order"),
                         F.count_distinct("order_date").alias("days")).filter("days > 1"))
    away, span = F.datediff("as_of", "last_order"), F.datediff("last_order", "first")
    # Whole numbers on both sides, so that equality is not flagged by rounding.
    return (per_customer.join(F.broadcast(as_of), away * (F.col("days") - 1) > span * factor)
            .select("customer_id", "last_order", away.alias("days_since_last"),
                    (span / (F.col("days") - 1)).alias("mean_gap_days")))


def supplier_margin(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and profit per supplier; sold products of unknown cost are counted apart."""
    sold = product_profit(order_lines, products).join(products.select("product_id", "supplier"), "product_id")
    known = F.col("cost").isNotNull()
    total = lambda column, which: F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).cast(MONEY18)
    sums = sold.groupBy("supplier").agg(
        F.count_if(known).alias("n_products"), total("revenue", known).alias("revenue"), total("cost", known).alias("cost"),
        total("profit", known).alias("profit"), F.count_if(~known).alias("n_unknown_cost"),
        total("revenue", ~known).alias("unknown_cost_revenue"))
    margin = F.when(F.col("revenue") != 0, F.col("profit").cast("double") / F.col("revenue").cast("double"))
    return sums.select("supplier", "n_products", "revenue", "cost", "profit", margin.alias("margin"),
                       "n_unknown_cost", "unknown_cost_revenue")


def repeat_purchase_gaps(shop_orders: DataFrame) -> DataFrame:
    """Days between consecutive buying days of each customer.

    Orders are first reduced to distinct (customer, day) pairs, so a window
    holds at most one row per calendar day of a customer, even for the shared
    walk-in account.
    """
    days = (current_orders(shop_orders, ["customer_id", "order_date"])
            .filter(F.col("customer_id").isNotNull())
            .select("customer_id", "order_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (gaps.filter(F.col("gap").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_gaps"),
                 F.avg("gap").cast("double").alias("mean_gap_days"),
                 F.max("gap").cast("int").alias("max_gap_days")))


def pending_amount_aging(shop_orders: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Open pending orders by age bucket, with their stored amounts."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("order_date"))
    bucket = (F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
              .otherwise("91+"))
    cur = current_orders(shop_orders, {"order_date": F.col("order_date"),
                                       "total_amount": F.col("total_amount"),
                                       "pending": is_pending()})
    return (cur.filter(F.col("pending"))
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY18).alias("amount")))


def payment_lag(shop_orders: DataFrame) -> DataFrame:
    """Hours from an order's first pending version to its first later paid version."""
    status = F.upper(strip_ws(F.col("payment_status")))
    # Distinct paid times are few, however often a version is repeated.
    per_order = (shop_orders.groupBy("order_id")
                 .agg(F.min(F.when(status == "PENDING", F.col("updated_at"))).alias("pending_at"),
                      F.max_by("customer_id", "updated_at").alias("customer_id"),
                      F.collect_set(F.when(status == "PAID", F.col("updated_at"))).alias("_paid"))
                 .withColumn("paid_at", F.array_min(F.filter("_paid", lambda t: t > F.col("pending_at"))))
                 .filter(F.col("paid_at").isNotNull()))
    lag = (F.unix_micros("paid_at") - F.unix_micros("pending_at")) / F.lit(3_600_000_000.0)
    return per_order.select("order_id", "customer_id", "pending_at",
                            "paid_at", lag.cast("double").alias("lag_hours"))


def cohort_retention(shop_orders: DataFrame) -> DataFrame:
    """Customers by first-order month and how many buy in each later month."""
    months = (current_orders(shop_orders, ["customer_id", "order_date"])
              .filter(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(w))
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month"))
    counts = (with_cohort.groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = (counts.filter(F.col("months_since") == 0)
            .select("cohort_month", F.col("customers").alias("cohort_size")))
    return counts.join(size, "cohort_month").select("cohort_month", "months_since", "customers",
                                                    "cohort_size")


# ---------------------------------------------------------------- catalog & stock


def stock_valuation(stock_levels: DataFrame, products: DataFrame) -> DataFrame:
    """Stock on hand per category, valued at cost and at list price."""
    catalog = (products.select(
        "product_id", catalog_category().alias("category"), "unit_cost", "unit_price",
        F.lit(True).alias("_known")))
    q = F.col("quantity_in_stock").cast("decimal(20,0)")
    joined = stock_levels.join(catalog, "product_id", "left").withColumn(
        "category", F.when(F.col("_known"), F.col("category")).otherwise(F.lit("unknown")))
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.coalesce(F.sum("quantity_in_stock"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum(q * F.col("unit_cost")), F.lit(0)).cast(MONEY18)
                 .alias("value_at_cost"),
                 F.coalesce(F.sum(F.when(F.col("_known"), q * F.col("unit_price"))), F.lit(0))
                 .cast(MONEY18).alias("value_at_price")))


def revenue_rollup(order_lines: DataFrame, shop_orders: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Monthly revenue, units and orders per category, with month subtotals and a total."""
    lines = dated_lines(order_lines, shop_orders, require=("quantity", "unit_price"))
    cats = (products.select("product_id", catalog_category().alias("_cat"),
                                           F.lit(True).alias("_known")))
    rows = (lines.join(cats, "product_id", "left")
            .select("order_id", "quantity", line_amount().alias("amount"),
                    month_start("order_date").alias("month"),
                    # A missing category would read as the month subtotal; it counts as unknown.
                    F.coalesce(F.when(F.col("_known"), F.col("_cat")), F.lit("unknown"))
                    .alias("category")))
    return (rows.rollup("month", "category")
            .agg(F.sum("quantity").alias("units"),
                 F.sum("amount").cast(MONEY18).alias("revenue"),
                 F.count_distinct("order_id").alias("n_orders")))


def basket_pairs(order_lines: DataFrame, min_orders: int = 2, block_size: int = 64) -> DataFrame:
    """Unordered product pairs bought in the same order, counted by orders.

    In an order of up to ``block_size`` products, each product meets those that
    follow it by id.  The products of a larger order are hashed into blocks of about that size,
    and its pairs are formed in one cell for every two blocks, spread over many tasks.
    """
    bought = order_lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id")
    order = Window.partitionBy("order_id")
    following = order.orderBy("product_id").rowsBetween(1, block_size - 1)
    items = (in_parts(bought, part_count(order_lines), "order_id").distinct()
             .withColumn("_next", F.collect_list("product_id").over(following))
             .withColumn("_k", F.count(F.lit(1)).over(order)))
    small = (items.where(F.col("_k") <= block_size)
             .select(F.col("product_id").alias("product_a"), F.explode("_next").alias("product_b")))
    large = _pairs_by_blocks(items.where(F.col("_k") > block_size), block_size)
    return (small.unionAll(large).groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .filter(F.col("n_orders") >= min_orders))


def _pairs_by_blocks(items: DataFrame, block_size: int) -> DataFrame:
    """(product_a, product_b) for each pair of products of an order that has ``_k`` of them."""
    blocked = (items.withColumn("_nb", F.ceil(F.col("_k") / F.lit(block_size)).cast("int"))
               .withColumn("_blk", F.pmod(F.xxhash64("product_id"), F.col("_nb")).cast("int")))
    left = blocked.select("order_id", F.col("product_id").alias("product_a"),
                          F.col("_blk").alias("blk_a"),
                          F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("blk_b"))
    right = blocked.select("order_id", F.col("product_id").alias("product_b"),
                           F.col("_blk").alias("blk_b"),
                           F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("blk_a"))
    # Across two blocks each pair meets once (lower block on the left), in either
    # id order; within one block it meets twice and the id order picks one.
    met = left.join(right, ["order_id", "blk_a", "blk_b"])
    once = (((F.col("blk_a") < F.col("blk_b")) & (F.col("product_a") != F.col("product_b")))
            | ((F.col("blk_a") == F.col("blk_b")) & (F.col("product_a") < F.col("product_b"))))
    return met.filter(once).select(F.least("product_a", "product_b").alias("product_a"),
                                   F.greatest("product_a", "product_b").alias("product_b"))


def referential_orphans(order_lines: DataFrame, shop_orders: DataFrame,
                        shop_customers: DataFrame, products: DataFrame,
                        stock_levels: DataFrame) -> DataFrame:
    """Counts of broken references between lines, orders, customers, catalog and stock."""
    lines = distinct_lines(order_lines)
    orders = current_orders(shop_orders, ["customer_id"])
    catalog_ids = products.select("product_id")
    stock_ids = stock_levels.select("product_id")

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")

    checks = [
        counted("lines_without_order",
                lines.join(known_order_ids(shop_orders), "order_id", "left_anti")),
        counted("lines_null_product", lines.filter(F.col("product_id").isNull())),
        counted("lines_unknown_product",
                lines.filter(F.col("product_id").isNotNull())
                .join(catalog_ids, "product_id", "left_anti")),
        counted("orders_null_customer", orders.filter(F.col("customer_id").isNull())),
        counted("orders_unknown_customer",
                orders.filter(F.col("customer_id").isNotNull())
                .join(shop_customers.select("customer_id"), "customer_id", "left_anti")),
        counted("stock_unknown_product",
                stock_levels.join(catalog_ids, "product_id", "left_anti")),
        counted("catalog_without_stock", products.join(stock_ids, "product_id", "left_anti")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
