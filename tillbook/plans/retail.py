"""Retail jobs over a folder of tables, and the shop's answer-sheet job."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import forecasts, paperwork, receivables, sketches, suggestions
from tillbook.operators import retail as ops
from tillbook.session import build_session, fresh_location
from tillbook.sources.retail import retail_scan as _scan
from tillbook.sources.tables import Tables


def retail_scan(spark, base_dir):
    """The clean order lines, written and read back."""
    return run_line_job(spark, base_dir, fresh_location(spark, "order-lines"))


def run_line_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the priced order lines and the quarantine of those that cannot be priced."""
    clean, quarantine = _scan(Tables(spark, input_dir).order_lines)
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    clean.write.mode("overwrite").parquet(f"{output_dir}/order_lines")
    return spark.read.parquet(f"{output_dir}/order_lines")


def retail_quarantine(spark, base_dir):
    """Order lines that cannot be priced, with the first missing column."""
    return _scan(Tables(spark, base_dir).order_lines)[1]


def product_profit(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.product_profit(t.order_lines, t.products)


def supplier_margin(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.supplier_margin(t.order_lines, t.products)


def customer_churn_flags(spark, base_dir):
    return ops.customer_churn_flags(Tables(spark, base_dir).shop_orders)


def top_products(spark, base_dir, k: int = 3):
    t = Tables(spark, base_dir)
    return ops.top_products(t.order_lines, t.products, k)


def category_top_products(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.category_top_products(t.order_lines, t.products)


def below_cost_sales(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.below_cost_sales(t.order_lines, t.products)


def price_drift_lines(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.price_drift_lines(t.order_lines, t.products)


def sales_velocity(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.sales_velocity(t.order_lines, t.shop_orders)


def reorder_forecast(spark, base_dir, horizon_days: int = 7):
    t = Tables(spark, base_dir)
    return ops.reorder_forecast(t.stock_levels, t.order_lines, t.shop_orders, horizon_days)


def days_of_cover(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.days_of_cover(t.stock_levels, t.order_lines, t.shop_orders)


def product_running_units(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.product_running_units(t.order_lines, t.shop_orders)


def sales_trend_forecast(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.sales_trend_forecast(t.order_lines, t.shop_orders)


def reorder_with_trend(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.reorder_with_trend(t.stock_levels, t.order_lines, t.shop_orders)


def forecast_backtest(spark, base_dir):
    t = Tables(spark, base_dir)
    return forecasts.forecast_backtest(t.order_lines, t.shop_orders)


def receivables_history(spark, base_dir):
    return receivables.receivables_history(Tables(spark, base_dir).shop_orders)


def monthly_cash_flow(spark, base_dir):
    t = Tables(spark, base_dir)
    return receivables.monthly_cash_flow(t.shop_orders, t.order_refunds)


def _written(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def order_invoices(spark, base_dir):
    """The invoices of all orders, written and read back."""
    t = Tables(spark, base_dir)
    return _written(paperwork.order_invoices(t.shop_orders, t.order_lines, t.products, t.shop_customers), fresh_location(spark, "invoices"))


def restock_orders(spark, base_dir):
    """One purchase order per supplier, written and read back as one row per product."""
    t = Tables(spark, base_dir)
    orders = paperwork.purchase_orders(t.stock_levels, t.order_lines, t.shop_orders, t.products)
    return paperwork.purchase_order_items(_written(orders, fresh_location(spark, "purchase-orders")))


def product_suggestions(spark, base_dir):
    t = Tables(spark, base_dir)
    return suggestions.product_suggestions(t.shop_orders, t.order_lines, t.products)


def refund_reconcile(spark, base_dir):
    t = Tables(spark, base_dir)
    return receivables.refund_reconcile(t.order_refunds, t.order_lines)


def pending_customers(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.pending_customers(t.shop_customers, t.shop_orders)


def order_total_check(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.order_total_check(t.shop_orders, t.order_lines)


def customer_email_duplicates(spark, base_dir):
    return ops.customer_email_duplicates(Tables(spark, base_dir).shop_customers)


def customer_lifetime_value(spark, base_dir):
    return ops.customer_lifetime_value(Tables(spark, base_dir).shop_orders)


def customer_rfm_scores(spark, base_dir):
    return ops.customer_rfm_scores(Tables(spark, base_dir).shop_orders)


def repeat_purchase_gaps(spark, base_dir):
    return ops.repeat_purchase_gaps(Tables(spark, base_dir).shop_orders)


def pending_amount_aging(spark, base_dir):
    return ops.pending_amount_aging(Tables(spark, base_dir).shop_orders)


def payment_lag(spark, base_dir):
    return ops.payment_lag(Tables(spark, base_dir).shop_orders)


def cohort_retention(spark, base_dir):
    return ops.cohort_retention(Tables(spark, base_dir).shop_orders)


def stock_valuation(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.stock_valuation(t.stock_levels, t.products)


def revenue_rollup(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.revenue_rollup(t.order_lines, t.shop_orders, t.products)


def basket_pairs(spark, base_dir):
    return ops.basket_pairs(Tables(spark, base_dir).order_lines)


def referential_orphans(spark, base_dir):
    t = Tables(spark, base_dir)
    return ops.referential_orphans(t.order_lines, t.shop_orders, t.shop_customers, t.products,
                                   t.stock_levels)


def approx_monthly_buyers(spark, base_dir):
    return sketches.approx_monthly_buyers(Tables(spark, base_dir).shop_orders)


def approx_order_value_quantiles(spark, base_dir):
    return sketches.approx_order_value_quantiles(Tables(spark, base_dir).shop_orders)


def heavy_hitter_products(spark, base_dir):
    return sketches.heavy_hitter_products(Tables(spark, base_dir).order_lines)


# ---------------------------------------------------------------- answer sheet


def answer_sheet(t: Tables) -> DataFrame:
    """The shop's three standing questions as three rows (question_no, answer, n_items).

    1. products to reorder within seven days (ascending ids);
    2. the three most profitable products (rank order);
    3. customers with a pending payment (by name, then id).
    Each list is aggregated where it is produced; only the three short answer
    rows are unioned.
    """
    reorder = (ops.reorder_forecast(t.stock_levels, t.order_lines, t.shop_orders)
               .agg(F.array_sort(F.collect_list("product_id")).alias("items")))
    top = (ops.top_products(t.order_lines, t.products, 3)
           .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id"))),
                            lambda s: s["product_id"]).alias("items")))
    pending = (ops.pending_customers(t.shop_customers, t.shop_orders)
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("name", "customer_id"))),
                                lambda s: s["name"]).alias("items")))
    rows = []
    for no, df in ((1, reorder), (2, top), (3, pending)):
        rows.append(df.select(F.lit(no).cast("int").alias("question_no"),
                              F.array_join(F.coalesce("items", F.array()), ", ").alias("answer"),
                              F.size(F.coalesce("items", F.array())).cast("long").alias("n_items")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def run_answer_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the answer sheet under ``output_dir`` and return it as read back."""
    sheet = answer_sheet(Tables(spark, input_dir))
    sheet.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/answer_sheet")
    return spark.read.parquet(f"{output_dir}/answer_sheet")


def retail_answer_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three standing answers into a fresh folder and return the sheet."""
    return run_answer_job(spark, base_dir, fresh_location(spark, "answer-sheet"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Answer the shop's three standing questions.")
    parser.add_argument("--input", required=True, help="folder holding the retail tables")
    parser.add_argument("--output", required=True, help="folder for the answer sheet")
    args = parser.parse_args(argv)
    run_answer_job(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
