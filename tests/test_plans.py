"""Physical plans: pruning, partial aggregation and no Python in the hot paths."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import builders
from tillbook.operators import paperwork, retail, sketches, suggestions, workforce
from tillbook.sources import retail as retail_source
from tillbook.sources.retail import current_orders, distinct_lines
from tillbook.sources.tables import Tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_orders_prunes_columns_and_combines_map_side(spark, sf001):
    t = Tables(spark, sf001)
    plan = plan_of(current_orders(t.shop_orders, ["customer_id"]))
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "total_amount" not in plan and "order_date" not in plan


def test_line_dedup_is_a_hash_aggregation(spark, sf001):
    plan = plan_of(distinct_lines(Tables(spark, sf001).order_lines))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_top_products_takes_ordered_top_k(spark, sf001):
    t = Tables(spark, sf001)
    df = retail.top_products(t.order_lines, t.products, 3)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_catalog_join_is_broadcast_after_size_check(spark, sf001):
    t = Tables(spark, sf001)
    df = retail.product_profit(t.order_lines, t.products)
    assert "BroadcastHashJoin" in plan_of(df) or "BroadcastExchange" in df._jdf.queryExecution().toString()


def test_no_python_in_retail_reports(spark, sf001):
    t = Tables(spark, sf001)
    for df in (retail.product_profit(t.order_lines, t.products),
               retail.order_total_check(t.shop_orders, t.order_lines),
               retail.basket_pairs(t.order_lines),
               retail.customer_rfm_scores(t.shop_orders)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_payload_rendering_does_not_shuffle(spark, sf001):
    from tillbook.operators import forms
    plan = plan_of(forms.form_payloads(Tables(spark, sf001).personnel))
    assert "Exchange" not in plan


@pytest.fixture
def many_lines(monkeypatch):
    """Makes the lines of a small table count as many."""
    monkeypatch.setattr(retail_source, "FEW_LINES", 0)
    monkeypatch.setattr(retail_source, "PART_LINES", 3000)


def test_many_lines_are_aggregated_in_parts(spark, sf001, many_lines):
    t = Tables(spark, sf001)
    lines = distinct_lines(t.order_lines)
    plan = plan_of(lines)
    assert f", {t.order_lines.count() // 3000}), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, lines.collect()), key=str) == sorted(set(map(tuple, t.order_lines.collect())), key=str)
    # Nothing is aggregated in the tasks that read files.
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_lines_stay_in_parts_that_are_written_directly(spark):
    lines = spark.range(450_000_000).select(
        F.col("id").alias("order_id"), F.lit(1).alias("line_no"), F.lit("P1").alias("product_id"),
        F.lit(1).alias("quantity"), F.lit(1).alias("unit_price"))
    assert f", {retail_source.DIRECT}), REPARTITION_BY_NUM" in plan_of(distinct_lines(lines))


def steps_of_reading(df):
    """What the tasks that read order lines do before they shuffle them, one text for each reading."""
    before_scans = re.split(r"Scan[^\[\n]*\[order_id", plan_of(df))[:-1]
    assert before_scans
    return [text.rpartition("Exchange")[2] for text in before_scans]


# Order, line, product, quantity and price, with a repeat, a return and a line without product.
SOLD = [(1, 1, "P1", 150, "2.00"), (1, 1, "P1", 150, "2.00"), (1, 2, "P2", 1, "9.00"), (2, 1, "P3", 49, "1.00"),
        (2, 2, "P3", -9, "1.00"), (3, 1, None, 500, "1.00")]


def test_units_of_many_lines_are_summed_in_parts(spark, many_lines):
    heavy = sketches.heavy_hitter_products(builders.lines(spark, SOLD))
    assert not any("Aggregate" in steps for steps in steps_of_reading(heavy))
    assert sorted(map(tuple, heavy.collect())) == [("P1", 150), ("P3", 49)]


def test_many_lines_are_priced_in_parts(spark, many_lines):
    clean, quarantine = retail_source.retail_scan(builders.lines(spark, SOLD))
    for df in (clean, quarantine):
        assert not any("Aggregate" in steps for steps in steps_of_reading(df))
    assert sorted((r.order_id, r.line_no, str(r.line_amount)) for r in clean.collect()) == [
        (1, 1, "300.00"), (1, 2, "9.00"), (2, 1, "49.00"), (2, 2, "-9.00")]
    assert list(map(tuple, quarantine.collect())) == [(3, 1, "product_id")]


def test_profit_of_many_lines_is_summed_in_parts(spark, many_lines):
    products = spark.createDataFrame([("P1", "1.00"), ("P2", "1.00"), ("P3", "0.50")], "product_id string, cost string")
    top = retail.top_products(builders.lines(spark, SOLD),
                              products.select("product_id", F.col("cost").cast("decimal(12,2)").alias("unit_cost")))
    assert not any("Aggregate" in steps for steps in steps_of_reading(top))
    assert [(r.rank, r.product_id, str(r.profit)) for r in top.orderBy("rank").collect()] == [
        (1, "P1", "150.00"), (2, "P3", "20.00"), (3, "P2", "8.00")]


def test_pairs_of_many_lines_are_counted_in_parts(spark, sf001, many_lines):
    t = Tables(spark, sf001)
    pairs = retail.basket_pairs(t.order_lines)
    assert ", REPARTITION_BY_NUM" in plan_of(pairs)
    bought = {}
    for order, product in t.order_lines.where("product_id IS NOT NULL").select("order_id", "product_id").collect():
        bought.setdefault(order, set()).add(product)
    counts = Counter(pair for products in bought.values() for pair in combinations(sorted(products), 2))
    assert {(a, b): n for a, b, n in pairs.collect()} == {pair: n for pair, n in counts.items() if n >= 2}


def test_pairs_suggestions_and_invoices_of_many_lines(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)

    def reports():
        return [sorted(map(tuple, df.collect()), key=str) for df in (
            retail.basket_pairs(t.order_lines), suggestions.product_suggestions(t.shop_orders, t.order_lines, t.products),
            paperwork.order_invoices(t.shop_orders, t.order_lines, t.products, t.shop_customers))]

    few = reports()
    monkeypatch.setattr(retail_source, "FEW_LINES", 0)
    monkeypatch.setattr(retail_source, "PART_LINES", 3000)
    assert reports() == few and all(few)


def without_broadcasts(spark, report):
    """The plan of ``report()`` when no table is small enough to be sent to all tasks."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        return plan_of(report())
    finally:
        spark.conf.set(name, before)


def test_lines_of_invoices_are_shuffled_by_order_once(spark, sf001, many_lines):
    t = Tables(spark, sf001)
    plan = plan_of(paperwork.order_invoices(t.shop_orders, t.order_lines, t.products, t.shop_customers))
    # One for the lines and one for the versions of orders.
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_oncall_people_are_not_gathered_by_weekday(spark, sf001):
    t = Tables(spark, sf001)
    roster = spark.createDataFrame([("Ann", "Mon")], "name string, weekday string")
    attendance = t.punches.select("name", F.to_date("work_date").alias("work_date"))
    assert "hashpartitioning(weekday#" not in without_broadcasts(spark, lambda: workforce.oncall_absent_days(roster, attendance))
