"""Retail jobs on rows built here, and the bounds of the approximate ones on the shared tables."""

import math
from collections import Counter
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from builders import lines, orders
from tillbook.operators import retail, sketches
from tillbook.operators.common import ntile_of, sorted_positions
from tillbook.sources.tables import Tables


def test_basket_pairs_big_order_matches_brute_force(spark):
    # One order with 150 products (spread over several blocks), small orders and repeats.
    rows = [(1, i, f"P{i:03d}", 1, "1.00") for i in range(150)]
    rows += [(2, 1, "P001", 1, "1.00"), (2, 2, "P002", 1, "1.00"), (2, 3, "P002", 1, "1.00"),
             (3, 1, "P001", 1, "1.00"), (3, 2, "P149", 1, "1.00"), (3, 2, "P149", 1, "1.00"),
             (4, 1, None, 1, "1.00"), (4, 2, "P001", 1, "1.00")]
    df = lines(spark, rows)
    got = {(r.product_a, r.product_b): r.n_orders
           for r in retail.basket_pairs(df, block_size=16).collect()}
    per_order = {}
    for o, n, p, q, u in set(rows):
        if p is not None:
            per_order.setdefault(o, set()).add(p)
    c = Counter(pair for ps in per_order.values() for pair in combinations(sorted(ps), 2))
    assert got == {k: v for k, v in c.items() if v >= 2}


def test_sorted_positions_and_ntile(spark):
    data = [(i, (i * 7919) % 23) for i in range(1, 58)]
    df = spark.createDataFrame(data, "id long, v long")
    pos = sorted_positions(df, [F.col("v").asc(), F.col("id").asc()], num_partitions=5)
    expected = [i for i, _ in sorted(data, key=lambda t: (t[1], t[0]))]
    got = pos.orderBy("pos").collect()
    assert [r.id for r in got] == expected and [r.pos for r in got] == list(range(1, 58))
    tiles = pos.select(ntile_of(F.col("pos"), F.lit(57), 5).alias("t")).groupBy("t").count()
    assert sorted((r.t, r["count"]) for r in tiles.collect()) == \
        [(1, 12), (2, 12), (3, 11), (4, 11), (5, 11)]


def test_current_order_wins_regardless_of_arrival(spark):
    o = orders(spark, [(1, 10, "2025-01-01", "PENDING", "5.00", "2025-01-02 00:00:00"),
                       (1, 10, "2025-01-01", " paid", "5.00", "2025-01-05 00:00:00"),
                       (1, 10, "2025-01-01", "PENDING", "5.00", "2025-01-03 00:00:00"),
                       (2, 11, "2025-01-01", "Pending ", None, "2025-01-02 00:00:00"),
                       (2, 11, "2025-01-01", "Pending ", None, "2025-01-02 00:00:00"),
                       (3, None, "2025-01-01", "PENDING", "1.00", "2025-01-02 00:00:00")])
    c = spark.createDataFrame([(10, "Ann"), (11, "Bob"), (12, "Cy")], "customer_id long, name string")
    assert [r.customer_id for r in retail.pending_customers(c, o).collect()] == [11]
    lag = {r.order_id: r.lag_hours for r in retail.payment_lag(o).collect()}
    assert lag == {1: 72.0}


def test_heavy_hitters_bounds(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.product_id: r.est_units for r in sketches.heavy_hitter_products(t.order_lines).collect()}
    exact = (t.order_lines.dropDuplicates(["order_id", "line_no"])
             .filter("product_id IS NOT NULL AND quantity > 0")
             .groupBy("product_id").agg(F.sum("quantity").alias("u")).collect())
    u = sum(r.u for r in exact)
    for r in exact:
        if r.u >= 0.01 * u:
            assert r.product_id in got and abs(got[r.product_id] - r.u) <= 0.001 * u
        if r.u < 0.009 * u:
            assert r.product_id not in got


def _rank_ok(values, q, v):
    s = sorted(values)
    target = math.ceil(q * len(s))
    slack = max(1, 0.01 * len(s))
    return any(abs((i + 1) - target) <= slack for i, x in enumerate(s) if x == v)


def test_approx_quantiles_and_buyers_within_bounds(spark, sf001):
    t = Tables(spark, sf001)
    cur = (t.shop_orders.groupBy("order_id")
           .agg(F.max(F.struct("updated_at", "order_date", "total_amount", "customer_id")).alias("v"))
           .select(F.trunc("v.order_date", "month").alias("month"), "v.total_amount", "v.customer_id")
           .collect())
    by_month = {}
    for r in cur:
        by_month.setdefault(r.month, []).append(r)
    for r in sketches.approx_order_value_quantiles(t.shop_orders).collect():
        vals = [x.total_amount for x in by_month[r.month] if x.total_amount is not None]
        assert r.n == len(vals) and _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90)
    for r in sketches.approx_monthly_buyers(t.shop_orders).collect():
        exact = len({x.customer_id for x in by_month[r.month] if x.customer_id is not None})
        assert abs(r.buyers - exact) <= 0.05 * exact and r.n_orders == len(by_month[r.month])


def test_sorted_positions_form_a_permutation_under_skew(spark):
    # A third of the rows share one value; ties are broken by id.
    n = 20000
    data = [(i, 7 if i % 3 == 0 else (i * 7919) % 1009) for i in range(n)]
    df = spark.createDataFrame(data, "id long, v long")
    pos = sorted_positions(df, [F.col("v").desc(), F.col("id").asc()], num_partitions=16)
    got = [(r.pos, r.id) for r in pos.select("pos", "id").collect()]
    assert sorted(p for p, _ in got) == list(range(1, n + 1))
    expected = [i for i, _ in sorted(data, key=lambda t: (-t[1], t[0]))]
    assert [i for _, i in sorted(got)] == expected


def test_retail_edge_cases(spark):
    # Made-up shop: a tie for third place, an unsold product at its reorder
    # point, an order without lines and a customer with two pending orders.
    from decimal import Decimal
    from tillbook.sources.tables import SCHEMAS
    products = spark.createDataFrame(
        [(p, p, "Coffee", Decimal("2.00"), Decimal("1.00"), None) for p in ["P1", "P2", "P3", "P4", "P5"]],
        SCHEMAS["products"])
    o = orders(spark, [(1, 10, "2025-01-01", "PENDING", "8.00", "2025-01-01 10:00:00"),
                       (2, 10, "2025-01-03", "pending", "6.00", "2025-01-03 10:00:00"),
                       (3, 11, "2025-01-02", "PAID", "9.99", "2025-01-02 10:00:00")])
    li = lines(spark, [(1, 1, "P1", 4, "2.00"), (2, 1, "P2", 3, "2.00"), (2, 2, "P3", 2, "2.00"),
                       (1, 2, "P4", 2, "2.00")])
    stock = spark.createDataFrame([("P5", 5, 5, None), ("P1", 100, 10, None), ("P3", 11, 10, None)],
                                  SCHEMAS["stock_levels"])
    top = [(r.rank, r.product_id) for r in retail.top_products(li, products, 3).collect()]
    assert top == [(1, "P1"), (2, "P2"), (3, "P3")]            # P3 and P4 tie; P3 wins by id
    due = {r.product_id: r.units for r in retail.reorder_forecast(stock, li, o).collect()}
    assert due == {"P5": 0, "P3": 2}                            # 1 x 3 days <= 7 x 2 units
    check = {r.order_id: (float(r.line_total), r.matches) for r in retail.order_total_check(o, li).collect()}
    assert check == {1: (12.0, False), 2: (10.0, False), 3: (0.0, False)}
    c = spark.createDataFrame([(10, "Ann"), (11, "Bo")], "customer_id long, name string")
    assert [r.customer_id for r in retail.pending_customers(c, o).collect()] == [10]


def test_running_totals_match_python(spark):
    from itertools import accumulate
    from tillbook.operators.common import running_totals
    data = [(("hot" if i % 3 == 0 else f"g{i % 17}"), i, (i * 31) % 7 + 1) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v long, w long")
    got = {(r.g, r.v): r.cum for r in
           running_totals(df, [F.col("g"), F.col("v")], "w", num_partitions=9).collect()}
    ordered = sorted(data)
    expected = dict(zip(((g, v) for g, v, _ in ordered), accumulate(w for _, _, w in ordered)))
    assert got == expected
