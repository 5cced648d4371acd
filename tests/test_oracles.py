"""Every query with a SQL statement of its result agrees with DuckDB on the shared tables."""

import os

import pytest

from compare import compare_rows, duck_rows
from registry import query_functions
from tillbook.oracles import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, name):
    df = query_functions()[name](spark, sf001)
    cols, rows = duck_rows(ORACLE_SQL[name], sf001)
    assert compare_rows(df.columns, df.collect(), cols, rows) is None


ODD = ["i9_form_run", "form_payloads", "attendance_scan", "order_total_check", "salary_raise",
       "payroll_raise_run", "basket_pairs", "customer_rfm_scores", "revenue_rollup",
       "oncall_absent_days", "share_duplicate_content", "daily_product_units_stream",
       "pending_balance_stream", "employee_master_upsert", "receivables_history", "refund_reconcile",
       "forecast_backtest", "schedule_adherence", "employee_directory", "form_completeness_check",
       "monthly_cash_flow", "order_invoices", "restock_orders", "product_suggestions"]
