"""Relational queries against their reference SQL (DuckDB) at sf0.01 and on
the odd-rows copy (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from bizlens import entrypoints as E
from bizlens.operators import breakdowns, insights, inventory, kpi, sales, search
from bizlens.sources import store
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (E.revenue_by_period, sales.REVENUE_BY_PERIOD_MONTH_SQL, True),
    (E.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL, True),
    (E.revenue_by_region, sales.REVENUE_BY_REGION_SQL, True),
    (E.revenue_by_channel, sales.REVENUE_BY_CHANNEL_SQL, False),
    (E.product_performance, sales.PRODUCT_PERFORMANCE_SQL, True),
    (E.monthly_sales_summary, sales.MONTHLY_SALES_SUMMARY_SQL, True),
    (E.top_products, sales.TOP_PRODUCTS_SQL, True),
    (E.recent_orders, sales.RECENT_ORDERS_SQL, True),
    (E.filter_domains, sales.FILTER_DOMAINS_SQL, False),
    (E.sales_kpis, sales.SALES_KPIS_SQL, False),
    (E.daily_series, sales.DAILY_SERIES_SQL, False),
    (E.expenses_by_category, breakdowns.EXPENSES_BY_CATEGORY_SQL, True),
    (E.stock_by_category, breakdowns.STOCK_BY_CATEGORY_SQL, False),
    (E.customers_by_region, breakdowns.CUSTOMERS_BY_REGION_SQL, False),
    (E.share_of_total, breakdowns.SHARE_OF_TOTAL_SQL, False),
    (E.gross_margin, kpi.GROSS_MARGIN_SQL, False),
    (E.avg_order_value, kpi.AVG_ORDER_VALUE_SQL, False),
    (E.monthly_growth, kpi.MONTHLY_GROWTH_SQL, False),
    (E.customer_lifetime_value, kpi.CUSTOMER_LIFETIME_VALUE_SQL, False),
    (E.inventory_turnover, kpi.INVENTORY_TURNOVER_SQL, False),
    (E.burn_rate, kpi.BURN_RATE_SQL, False),
    (E.brief_kpi_table, kpi.BRIEF_KPI_TABLE_SQL, True),
    (E.kpi_summary, kpi.KPI_SUMMARY_SQL, False),
    (E.period_delta, kpi.PERIOD_DELTA_SQL, False),
    (E.all_insights, insights.ALL_INSIGHTS_SQL, True),
    (E.executive_kpi_table, insights.EXECUTIVE_KPI_TABLE_SQL, True),
    (E.filter_sales, sales.FILTER_SALES_SQL, False),
    (E.read_table_range, store.READ_TABLE_RANGE_SQL, False),
    (E.table_counts, store.TABLE_COUNTS_SQL, False),
    (E.table_date_range, store.TABLE_DATE_RANGE_SQL, False),
    (E.inventory_alerts, inventory.INVENTORY_ALERTS_SQL, True),
    (E.search_table, search.SEARCH_TABLE_SQL, True),
    (E.low_stock, inventory.LOW_STOCK_SQL, False),
    (E.inventory_status, inventory.INVENTORY_STATUS_SQL, False),
    (E.inventory_attention, inventory.INVENTORY_ATTENTION_SQL, False),
    (E.top_stock, inventory.TOP_STOCK_SQL, True),
    (E.demand_rate, inventory.DEMAND_RATE_SQL, False),
    (E.stockout_risk, inventory.STOCKOUT_RISK_SQL, True),
    (E.restock_plan, inventory.RESTOCK_PLAN_SQL, False),
    (E.inventory_kpis, inventory.INVENTORY_KPIS_SQL, False),
    (E.stock_by_warehouse, inventory.STOCK_BY_WAREHOUSE_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, fn, sql, ordered, folder):
    root = os.path.join(data_root(), folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    assert_same(fn(spark, root), duck(root, sql), ordered=ordered)
