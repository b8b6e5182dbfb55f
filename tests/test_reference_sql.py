"""Each job against its reference SQL in DuckDB, on the sample tables and on
the copy with nulls, repeated rows and repeated keys."""

import pytest

from emporium.plans import gold, reports, silver
from emporium.testing import compare_with_sql, duckdb_over

CASES = [
    ("silver_orders", silver.silver_orders_job, silver.SILVER_ORDERS_SQL, False),
    ("silver_order_items", silver.silver_order_items_job, silver.SILVER_ORDER_ITEMS_SQL, False),
    ("silver_order_payments", silver.silver_order_payments_job, silver.SILVER_ORDER_PAYMENTS_SQL, False),
    ("silver_order_reviews", silver.silver_order_reviews_job, silver.SILVER_ORDER_REVIEWS_SQL, False),
    ("silver_products", silver.silver_products_job, silver.SILVER_PRODUCTS_SQL, False),
    ("silver_geolocation", silver.silver_geolocation_job, silver.SILVER_GEOLOCATION_SQL, False),
    ("silver_customers", silver.silver_customers_job, silver.SILVER_CUSTOMERS_SQL, False),
    ("silver_sellers", silver.silver_sellers_job, silver.SILVER_SELLERS_SQL, False),
    ("silver_category_names", silver.silver_category_names_job, silver.SILVER_CATEGORY_NAMES_SQL, False),
    ("dim_product", gold.dim_product_job, gold.DIM_PRODUCT_SQL, False),
    ("dim_customer", gold.dim_customer_job, gold.DIM_CUSTOMER_SQL, False),
    ("dim_seller", gold.dim_seller_job, gold.DIM_SELLER_SQL, False),
    ("fact_sales", gold.fact_sales_job, gold.FACT_SALES_SQL, False),
    ("fact_logistics", gold.fact_logistics_job, gold.FACT_LOGISTICS_SQL, False),
    ("monthly_revenue", reports.monthly_revenue_job, reports.MONTHLY_REVENUE_SQL, True),
    ("delivery_sla", reports.delivery_sla_job, reports.DELIVERY_SLA_SQL, False),
    ("top_categories", reports.top_categories_job, reports.TOP_CATEGORIES_SQL, True),
    ("top_categories_english", reports.top_categories_english_job, reports.TOP_CATEGORIES_ENGLISH_SQL, True),
    ("revenue_by_state", reports.revenue_by_state_job, reports.REVENUE_BY_STATE_SQL, True),
    ("weekend_premium", reports.weekend_premium_job, reports.WEEKEND_PREMIUM_SQL, True),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sample, name, job, sql, ordered):
    folder, con = sample
    ok, msg = compare_with_sql(job(spark, folder), con, sql, ordered=ordered)
    assert ok, f"{name}: {msg}"
