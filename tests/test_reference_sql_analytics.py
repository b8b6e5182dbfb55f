"""Analytics jobs against their reference SQL in DuckDB."""

import pytest

from emporium.plans import customers, payments, sales
from emporium.testing import compare_with_sql, duckdb_over

CASES = [
    ("daily_revenue_running_total", sales.daily_revenue_running_total_job, sales.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    ("holiday_season_uplift", sales.holiday_season_uplift_job, sales.HOLIDAY_SEASON_UPLIFT_SQL),
    ("weekend_vs_weekday_sales", sales.weekend_vs_weekday_sales_job, sales.WEEKEND_VS_WEEKDAY_SALES_SQL),
    ("category_monthly_sales", sales.category_monthly_sales_job, sales.CATEGORY_MONTHLY_SALES_SQL),
    ("basket_size_distribution", sales.basket_size_distribution_job, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    ("product_pair_affinity", sales.product_pair_affinity_job, sales.PRODUCT_PAIR_AFFINITY_SQL),
    ("top_sellers_by_category", sales.top_sellers_by_category_job, sales.TOP_SELLERS_BY_CATEGORY_SQL),
    ("seller_state_revenue", sales.seller_state_revenue_job, sales.SELLER_STATE_REVENUE_SQL),
    ("freight_share_by_state", sales.freight_share_by_state_job, sales.FREIGHT_SHARE_BY_STATE_SQL),
    ("repeat_customers", customers.repeat_customers_job, customers.REPEAT_CUSTOMERS_SQL),
    ("cohort_retention", customers.cohort_retention_job, customers.COHORT_RETENTION_SQL),
    ("rfm_segments", customers.rfm_segments_job, customers.RFM_SEGMENTS_SQL),
    ("payment_mix_monthly", payments.payment_mix_monthly_job, payments.PAYMENT_MIX_MONTHLY_SQL),
    ("installment_profile", payments.installment_profile_job, payments.INSTALLMENT_PROFILE_SQL),
    ("payment_reconciliation", payments.payment_reconciliation_job, payments.PAYMENT_RECONCILIATION_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_match_reference_sql(spark, sample, name, job, sql):
    folder, con = sample
    ok, msg = compare_with_sql(job(spark, folder), con, sql, digits=9)
    assert ok, f"{name}: {msg}"
