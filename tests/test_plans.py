"""Physical plans: filters and column choices reach the Parquet scans, and no
row-at-a-time Python runs in the jobs."""

import pytest

from etalage.plans import jobs

JOBS = ["monthly_sales", "category_sales", "brand_sales", "search_catalog", "browse_catalog",
        "paginate_catalog", "price_carts", "correlate_payments", "search_orders", "explode_variants"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_row_at_a_time_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.monthly_sales(spark, sf_small))
    assert "GreaterThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<user_id:bigint,total_amount:decimal(10,2),created_at:timestamp>" in plan


def test_catalog_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(jobs.filter_catalog(spark, sf_small))
    assert "PushedFilters: [IsNotNull(active), IsNotNull(category_id), IsNotNull(price), EqualTo(active,true)" in plan


def test_top_k_reports_do_not_sort_everything(spark, sf_small):
    plan = _plan(jobs.top_products(spark, sf_small))
    assert "TakeOrderedAndProject" in plan
