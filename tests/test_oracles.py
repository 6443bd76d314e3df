"""Each report against the DuckDB SQL that states its result, over the same tables.

Runs on the smallest scale and on the copy of the tables with extra NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duck, multiset, table_dir
from shoplake.plans import gold_reports as G
from shoplake.plans import jobs as J
from shoplake.plans import landing_reports as L
from shoplake.plans import raw_reports as R
from shoplake.plans import shopper_reports as P
from shoplake.plans import silver_reports as S

CASES = {
    "table_shape": (R.table_shape, R.TABLE_SHAPE_SQL),
    "column_info": (R.column_info, R.COLUMN_INFO_SQL),
    "null_counts": (R.null_counts, R.NULL_COUNTS_SQL),
    "describe_numeric": (R.describe_numeric, R.DESCRIBE_NUMERIC_SQL),
    "describe_categorical": (R.describe_categorical, R.DESCRIBE_CATEGORICAL_SQL),
    "duplicate_count": (R.duplicate_count, R.DUPLICATE_COUNT_SQL),
    "cleaning_row_counts": (R.cleaning_row_counts, R.CLEANING_ROW_COUNTS_SQL),
    "late_arrivals": (R.late_arrivals, R.LATE_ARRIVALS_SQL),
    "clean_for_analysis": (R.clean_for_analysis, R.CLEAN_FOR_ANALYSIS_SQL),
    "event_type_frequency": (R.event_type_frequency, R.EVENT_TYPE_FREQUENCY_SQL),
    "event_type_share": (R.event_type_share, R.EVENT_TYPE_SHARE_SQL),
    "events_per_day": (R.events_per_day, R.EVENTS_PER_DAY_SQL),
    "events_per_hour": (R.events_per_hour, R.EVENTS_PER_HOUR_SQL),
    "events_per_weekday": (R.events_per_weekday, R.EVENTS_PER_WEEKDAY_SQL),
    "top_brands": (R.top_brands, R.TOP_BRANDS_SQL),
    "top_categories": (R.top_categories, R.TOP_CATEGORIES_SQL),
    "funnel_counts": (R.funnel_counts, R.FUNNEL_COUNTS_SQL),
    "funnel_rates": (R.funnel_rates, R.FUNNEL_RATES_SQL),
    "category_funnel": (R.category_funnel, R.CATEGORY_FUNNEL_SQL),
    "price_quantile": (R.price_quantile, R.PRICE_QUANTILE_SQL),
    "trim_above_quantile": (R.trim_above_quantile, R.TRIM_ABOVE_QUANTILE_SQL),
    "price_histogram": (R.price_histogram, R.PRICE_HISTOGRAM_SQL),
    "price_density": (R.price_density, R.PRICE_DENSITY_SQL),
    "price_box_stats": (R.price_box_stats, R.PRICE_BOX_STATS_SQL),
    "quarantine_bad_rows": (J.quarantine_bad_rows, R.QUARANTINE_BAD_ROWS_SQL),
    "daily_event_mix": (S.daily_event_mix, S.DAILY_EVENT_MIX_SQL),
    "hourly_activity_by_type": (S.hourly_activity_by_type, S.HOURLY_ACTIVITY_BY_TYPE_SQL),
    "daily_funnel": (S.daily_funnel, S.DAILY_FUNNEL_SQL),
    "category_daily_revenue": (S.category_daily_revenue, S.CATEGORY_DAILY_REVENUE_SQL),
    "daily_active_users": (S.daily_active_users, S.DAILY_ACTIVE_USERS_SQL),
    "monthly_product_metrics": (S.monthly_product_metrics, S.MONTHLY_PRODUCT_METRICS_SQL),
    "session_summary": (S.session_summary, S.SESSION_SUMMARY_SQL),
    "session_funnel": (S.session_funnel, S.SESSION_FUNNEL_SQL),
    "user_funnel": (S.user_funnel, S.USER_FUNNEL_SQL),
    "cohort_retention": (S.cohort_retention, S.COHORT_RETENTION_SQL),
    "cohort_revenue": (S.cohort_revenue, S.COHORT_REVENUE_SQL),
    "rfm_segments": (S.rfm_segments, S.RFM_SEGMENTS_SQL),
    "market_basket_pairs": (S.market_basket_pairs, S.MARKET_BASKET_PAIRS_SQL),
    "gold_reconciliation": (S.gold_reconciliation, S.GOLD_RECONCILIATION_SQL),
    "top_products_by_revenue": (G.top_products_by_revenue, G.TOP_PRODUCTS_BY_REVENUE_SQL),
    "brand_revenue_ranking": (G.brand_revenue_ranking, G.BRAND_REVENUE_RANKING_SQL),
    "product_conversion": (G.product_conversion, G.PRODUCT_CONVERSION_SQL),
    "gold_daily_totals": (G.gold_daily_totals, G.GOLD_DAILY_TOTALS_SQL),
    "bronze_to_silver": (J.bronze_to_silver, J.BRONZE_TO_SILVER_SQL),
    "silver_to_gold": (J.silver_to_gold, J.SILVER_TO_GOLD_SQL),
    "run_for_date": (J.run_for_date, J.RUN_FOR_DATE_SQL),
    "gold_backfill": (J.gold_backfill, J.GOLD_BACKFILL_SQL),
    "serving_export": (J.serving_export, J.SERVING_EXPORT_SQL),
    "serving_scan": (J.serving_scan, J.SERVING_EXPORT_SQL),
    "landing_csv_scan": (L.landing_csv_scan, L.LANDING_CSV_SCAN_SQL),
    "landing_file_report": (L.landing_file_report, L.LANDING_FILE_REPORT_SQL),
    "layer_audit": (J.layer_audit, J.LAYER_AUDIT_SQL),
    "landing_quarantine": (L.landing_quarantine, L.LANDING_QUARANTINE_SQL),
    "cart_abandonment": (S.cart_abandonment, S.CART_ABANDONMENT_SQL),
    "hourly_funnel": (S.hourly_funnel, S.HOURLY_FUNNEL_SQL),
    "sessions_by_length": (S.sessions_by_length, S.SESSIONS_BY_LENGTH_SQL),
    "product_catalog": (P.product_catalog, P.PRODUCT_CATALOG_SQL),
    "category_tree_totals": (P.category_tree_totals, P.CATEGORY_TREE_TOTALS_SQL),
    "price_history": (P.price_history, P.PRICE_HISTORY_SQL),
    "ordered_funnel": (P.ordered_funnel, P.ORDERED_FUNNEL_SQL),
    "purchase_attribution": (P.purchase_attribution, P.PURCHASE_ATTRIBUTION_SQL),
    "customer_profile": (P.customer_profile, P.CUSTOMER_PROFILE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = table_dir(request.param)
    con = duck(folder)
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_its_sql(spark, tables, name):
    folder, con = tables
    fn, sql = CASES[name]
    df = fn(spark, folder)
    got = df.collect()
    rel = con.sql(sql)
    expected = rel.fetchall()
    assert df.columns == rel.columns
    assert len(got) == len(expected)
    assert multiset(got) == multiset(expected)
