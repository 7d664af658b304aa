"""DuckDB reference queries for the jobs that can be expressed in SQL."""

from tillhouse.commerce import duckdb_sql as commerce_sql
from tillhouse.commerce import jobs as commerce
from tillhouse.models import duckdb_sql as models_sql
from tillhouse.models import jobs as models
from tillhouse.plans import duckdb_sql as plans_sql
from tillhouse.plans import jobs as plans
from tillhouse.quality import duckdb_sql as quality_sql
from tillhouse.quality import jobs as quality
from tillhouse.reports import duckdb_sql as reports_sql
from tillhouse.reports import jobs as reports
from tillhouse.sources import duckdb_sql as sources_sql
from tillhouse.sources import jobs as sources
from tillhouse.streaming import duckdb_sql as streaming_sql
from tillhouse.streaming import jobs as streaming

REFERENCE_SQL_BY_JOB = {
    plans.medallion_build: plans_sql.MODEL_ROW_COUNTS,
    plans.medallion_incremental_run: plans_sql.SCHEDULED_DAILY_SALES,
    plans.medallion_restart: plans_sql.DAILY_SALES_WITH_LINES,
    plans.aggregate_drift_audit: plans_sql.SCHEDULE_DRIFT,
    plans.late_dimension_key_repair: plans_sql.REPAIRED_KEYS,
    sources.landing_retention: sources_sql.RETENTION_REPORT,
    sources.bronze_day_rewrite: sources_sql.REPAIRED_DAYS,
    sources.source_first_page: sources_sql.FIRST_PAGES,
    models.stg_orders: models_sql.STAGED_ORDERS,
    models.stg_order_items: models_sql.STAGED_ORDER_ITEMS,
    models.stg_users: models_sql.STAGED_USERS,
    models.stg_products: models_sql.STAGED_PRODUCTS,
    models.scd_customers_snapshot: models_sql.CUSTOMER_SNAPSHOT,
    models.dim_customers_full_refresh: models_sql.CUSTOMER_DIMENSION,
    models.dim_customers_incremental: models_sql.CUSTOMER_DIMENSION_WITH_ACTIONS,
    models.dim_products: models_sql.PRODUCT_DIMENSION,
    models.dim_date: models_sql.DATE_DIMENSION,
    models.fct_sales_full_refresh: models_sql.SALES_FACT,
    models.fct_sales_incremental: models_sql.HIGH_WATER_MARK_FACT,
    models.fct_sales_late_arrivals: models_sql.SALES_WITH_LAST_RUN,
    models.fct_sales_point_in_time: models_sql.POINT_IN_TIME_SALES,
    models.fct_sales_recategorised: models_sql.RECATEGORISED_SALES,
    models.agg_daily_sales: models_sql.DAILY_SALES,
    models.agg_sales_by_category: models_sql.CATEGORY_SALES,
    models.agg_daily_sales_trailing: models_sql.TRAILING_DAILY_SALES,
    models.agg_sales_by_category_trailing: models_sql.TRAILING_CATEGORY_SALES,
    models.agg_affected_days_refresh: models_sql.DAILY_SALES_WITH_CHANGED_LINES,
    models.orders_upsert: models_sql.CURRENT_ORDERS,
    models.surrogate_keys_composite: models_sql.ORDER_PRODUCT_KEYS,
    models.customer_change_feed: models_sql.CUSTOMER_CHANGES,
    models.scd_products_snapshot: models_sql.PRODUCT_SNAPSHOT,
    quality.dq_bronze_suite: quality_sql.BRONZE_FAILURES,
    quality.dq_silver_suite: quality_sql.SILVER_FAILURES,
    quality.dq_gold_suite: quality_sql.GOLD_FAILURES,
    quality.dq_duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.dq_orphan_references: quality_sql.ORPHAN_REFERENCES,
    quality.dq_positive_amounts: quality_sql.NON_POSITIVE_AMOUNTS,
    quality.dq_fact_violations: quality_sql.FACT_VIOLATIONS,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS,
    quality.late_arrival_audit: quality_sql.LATE_ARRIVALS,
    quality.usd_allocation_residuals: quality_sql.ALLOCATION_RESIDUALS,
    commerce.reprice_order_lines: commerce_sql.REPRICED_LINES,
    commerce.promotion_discounts: commerce_sql.PROMOTION_DISCOUNTS,
    commerce.convert_order_currency: commerce_sql.CONVERTED_ORDERS,
    commerce.order_header_rollup: commerce_sql.RECONCILED_HEADERS,
    commerce.expected_daily_volume: commerce_sql.VOLUME_AGAINST_CALENDAR,
    commerce.customer_segments: commerce_sql.CUSTOMER_SEGMENTS,
    commerce.weighted_currency_assignment: commerce_sql.ASSIGNED_CURRENCIES,
    commerce.price_tier_weights: commerce_sql.PRICE_TIERS,
    commerce.order_return_rates: commerce_sql.EXPECTED_RETURNS,
    commerce.segment_stratified_sample: commerce_sql.STRATIFIED_SAMPLE,
    reports.daily_kpi_trends: reports_sql.KPI_TRENDS,
    reports.category_performance_monthly: reports_sql.MONTHLY_CATEGORY_PERFORMANCE,
    reports.star_sales_rollup: reports_sql.SALES_CUBE,
    reports.top_products_per_category: reports_sql.BEST_SELLERS,
    reports.customer_value_scores: reports_sql.RFM_SCORES,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.promotion_lift: reports_sql.PROMOTION_LIFT,
    reports.basket_pairs: reports_sql.BOUGHT_TOGETHER,
    reports.product_review_summary: reports_sql.REVIEW_SUMMARY,
    reports.stock_cover: reports_sql.STOCK_COVER,
    reports.customer_identity_clusters: reports_sql.IDENTITY_CLUSTERS,
    reports.frequent_product_sets: reports_sql.FREQUENT_BUNDLES,
    streaming.stream_fct_sales_upsert: streaming_sql.UPSERTED_FACT,
    streaming.stream_order_line_join: streaming_sql.ORDER_LINE_PAIRS,
    streaming.stream_order_line_join_watermarked: streaming_sql.ORDER_LINE_PAIRS,
    streaming.stream_daily_sales: streaming_sql.DAILY_CURRENCY_SALES,
    streaming.stream_hourly_orders: streaming_sql.HOURLY_ORDERS,
    streaming.stream_line_dedup: streaming_sql.DISTINCT_LINE_DELIVERIES,
    streaming.stream_order_status_changes: streaming_sql.ORDER_STATUS_CHANGES,
    streaming.stream_customer_history: streaming_sql.CUSTOMER_HISTORY,
    streaming.stream_quality_monitor: streaming_sql.LINE_QUALITY_LOG,
}
