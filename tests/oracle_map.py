"""Which reference SQL checks which job."""

from salescope import jobs as J
from salescope.plans import reports as RP
from salescope.plans import rep_analyses as RA
from salescope.plans import distributor_sales as DS
from salescope.plans import feed_analyses as FA
from salescope.plans import growth_analyses as GA
from salescope.plans import order_tables as OT
from salescope.plans import product_analyses as PA
from salescope.plans import trend_analyses as TA

ORACLES = {
    "tier_orders_by_rep": RA.TIER_ORDERS_BY_REP_SQL,
    "rep_order_value": RA.REP_ORDER_VALUE_SQL,
    "rep_region_summary": RA.REP_REGION_SUMMARY_SQL,
    "cancellation_by_region": TA.CANCELLATION_BY_REGION_SQL,
    "reps_above_revenue": RA.REPS_ABOVE_REVENUE_SQL,
    "rep_vs_company": RA.REP_VS_COMPANY_SQL,
    "rep_region_rank": RA.REP_REGION_RANK_SQL,
    "product_category_share": PA.PRODUCT_CATEGORY_SHARE_SQL,
    "monthly_completed_revenue": TA.MONTHLY_COMPLETED_REVENUE_SQL,
    "monthly_growth": TA.MONTHLY_GROWTH_SQL,
    "growth_months_by_year": TA.GROWTH_MONTHS_BY_YEAR_SQL,
    "rep_performance": RA.REP_PERFORMANCE_SQL,
    "product_mix": PA.PRODUCT_MIX_SQL,
    "reps_above_average_order": RA.REPS_ABOVE_AVERAGE_ORDER_SQL,
    "best_month_by_region": TA.BEST_MONTH_BY_REGION_SQL,
    "supplier_performance": PA.SUPPLIER_PERFORMANCE_SQL,
    "executive_summary": RA.EXECUTIVE_SUMMARY_SQL,
    "rep_monthly_growth": RA.REP_MONTHLY_GROWTH_SQL,
    "quota_pacing": RA.QUOTA_PACING_SQL,
    "quota_attainment": RA.QUOTA_ATTAINMENT_SQL,
    "completed_orders_between": TA.COMPLETED_ORDERS_BETWEEN_SQL,
    "product_best_month": PA.PRODUCT_BEST_MONTH_SQL,
    "revenue_drop_alerts": RA.REVENUE_DROP_ALERTS_SQL,
    "top_customers_by_rep": RA.TOP_CUSTOMERS_BY_REP_SQL,
    "region_moving_average": TA.REGION_MOVING_AVERAGE_SQL,
    "supplier_risk": PA.SUPPLIER_RISK_SQL,
    "rep_scorecard": RA.REP_SCORECARD_SQL,
    "second_highest_salary": RA.SECOND_HIGHEST_SALARY_SQL,
    "clean_text_column": J.CLEAN_TEXT_COLUMN_SQL,
    "fix_currency_column": J.FIX_CURRENCY_COLUMN_SQL,
    "fix_percentage_column": J.FIX_PERCENTAGE_COLUMN_SQL,
    "fix_date_column": J.FIX_DATE_COLUMN_SQL,
    "extract_date_parts": J.EXTRACT_DATE_PARTS_SQL,
    "fill_nulls": J.FILL_NULLS_SQL,
    "drop_nulls_in": J.DROP_NULLS_IN_SQL,
    "remove_duplicates": J.REMOVE_DUPLICATES_SQL,
    "flag_outliers_iqr": J.FLAG_OUTLIERS_IQR_SQL,
    "flag_outliers_zscore": J.FLAG_OUTLIERS_ZSCORE_SQL,
    "clean_distributor_orders": J.CLEAN_DISTRIBUTOR_ORDERS_SQL,
    "explore_sales_orders": J.EXPLORE_SALES_ORDERS_SQL,
    "missing_values": J.MISSING_VALUES_SQL,
    "duplicate_count": J.DUPLICATE_COUNT_SQL,
    "numeric_summary": J.NUMERIC_SUMMARY_SQL,
    "categorical_summary": J.CATEGORICAL_SUMMARY_SQL,
    "value_counts": J.VALUE_COUNTS_SQL,
    "cardinality": J.CARDINALITY_SQL,
    "date_range": J.DATE_RANGE_SQL,
    "amount_sanity": J.AMOUNT_SANITY_SQL,
    "join_audit": J.JOIN_AUDIT_SQL,
    "enrich_orders": RP.ENRICH_ORDERS_SQL,
    "company_kpis": RP.COMPANY_KPIS_SQL,
    "rep_summary": RP.REP_SUMMARY_SQL,
    "product_summary": RP.PRODUCT_SUMMARY_SQL,
    "rep_overview": RP.REP_OVERVIEW_SQL,
    "monthly_trend": RP.MONTHLY_TREND_SQL,
    "group_summary": RP.GROUP_SUMMARY_SQL,
    "revenue_concentration": RP.REVENUE_CONCENTRATION_SQL,
    "weekly_sales_report": RP.WEEKLY_SALES_REPORT_SQL,
    "generic_report": RP.GENERIC_REPORT_SQL,
    "dashboard_tables": J.DASHBOARD_TABLES_SQL,
    "stream_fct_sales": J.STREAM_FCT_SALES_SQL,
    "upsert_current_orders": J.UPSERT_CURRENT_ORDERS_SQL,
    "stream_monthly_completed_revenue": J.STREAM_MONTHLY_COMPLETED_REVENUE_SQL,
    "feed_arrival_lag": FA.FEED_ARRIVAL_LAG_SQL,
    "order_status_transitions": FA.ORDER_STATUS_TRANSITIONS_SQL,
    "distributor_sales_by_month": J.DISTRIBUTOR_SALES_BY_MONTH_SQL,
    "snapshot_order_history": OT.ORDER_HISTORY_SQL,
    "current_orders_table": OT.CURRENT_ORDERS_TABLE_SQL,
    "revenue_restatements": FA.REVENUE_RESTATEMENTS_SQL,
    "products_bought_together": PA.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "load_distributor_sales": DS.LOAD_DISTRIBUTOR_SALES_SQL,
    "infer_date_column": DS.INFER_DATE_COLUMN_SQL,
    "report_chart_data": RP.REPORT_CHART_DATA_SQL,
    "explain_revenue_change": GA.EXPLAIN_REVENUE_CHANGE_SQL,
    "recommend_products": GA.RECOMMEND_PRODUCTS_SQL,
}
