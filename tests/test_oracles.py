"""Each query with a SQL statement of its result gives the same rows as that SQL on DuckDB."""

import pytest

from ledgerlake.plans import cardbank, customers, feeds, marketplace, migration, plan_market

from oracle import assert_matches_sql

CASES = [
    (cardbank.run_transactions_by_type, cardbank.TRANSACTIONS_BY_TYPE_SQL),
    (cardbank.run_transactions_by_branch_state, cardbank.TRANSACTIONS_BY_BRANCH_STATE_SQL),
    (cardbank.run_monthly_branch_totals, cardbank.MONTHLY_BRANCH_TOTALS_SQL),
    (cardbank.run_customer_monthly_bill, cardbank.CUSTOMER_MONTHLY_BILL_SQL),
    (cardbank.run_top_transactions_per_branch, cardbank.TOP_TRANSACTIONS_PER_BRANCH_SQL),
    (cardbank.run_top_branches_by_value, cardbank.TOP_BRANCHES_BY_VALUE_SQL),
    (cardbank.run_customer_spend_rank_by_state, cardbank.CUSTOMER_SPEND_RANK_BY_STATE_SQL),
    (cardbank.run_card_running_balance, cardbank.CARD_RUNNING_BALANCE_SQL),
    (cardbank.run_branch_month_over_month, cardbank.BRANCH_MONTH_OVER_MONTH_SQL),
    (cardbank.run_customers_by_state, cardbank.CUSTOMERS_BY_STATE_SQL),
    (cardbank.run_card_spend_by_type_and_state, cardbank.CARD_SPEND_BY_TYPE_AND_STATE_SQL),
    (cardbank.run_branch_daily_peaks, cardbank.BRANCH_DAILY_PEAKS_SQL),
    (feeds.run_feed_lines_delivered_once, feeds.FEED_LINES_DELIVERED_ONCE_SQL),
    (feeds.run_publish_feed_topics, feeds.PUBLISH_FEED_TOPICS_SQL),
    (feeds.run_feed_file_layouts, feeds.FEED_FILE_LAYOUTS_SQL),
    (feeds.run_feed_header_drift, feeds.FEED_HEADER_DRIFT_SQL),
    (marketplace.run_service_areas_by_state, marketplace.SERVICE_AREAS_BY_STATE_SQL),
    (marketplace.run_counties_by_source, marketplace.COUNTIES_BY_SOURCE_SQL),
    (marketplace.run_counties_per_state, marketplace.COUNTIES_PER_STATE_SQL),
    (marketplace.run_service_area_zip_counts, marketplace.SERVICE_AREA_ZIP_COUNTS_SQL),
    (marketplace.run_benefits_by_state, marketplace.BENEFITS_BY_STATE_SQL),
    (marketplace.run_benefit_plans_by_state, marketplace.BENEFIT_PLANS_BY_STATE_SQL),
    (marketplace.run_benefit_coverage_rate_by_state, marketplace.BENEFIT_COVERAGE_RATE_BY_STATE_SQL),
    (marketplace.run_plans_per_issuer_top, marketplace.PLANS_PER_ISSUER_TOP_SQL),
    (marketplace.run_benefit_issuers_without_service_area, marketplace.BENEFIT_ISSUERS_WITHOUT_SERVICE_AREA_SQL),
    (marketplace.run_smoker_rate_by_region, marketplace.SMOKER_RATE_BY_REGION_SQL),
    (marketplace.run_rows_by_region, marketplace.ROWS_BY_REGION_SQL),
    (marketplace.run_smoker_ratio_aligned, marketplace.SMOKER_RATIO_ALIGNED_SQL),
    (marketplace.run_smoker_rate_by_region_and_sex, marketplace.SMOKER_RATE_BY_REGION_AND_SEX_SQL),
    (marketplace.run_top_smoker_region, marketplace.TOP_SMOKER_REGION_SQL),
    (marketplace.run_smoking_mothers, marketplace.SMOKING_MOTHERS_SQL),
    (marketplace.run_insurance_charges_by_smoker_region, marketplace.INSURANCE_CHARGES_BY_SMOKER_REGION_SQL),
    (marketplace.run_conform_insurance_types, marketplace.CONFORM_INSURANCE_TYPES_SQL),
    (migration.run_migrate_branch, migration.CLEAN_BRANCH_SQL),
    (migration.run_migrate_creditcard, migration.CLEAN_CARD_TXN_SQL),
    (migration.run_migrate_customer, migration.CLEAN_CUSTOMER_SQL),
    (migration.run_migrate_creditcard_incremental, migration.CLEAN_CARD_TXN_SQL),
    (customers.run_upsert_customer_latest, customers.UPSERT_CUSTOMER_LATEST_SQL),
    (customers.run_retire_closed_customers, customers.RETIRE_CLOSED_CUSTOMERS_SQL),
    (customers.run_enrich_transactions_as_of, customers.TRANSACTIONS_AS_OF_SQL),
    (marketplace.run_conform_benefit_costs, marketplace.CONFORM_BENEFIT_COSTS_SQL),
    (marketplace.run_compare_service_area_loads, marketplace.COMPARE_SERVICE_AREA_LOADS_SQL),
    (migration.run_customer_version_history, migration.CUSTOMER_VERSION_HISTORY_SQL),
    (migration.run_quarantine_invalid_card_dates, migration.QUARANTINE_INVALID_CARD_DATES_SQL),
    (migration.run_card_reference_check, migration.CARD_REFERENCE_CHECK_SQL),
    (migration.run_enrich_transactions, migration.ENRICH_TRANSACTIONS_SQL),
    (feeds.run_audit_feed_fetches, feeds.AUDIT_FEED_FETCHES_SQL),
    (plan_market.run_plan_benefit_coverage_gaps, plan_market.PLAN_BENEFIT_COVERAGE_GAPS_SQL),
    (plan_market.run_plan_benefit_changes, plan_market.PLAN_BENEFIT_CHANGES_SQL),
    (plan_market.run_plan_successors, plan_market.PLAN_SUCCESSORS_SQL),
    (plan_market.run_plan_choice_by_county, plan_market.PLAN_CHOICE_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_its_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, base), base, sql)


def test_chart_series_order(spark, sf001):
    df = marketplace.run_service_area_chart_series(spark, sf001)
    assert_matches_sql(df, sf001, marketplace.SERVICE_AREA_CHART_SERIES_SQL, ordered=True)
