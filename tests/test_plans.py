"""Plan shape: native expressions only, pushed filters, one shuffle for a rate."""

from ledgerlake.plans import cardbank, feeds, marketplace, migration
from ledgerlake.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transforms_run_no_python_and_no_shuffle(spark, sf001):
    for table, transform in migration.TRANSFORMS.items():
        text = plan(transform(read_table(spark, sf001, table)))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "Exchange" not in text


def test_feed_parsing_is_native(spark, sf001):
    _, parsed = feeds.parse_feed(read_table(spark, sf001, "feed_lines"))
    text = plan(parsed)
    assert "Python" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_rate_is_one_aggregate_with_one_shuffle(spark, sf001):
    text = plan(marketplace.smoker_rate_by_region(read_table(spark, sf001, "insurance")))
    assert text.count("Exchange hashpartitioning") == 1


def test_lookup_pushes_filter_and_prunes_columns(spark, sf001):
    import datetime as dt

    df = cardbank.customer_transactions_in_range(
        read_table(spark, sf001, "cdw_sapp_creditcard"), "123456789", dt.date(2018, 1, 1), dt.date(2018, 12, 31)
    )
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(CUST_SSN), EqualTo(CUST_SSN,123456789)]" in text
    assert "CREDIT_CARD_NO" not in text.split("ReadSchema")[1].split("\n")[0]


def test_feed_dataset_filter_reaches_scan(spark, sf001):
    rows = feeds.for_dataset(read_table(spark, sf001, "feed_lines"), "ServiceArea")
    assert "StringStartsWith(file_name,ServiceArea)" in plan(rows)


def test_no_report_plans_a_cross_or_nested_loop_join(spark, sf0001):
    from ledgerlake.plans import approx

    jobs = [
        marketplace.run_top_smoker_region, marketplace.run_plans_per_issuer_top, marketplace.run_smoker_ratio_aligned,
        marketplace.run_benefit_issuers_without_service_area, approx.run_approx_top_issuers,
        cardbank.run_top_branches_by_value, cardbank.run_customer_spend_rank_by_state, cardbank.run_card_running_balance,
        cardbank.run_branch_month_over_month, cardbank.run_branch_daily_peaks, feeds.run_feed_line_accounting,
    ]
    for job in jobs:
        text = plan(job(spark, sf0001))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text, job.__name__
