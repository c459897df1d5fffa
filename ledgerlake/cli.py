"""Command line: run one job over a folder of tables.

    python -m ledgerlake --list
    python -m ledgerlake smoker_rate_by_region /data/tables
    spark-submit -m ledgerlake ingest_all_feeds /data/tables --store /data/collections

The result is shown (``--show N`` rows) or written as Parquet (``--out PATH``).
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlake.plans import approx, cardbank, charges, customers, feeds, marketplace, migration, pseudonyms
from ledgerlake.streaming import feed_stream

JOBS = {
    # card bank reports
    "transactions_by_type": (cardbank.run_transactions_by_type, "Per transaction type: transactions and total value."),
    "transactions_by_branch_state": (cardbank.run_transactions_by_branch_state, "Per branch state: transactions and total value."),
    "monthly_branch_totals": (cardbank.run_monthly_branch_totals, "Per branch and calendar month: transactions and total value."),
    "customer_monthly_bill": (cardbank.run_customer_monthly_bill, "Per card and calendar month: transactions and amount billed."),
    "customer_transactions_in_range": (cardbank.run_customer_transactions_in_range, "One customer's transactions between two dates, newest first."),
    "top_transactions_per_branch": (cardbank.run_top_transactions_per_branch, "Each branch's three largest transactions, ties kept."),
    "top_branches_by_value": (cardbank.run_top_branches_by_value, "The ten branches with the greatest total value, ties kept."),
    "customer_spend_rank_by_state": (cardbank.run_customer_spend_rank_by_state, "Customers ranked by spend within their current state."),
    "card_running_balance": (cardbank.run_card_running_balance, "Per card, the running total in date order."),
    "branch_month_over_month": (cardbank.run_branch_month_over_month, "Monthly branch totals beside the previous month's and the change."),
    "customers_by_state": (cardbank.run_customers_by_state, "Customers per current state."),
    "card_spend_by_type_and_state": (cardbank.run_card_spend_by_type_and_state, "Per current customer state and transaction type: transactions and total."),
    "branch_daily_peaks": (cardbank.run_branch_daily_peaks, "Per branch, the day(s) with the greatest total value."),
    # migration
    "migrate_branch": (migration.run_migrate_branch, "Copy branches to their collection: default ZIP, punctuated phone."),
    "migrate_creditcard": (migration.run_migrate_creditcard, "Copy transactions: ddMMyyyy time key, corrected type column name."),
    "migrate_customer": (migration.run_migrate_customer, "Copy customers: recased names, joined street, punctuated phone."),
    "migrate_all_tables": (migration.run_migrate_all_tables, "Run the three migrations under one load id; rows written per table."),
    "upsert_customer_latest": (customers.run_upsert_customer_latest, "Merge customer versions into the current-customer collection by SSN."),
    "retire_closed_customers": (customers.run_retire_closed_customers, "The same with account closures: customers who left are removed."),
    "pseudonymise_bank_tables": (pseudonyms.run_pseudonymise_bank_tables, "Copies of transactions and customers with tokens for SSNs and cards."),
    "link_acquired_customers": (customers.run_link_acquired_customers, "Customers of a bank taken over who bank here already."),
    "enrich_transactions_as_of": (customers.run_enrich_transactions_as_of, "Transactions with the customer's address of that day."),
    "customer_version_history": (migration.run_customer_version_history, "Every customer version with its validity interval."),
    "migrate_creditcard_incremental": (migration.run_migrate_creditcard_incremental, "Append transactions above the committed high-water mark."),
    "quarantine_invalid_card_dates": (migration.run_quarantine_invalid_card_dates, "Set aside transactions whose parts form no real date."),
    "card_reference_check": (migration.run_card_reference_check, "Transactions with an unknown customer, branch or card."),
    "enrich_transactions": (migration.run_enrich_transactions, "Transactions with branch state and the customer's current state and ZIP."),
    # feeds
    "feed_file_layouts": (feeds.run_feed_file_layouts, "Each fetched file's dataset, topic, delimiter and columns."),
    "feed_line_accounting": (feeds.run_feed_line_accounting, "Per file: delivered, distinct, header, accepted and rejected lines."),
    "feed_reject_summary": (feeds.run_feed_reject_summary, "Rejected feed lines per dataset and reason."),
    "feed_lines_delivered_once": (feeds.run_feed_lines_delivered_once, "One row per fetched line with first arrival and delivery count."),
    "feed_header_drift": (feeds.run_feed_header_drift, "Per dataset, each distinct header layout and how many files carry it."),
    "repair_quoted_commas": (feeds.run_repair_quoted_commas, "Comma lines with commas inside quoted fields made spaces."),
    "publish_feed_topics": (feeds.run_publish_feed_topics, "Publish distinct data lines to topics named after their files."),
    "ingest_service_area": (feeds.run_ingest_service_area, "Load ServiceArea files into their collection."),
    "ingest_benefits_cost_sharing": (feeds.run_ingest_benefits_cost_sharing, "Load the BenefitsCostSharing parts, united by column name."),
    "ingest_insurance": (feeds.run_ingest_insurance, "Load insurance files into their collection."),
    "ingest_network": (feeds.run_ingest_network, "Load Network files into their collection."),
    "ingest_plan_attributes": (feeds.run_ingest_plan_attributes, "Load PlanAttributes files into their collection."),
    "collect_feed_documents": (feeds.run_collect_feed_documents, "Load every file, whatever its header, as documents."),
    "ingest_all_feeds": (feeds.run_ingest_all_feeds, "Load every fetched file; accepted and rejected lines per dataset."),
    "ingest_feeds_stream": (feed_stream.run_ingest_feeds_stream, "Checkpointed streaming ingest; accepted and rejected per dataset."),
    "stream_insurance_smoker_rate": (feed_stream.run_stream_insurance_smoker_rate, "Streaming regional smoking rate over ingested lines."),
    "stream_benefits_by_state": (feed_stream.run_stream_benefits_by_state, "Streaming per-state benefit row counts."),
    "stream_feed_arrivals": (feed_stream.run_stream_feed_arrivals, "Per dataset and hour: new lines and redeliveries."),
    # marketplace reports
    "service_areas_by_state": (marketplace.run_service_areas_by_state, "Per state, rows with a service area name, source name and year."),
    "counties_by_source": (marketplace.run_counties_by_source, "Per source name, rows that carry a county."),
    "counties_per_state": (marketplace.run_counties_per_state, "Per state, distinct counties covered."),
    "service_area_zip_counts": (marketplace.run_service_area_zip_counts, "Per state, distinct ZIP codes named in service areas."),
    "service_area_chart_series": (marketplace.run_service_area_chart_series, "Long-form data of the service-area chart, in chart order."),
    "benefits_by_state": (marketplace.run_benefits_by_state, "Per state, benefit rows with a benefit name."),
    "benefit_plans_by_state": (marketplace.run_benefit_plans_by_state, "Per state, distinct benefit plans."),
    "benefit_coverage_rate_by_state": (marketplace.run_benefit_coverage_rate_by_state, "Per state, the share of benefit rows marked covered."),
    "plans_per_issuer_top": (marketplace.run_plans_per_issuer_top, "The ten issuers with the most distinct plans, ties kept."),
    "benefit_issuers_without_service_area": (marketplace.run_benefit_issuers_without_service_area, "Issuer, state and year with benefits but no service area."),
    "smoker_rate_by_region": (marketplace.run_smoker_rate_by_region, "Per region, the share of insured rows that are smokers."),
    "rows_by_region": (marketplace.run_rows_by_region, "Per region, all rows and smoker rows."),
    "smoker_ratio_aligned": (marketplace.run_smoker_ratio_aligned, "Per region, smokers over rows, NULL where there are no smokers."),
    "smoker_rate_by_region_and_sex": (marketplace.run_smoker_rate_by_region_and_sex, "Per region and sex, the smoking rate."),
    "top_smoker_region": (marketplace.run_top_smoker_region, "The region(s) with the highest smoking rate."),
    "smoking_mothers": (marketplace.run_smoking_mothers, "How many insured mothers smoke."),
    "insurance_charges_by_smoker_region": (marketplace.run_insurance_charges_by_smoker_region, "Per region and smoker value: rows and mean, least and greatest charges."),
    "plan_growth_by_state": (approx.run_plan_growth_by_state, "Plans per state up to each import day, from stored sketches."),
    "conform_benefit_costs": (marketplace.run_conform_benefit_costs, "Benefit rows with typed cost sharing; unreadable rows set aside."),
    "compare_service_area_loads": (marketplace.run_compare_service_area_loads, "Service areas that came, went or changed between two loads."),
    "predict_insurance_charges": (charges.run_predict_insurance_charges, "Insured people with the charges to expect for them."),
    "conform_insurance_types": (marketplace.run_conform_insurance_types, "Typed insurance rows; unreadable rows set aside."),
    # approximate
    "approx_distinct_plans_by_state": (approx.run_approx_distinct_plans_by_state, "Estimated distinct plans per state."),
    "approx_distinct_counties_by_source": (approx.run_approx_distinct_counties_by_source, "Estimated distinct counties per source."),
    "approx_distinct_customers_by_branch": (approx.run_approx_distinct_customers_by_branch, "Estimated distinct customers per branch."),
    "approx_transaction_value_quantiles": (approx.run_approx_transaction_value_quantiles, "Estimated median, 90th and 99th percentile value per type."),
    "approx_top_issuers": (approx.run_approx_top_issuers, "Issuers holding at least 5% of benefit rows."),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description="Run one ledgerlake job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the source tables, or the bank database's jdbc: URL")
    parser.add_argument("--list", action="store_true", help="list the jobs and what they do")
    parser.add_argument("--store", help="collection store for jobs that write (default: under spark.checkpoint.dir)")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, (_, purpose) in JOBS.items():
            print(f"{name:40s} {purpose}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job from --list and the tables folder")
    from ledgerlake.session import build_session, configure_for_input, folder_bytes

    job, _ = JOBS[args.job]
    spark = build_session()
    # Size scan splits and shuffle partitions to the input before planning the job.
    if not args.tables.startswith("jdbc:"):
        configure_for_input(spark, folder_bytes(spark, args.tables))
    kwargs = {}
    if args.store:
        params = inspect.signature(job).parameters
        kwargs["log" if "log" in params else "store"] = args.store
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
