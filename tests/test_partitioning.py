"""Results do not depend on how the input is partitioned or how many shuffle partitions run."""

import pytest

from ledgerlake.plans import cardbank, feeds, marketplace, migration

from oracle import normalised

JOBS = [
    cardbank.run_card_running_balance,
    cardbank.run_customer_spend_rank_by_state,
    cardbank.run_top_transactions_per_branch,
    cardbank.run_top_branches_by_value,
    marketplace.run_plans_per_issuer_top,
    migration.run_customer_version_history,
    feeds.run_feed_line_accounting,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__.removeprefix("run_") for j in JOBS])
def test_same_result_for_any_partition_count(spark, odd, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7", "31"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(normalised([tuple(r) for r in job(spark, odd).collect()]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
