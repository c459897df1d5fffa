"""Approximate aggregates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import approx
from ledgerlake.sources.tables import read_table


def within(estimate, exact):
    return abs(estimate - exact) <= (0.05 * exact if exact >= 100 else 5)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_estimates(spark, request, folder):
    base = request.getfixturevalue(folder)
    b = read_table(spark, base, "benefits_cost_sharing")
    exact = {r[0]: r[1] for r in b.where("StateCode IS NOT NULL").groupBy("StateCode").agg(
        F.count_distinct(F.when(F.col("PlanId") != "", F.col("PlanId")))).collect()}
    est = {r[0]: r[1] for r in approx.run_approx_distinct_plans_by_state(spark, base).collect()}
    assert est.keys() == exact.keys() and all(within(est[k], exact[k]) for k in exact)
    areas = read_table(spark, base, "service_area").where("SourceName IS NOT NULL")
    exact = {r[0]: r[1] for r in areas.groupBy("SourceName").agg(F.count_distinct(F.when(F.col("County") != "", F.col("County")))).collect()}
    est = {r[0]: r[1] for r in approx.run_approx_distinct_counties_by_source(spark, base).collect()}
    assert est.keys() == exact.keys() and all(within(est[k], exact[k]) for k in exact)
    t = read_table(spark, base, "cdw_sapp_creditcard")
    exact = {r[0]: r[1] for r in t.where("BRANCH_CODE IS NOT NULL").groupBy("BRANCH_CODE").agg(F.count_distinct("CUST_SSN")).collect()}
    est = {r[0]: r[1] for r in approx.run_approx_distinct_customers_by_branch(spark, base).collect()}
    assert est.keys() == exact.keys() and all(within(est[k], exact[k]) for k in exact)


def test_quantiles_are_group_values_at_the_right_rank(spark, sf001):
    txn = read_table(spark, sf001, "cdw_sapp_creditcard")
    values = {}
    for r in txn.where("TANSACTION_TYPE IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL").select("TANSACTION_TYPE", "TRANSACTION_VALUE").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.run_approx_transaction_value_quantiles(spark, sf001).collect():
        vs = sorted(values[r["TRANSACTION_TYPE"]])
        n = len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters(spark, odd):
    b = read_table(spark, odd, "benefits_cost_sharing").where("IssuerId IS NOT NULL")
    n = b.count()
    counts = {r[0]: r[1] for r in b.groupBy("IssuerId").count().collect()}
    got = {r[0]: r[1] for r in approx.run_approx_top_issuers(spark, odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= got.keys()
    assert all(counts[k] >= 0.04 * n and abs(v - counts[k]) <= 0.01 * n for k, v in got.items())


def test_plan_growth_from_stored_days(spark, sf001, tmp_path):
    benefits = read_table(spark, sf001, "benefits_cost_sharing")
    day = F.left("ImportDate", F.lit(10))
    days = [r[0] for r in benefits.select(day).distinct().collect() if r[0]]
    days.sort(reverse=True)
    for some in [*(days[i::4] for i in range(4)), days[:3]]:  # in any order, and three days again
        approx.add_plan_days(benefits.where(day.isin(some)), str(tmp_path))
    got = {(r.StateCode, r.import_day): (r.documents, r.plans_so_far) for r in approx.plan_growth(spark, str(tmp_path)).collect()}
    rows = benefits.where("StateCode <> '' and PlanId <> '' and ImportDate <> ''").select("StateCode", day.alias("day"), "PlanId").collect()
    plans, documents, want = {}, {}, {}
    for r in sorted(rows, key=lambda r: r.day):
        plans.setdefault(r.StateCode, set()).add(r.PlanId)
        documents[r.StateCode, r.day] = documents.get((r.StateCode, r.day), 0) + 1
        want[r.StateCode, r.day] = len(plans[r.StateCode])
    assert set(got) == set(want)
    assert all(n == documents[key] and within(estimate, want[key]) for key, (n, estimate) in got.items())
