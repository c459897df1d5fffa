"""The current-customer collection in any order of events, and addresses of an earlier day."""

import datetime as dt
import random

import pytest

from ledgerlake.plans import charges, customers, marketplace, migration
from ledgerlake.sources.tables import read_table

VERSION = (
    "SSN string, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, APT_NO string, STREET_NAME string, "
    "CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, CUST_ZIP string, CUST_PHONE string, CUST_EMAIL string, LAST_UPDATED timestamp"
)


def version(ssn, city, day):
    # A made-up customer.
    return (ssn, "ANN", None, "LEE", "1", "2", "Oak", city, "NY", "US", "00001", "5551234", "a@b.example", dt.datetime(2018, 1, day))


@pytest.mark.parametrize("seed", range(3))
def test_any_split_of_versions_and_closures_gives_the_same_customers(spark, odd, tmp_path, seed):
    versions, closures = read_table(spark, odd, "cdw_sapp_customer"), read_table(spark, odd, "cdw_sapp_customer_closure")
    want = customers.update_current(str(tmp_path / "whole"), versions, closures)
    parts = [(v, closures.limit(0)) for v in versions.randomSplit([0.3, 0.3, 0.4], seed)]
    parts += [(versions.limit(0), c) for c in closures.randomSplit([0.5, 0.5], seed)]
    random.Random(seed).shuffle(parts)
    for part in [*parts, parts[0]]:  # the first batch comes twice
        got = customers.update_current(str(tmp_path / "split"), *part)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_old_versions_neither_replace_nor_bring_back(spark, tmp_path):
    def merge(rows, closed=()):
        frame = spark.createDataFrame([(1, ssn, dt.datetime(2018, 1, day)) for ssn, day in closed], "CLOSURE_ID long, SSN string, CLOSED_AT timestamp")
        return {(r.SSN, r.CUST_CITY) for r in customers.update_current(str(tmp_path), spark.createDataFrame(rows, VERSION), frame).collect()}

    assert merge([version("a", "New", 9), version("b", "Old", 3)]) == {("a", "New"), ("b", "Old")}
    assert merge([version("a", "Older", 8), version("a", "Same", 9)], [("b", 3), ("c", 5)]) == {("a", "New")}
    left = spark.read.parquet(str(tmp_path / customers.CURRENT)).where("SSN = 'b'").collect()
    assert [(r.FIRST_NAME, r.CUST_CITY, r.LAST_UPDATED.day) for r in left] == [(None, None, 3)]
    assert merge([version("b", "Late", 2), version("c", "Late", 4), (None, *version("x", "No SSN", 1)[1:])]) == {("a", "New")}
    assert merge([version("b", "Back", 4), version("c", "Came", 6)]) == {("a", "New"), ("b", "Back"), ("c", "Came")}


def test_no_customers(spark, odd, tmp_path):
    assert customers.update_current(str(tmp_path), read_table(spark, odd, "cdw_sapp_customer").limit(0)).count() == 0


def test_later_versions_leave_transactions_alone(spark):
    txn = spark.createDataFrame([(i, d, 1, 2018, "a", "Gas", 1.0) for i, d in enumerate([1, 3, 5, 31, 40])], "TRANSACTION_ID long, DAY int, MONTH int, YEAR int, CUST_SSN string, TRANSACTION_TYPE string, TRANSACTION_VALUE double")
    known = [version("a", "First", 3), version("a", "First", 3), version("b", "Other", 1)]
    cities = lambda rows: [r.CUST_CITY for r in customers.transactions_as_of(txn, spark.createDataFrame(rows, VERSION)).orderBy("TRANSACTION_ID").collect()]
    assert cities(known) == [None, "First", "First", "First", None]
    assert cities([*known, version("a", "Second", 5)]) == [None, "First", "Second", "Second", None]


def test_charges_are_expected_better_than_by_their_mean(spark, data_dir):
    rows = charges.run_predict_insurance_charges(spark, f"{data_dir}/sf0.1").collect()
    mean = sum(r.charges for r in rows) / len(rows)
    error, baseline = (sum(abs(r.charges - guess(r)) for r in rows) for guess in (lambda r: r.predicted_charges, lambda r: mean))
    assert len(rows) > 1000 and error < 0.8 * baseline


def test_unreadable_people_are_predicted_from_others(spark):
    # Made-up people; the last rows have texts that are no numbers, or no charges.
    people = [(str(20 + i % 40), "male", "25.5", str(i % 3), "yes" if i % 4 == 0 else "no", "southeast", f"{1000 + 20000 * (i % 4 == 0)}.{i}") for i in range(400)]
    odd_ones = [(None, "", "x", "1e999", "?", None, "5000"), ("9" * 400, None, "-1", "", "yes", "north", "5000.5")]
    unread = [("30", "male", "20", "0", "no", "north", text) for text in (None, "", "-5", "1e3", "5\n", ".5")]
    schema = "age string, sex string, bmi string, children string, smoker string, region string, charges string"
    got = charges.predict_charges(spark.createDataFrame([*people, *odd_ones, *unread], schema)).collect()
    assert len(got) == 402 and all(abs(r.predicted_charges) < 1e6 for r in got)
    # A lone person with absurd charges, twice in the table, doesn't see them in the prediction.
    lone = ("50", "female", "60.0", "9", "no", "southwest", "90000000")
    seen = [r for r in charges.predict_charges(spark.createDataFrame([*people, lone, lone], schema)).collect() if r.sex == "female"]
    assert len({r.predicted_charges for r in seen}) == 1 and all(r.predicted_charges < 100_000 for r in seen)
    assert charges.predict_charges(spark.createDataFrame([lone], schema)).collect()[0].predicted_charges == 0
    assert charges.predict_charges(spark.createDataFrame([], schema)).count() == 0


def test_unreadable_costs_are_set_aside(spark):
    texts = ["$5", "$5.25 after deductible", "No Charge", "No Charge after deductible", "Not Applicable", "", None, "$5x", "5", "No charge", "Not Applicable after deductible", "$5\n"]
    rows = [("2014", "NY", str(i), "b", text, "5%", None, "", None, "u") for i, text in enumerate(texts)] + [("2014", "NY", "limit", "b", "", "", "", "", "1.", "u")]
    names = "BusinessYear StateCode PlanId BenefitName CopayInnTier1 CoinsInnTier1 CopayOutofNet CoinsOutofNet LimitQty LimitUnit".split()
    good, aside = marketplace.conform_benefit_costs(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)))
    got = {r.PlanId: (r.CopayInnTier1, r.CopayInnTier1AfterDeductible) for r in good.collect()}
    assert got == {"0": (5, False), "1": (5.25, True), "2": (0, False), "3": (0, True), "4": (None, None), "5": (None, None), "6": (None, None)}
    assert {r.PlanId: r.bad_column for r in aside.collect()} == {**{str(i): "CopayInnTier1" for i in range(7, 12)}, "limit": "LimitQty"}


def test_written_mark_is_the_greatest_id(spark, sf0001, tmp_path):
    txn = read_table(spark, sf0001, "cdw_sapp_creditcard")
    migration.migrate(txn, "cdw_sapp_creditcard", str(tmp_path), "L")
    assert migration.committed_mark(spark, str(tmp_path)) == txn.agg({"TRANSACTION_ID": "max"}).collect()[0][0]
