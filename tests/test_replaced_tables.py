"""Tables that every run replaces as a whole."""

from ledgerlake.plans import marketplace, migration
from ledgerlake.sources.tables import read_table


def test_history_is_replaced_also_by_an_empty_one(spark, odd, tmp_path):
    customers = read_table(spark, odd, "cdw_sapp_customer")
    history = migration.customer_version_history(customers)
    for _ in range(2):
        kept = migration.replace_table(history, str(tmp_path), "history", customers)
        assert kept.columns == history.columns and kept.count() == history.count() > 0
    none = customers.limit(0)
    assert migration.replace_table(migration.customer_version_history(none), str(tmp_path), "history", none).count() == 0


def test_unreadable_insurance_rows_are_set_aside_with_their_column(spark):
    columns = "age string, sex string, bmi string, children string, smoker string, region string, charges string"
    # Made-up people; all but the first two have one text that is no number.
    rows = [("30", "male", "21.5", "1", "no", "north", "10"), (None, "male", "", "", "no", "north", None)]
    rows += [("x", "male", "1", "1", "no", "north", "1"), ("1", "male", "1", "1.5", "no", "north", "1"), ("1", "male", "1", "1", "no", "north", "1e")]
    typed, set_aside = marketplace.conform_insurance_types(spark.createDataFrame(rows, columns))
    assert sorted(map(tuple, typed.select("age", "bmi", "children", "charges").collect()), key=str) == [(30, 21.5, 1, 10.0), (None, None, None, None)]
    assert sorted(r["bad_column"] for r in set_aside.collect()) == ["age", "charges", "children"]
