"""Cleaning expressions on hand-written edge cases, including NULLs."""


from ledgerlake.functions import cleaning as c


def one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_default_zip(spark):
    assert one(spark, c.default_zip("z"), [(None,), ("02134",), ("2134",)], "z string") == ["999999", "02134", "2134"]
    assert one(spark, c.default_zip("z"), [(2134,), (None,)], "z int") == ["2134", "999999"]


def test_format_phone10(spark):
    rows = [("2025550147",), ("55501",), (None,), ("9255984",)]
    assert one(spark, c.format_phone10("p"), rows, "p string") == ["(202)-555-0147", "(555)-01-", None, "(925)-598-4"]


def test_format_phone7(spark):
    rows = [("5550147",), ("2025550147",), (None,)]
    assert one(spark, c.format_phone7("p"), rows, "p string") == ["555-0147", "202-5550", None]


def test_date_key(spark):
    rows = [(4, 2, 2018), (30, 2, 2018), (123, 2, 2018), (4, 2, None), (0, 3, 2018), (31, 4, 2018)]
    got = one(spark, c.date_key("d", "m", "y"), rows, "d int, m int, y int")
    assert got == ["04022018", "30022018", "12022018", None, "00032018", "31042018"]


def test_title_and_lower_case(spark):
    rows = [("mary-JO",), ("o'NEIL",), ("sam lee",), (" kaLORA ",), ("éLODIE",), (None,)]
    assert one(spark, c.title_case("n"), rows, "n string") == ["Mary-jo", "O'neil", "Sam Lee", " Kalora ", "Élodie", None]
    assert one(spark, c.lower_case("n"), [("LEE",), (None,)], "n string") == ["lee", None]


def test_street_address(spark):
    rows = [("12", "Elm Street"), (None, "Elm Street"), ("3", None)]
    assert one(spark, c.street_address("a", "s"), rows, "a string, s string") == ["12 Elm Street", None, None]


def test_valid_calendar_date(spark):
    rows = [(2018, 2, 28), (2018, 2, 29), (2016, 2, 29), (1900, 2, 29), (2000, 2, 29), (2018, 4, 31),
            (2018, 13, 1), (2018, 1, 0), (None, 1, 1), (2018, None, 1)]
    got = one(spark, c.valid_calendar_date("y", "m", "d"), rows, "y int, m int, d int")
    assert got == [True, False, True, False, True, False, False, False, None, None]
    dates = one(spark, c.calendar_date("y", "m", "d"), rows, "y int, m int, d int")
    assert [d is not None for d in dates] == [True, False, True, False, True, False, False, False, False, False]
