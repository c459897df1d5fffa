"""Column expressions that standardise the card bank's relational fields.

All of them are native Spark expressions, so they stay inside whole-stage code generation
and push no Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ZIP code written when the source has none (six digits, so it can never be a real ZIP).
DEFAULT_ZIP = "999999"


def _text(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def default_zip(col: Column | str, default: str = DEFAULT_ZIP) -> Column:
    """The ZIP as text, or ``default`` when it is NULL; a 4-digit ZIP stays 4 digits."""
    return F.coalesce(_text(col), F.lit(default))


def format_phone10(col: Column | str) -> Column:
    """``(AAA)-BBB-CCCC`` from characters 1-3, 4-6 and 7-10, without length checks.

    ``'9255984690'`` gives ``'(925)-598-4690'``; a 7-digit ``'9255984'`` gives
    ``'(925)-598-4'``; NULL stays NULL.
    """
    s = _text(col)
    return F.concat(F.lit("("), F.substring(s, 1, 3), F.lit(")-"), F.substring(s, 4, 3), F.lit("-"), F.substring(s, 7, 4))


def format_phone7(col: Column | str) -> Column:
    """``AAA-BBBB`` from characters 1-3 and 4-7, without checks; NULL stays NULL."""
    s = _text(col)
    return F.concat(F.substring(s, 1, 3), F.lit("-"), F.substring(s, 4, 4))


def date_key(day: Column | str, month: Column | str, year: Column | str) -> Column:
    """``ddMMyyyy`` time key: day and month left-padded (or cut) to 2 characters, then the
    year unpadded. NULL when any part is NULL; the date itself is not validated."""
    return F.concat(F.lpad(_text(day), 2, "0"), F.lpad(_text(month), 2, "0"), _text(year))


def title_case(col: Column | str) -> Column:
    """Upper-case the first character of each space-separated run and lower-case the rest."""
    return F.initcap(_text(col))


def lower_case(col: Column | str) -> Column:
    return F.lower(_text(col))


def street_address(apt: Column | str, street: Column | str) -> Column:
    """Apartment, one space, street; NULL when either part is NULL."""
    return F.concat(_text(apt), F.lit(" "), _text(street))


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    return (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(m.isin(4, 6, 9, 11), 30)
        .when(m == 2, F.when(leap, 29).otherwise(28))
        .otherwise(0)
    )


def valid_calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """True when (year, month, day) is a date of the proleptic Gregorian calendar, NULL when
    a part is NULL. Pure arithmetic, so it never raises under ANSI mode."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(), (d >= 1) & (d <= _days_in_month(y, m)))


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date, or NULL when a part is NULL or the parts form no real date."""
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    return F.when(valid_calendar_date(y, m, d) & y.between(1, 9999), F.make_date(y, m, d))
