"""Column expressions for header-driven, quote-aware delimited lines.

A feed file's line 0 is its header. The delimiter is a comma when the header holds one,
else a tab. A data field that starts with a double quote is quoted: it may hold the
delimiter, ``""`` inside it is one quote, and it ends at the next single quote mark (text
after that mark up to the next delimiter is kept). A quote mark anywhere else is an
ordinary character.

Everything here is a native Spark expression built from regular expressions with
possessive quantifiers (linear time, no backtracking), so parsing runs inside whole-stage
code generation and a file's layout never has to be known when the plan is built: each
line carries its own header's delimiter and column names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA = ","
TAB = "\t"
BOM = "﻿"

# Reasons a data line is set aside.
MALFORMED = "malformed"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"
MISSING_HEADER = "missing_header"

_QUOTED_BODY = r'(?:[^"]|"")*+'


def _field(d: str) -> str:
    """One field: quoted (with any tail up to the delimiter), unquoted, or empty."""
    return rf'"{_QUOTED_BODY}"[^{d}]*+|[^"{d}][^{d}]*+|'


def _extract_pattern(d: str) -> str:
    # Each match consumes the delimiter before a field, so the line is prefixed with one.
    return rf'{d}("{_QUOTED_BODY}"[^{d}]*+|[^{d}]*+)'


def _well_quoted_pattern(d: str) -> str:
    f = _field(d)
    return rf"^(?:{f})(?:{d}(?:{f}))*+\z"


_PATTERNS = {
    d: (re.escape(d) if d != TAB else r"\t", _extract_pattern(d if d != TAB else r"\t"), _well_quoted_pattern(d if d != TAB else r"\t"))
    for d in (COMMA, TAB)
}


def _per_delimiter(delimiter: Column, build) -> Column:
    """Pick the expression for the row's delimiter; each branch has a literal pattern, so
    Spark compiles each regular expression once per task."""
    return F.when(delimiter == F.lit(COMMA), build(COMMA)).otherwise(build(TAB))


def decoded(value: Column) -> Column:
    """The bytes as UTF-8 text, or NULL when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def encode_line(text: Column) -> Column:
    """A line's text as UTF-8 bytes, the payload of a message."""
    return F.encode(text, "UTF-8")


def decode_payload(value: Column) -> Column:
    """A message payload back to text; NULL for bytes that are not UTF-8 (never raises)."""
    return decoded(value)


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)


def header_delimiter(header: Column) -> Column:
    """',' when the header holds a comma, else a tab (also when it holds neither); NULL without a header."""
    return F.when(header.contains(COMMA), F.lit(COMMA)).when(header.isNotNull(), F.lit(TAB))


def header_columns(header: Column, delimiter: Column) -> Column:
    """The header split on its delimiter: names in order, kept exactly (no trimming)."""
    return _per_delimiter(delimiter, lambda d: F.split(header, _PATTERNS[d][0], -1))


def topic_of(file_name: Column) -> Column:
    """The file name up to its first '.'."""
    return F.substring_index(file_name, ".", 1)


def dataset_of(file_name: Column) -> Column:
    """The topic up to its first '_' ('BenefitsCostSharing_partTwo.txt' gives
    'BenefitsCostSharing')."""
    return F.substring_index(topic_of(file_name), "_", 1)


def well_quoted(text: Column, delimiter: Column) -> Column:
    """False when a field opens a quote it never closes."""
    return _per_delimiter(delimiter, lambda d: text.rlike(_PATTERNS[d][2]))


def raw_fields(text: Column, delimiter: Column) -> Column:
    """The line cut into fields at delimiters outside quotes; quotes still in place."""
    return _per_delimiter(
        delimiter, lambda d: F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(_PATTERNS[d][1]), 1)
    )


def unquote(field: Column) -> Column:
    """A quoted field's content with ``""`` made one quote, followed by any tail."""
    body = F.regexp_replace(F.regexp_extract(field, rf'^"({_QUOTED_BODY})"', 1), '""', '"')
    tail = F.regexp_extract(field, rf'^"{_QUOTED_BODY}"([\s\S]*)$', 1)
    return F.when(field.startswith('"'), F.concat(body, tail)).otherwise(field)


def split_fields(text: Column, delimiter: Column) -> Column:
    """The unquoted field values of a well-quoted line; an empty field is ''."""
    return F.transform(raw_fields(text, delimiter), unquote)


def reject_reason(text: Column, delimiter: Column, n_fields: Column, header_width: Column) -> Column:
    """Why a data line is set aside, or NULL when it is accepted.

    ``text`` is NULL for bytes that are not UTF-8; ``header_width`` is NULL when the file's
    header line is missing or can't be read, which is then the reason for all its lines.
    """
    return (
        F.when(header_width.isNull(), F.lit(MISSING_HEADER))
        .when(text.isNull() | (text == F.lit("")), F.lit(MALFORMED))
        .when(~well_quoted(text, delimiter), F.lit(MALFORMED))
        .when(n_fields > header_width, F.lit(TOO_MANY_FIELDS))
        .when(n_fields < header_width, F.lit(TOO_FEW_FIELDS))
    )


def named_fields(columns: Column, fields: Column) -> Column:
    """A line as a document: its fields in header order, each with its column's ``name`` and ``value``. Names
    may repeat, or differ in case only."""
    return F.zip_with(columns, fields, lambda name, value: F.struct(name.alias("name"), value.alias("value")))


def value_named(document: Column, name: str) -> Column:
    """The value under ``name`` in a document (first match), NULL when the header lacks it."""
    at = F.array_position(document["name"], F.lit(name))
    return F.when(at > 0, F.element_at(document["value"], at.cast("int")))


def has_quoted_field(text: Column, delimiter: Column) -> Column:
    """True when some field of the line starts with a double quote."""
    return _per_delimiter(delimiter, lambda d: text.rlike(rf'(^|{_PATTERNS[d][0]})"'))


def repair_quoted_commas(text: Column) -> Column:
    """Comma lines only: each comma inside a quoted field becomes a space; quote marks and
    all other characters stay. Lines with an unterminated quote are returned unchanged."""
    comma = F.lit(COMMA)
    fixed = F.array_join(
        F.transform(
            raw_fields(text, comma),
            lambda f: F.when(f.startswith('"'), F.regexp_replace(f, ",", " ")).otherwise(f),
        ),
        ",",
    )
    return F.when(well_quoted(text, comma), fixed).otherwise(text)
