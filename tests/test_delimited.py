"""Quote-aware splitting, validation and repair against a plain-Python tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import delimited as dl


def tokenize(s: str, d: str):
    """Brute-force tokenizer: fields of a line, or None when a quote is never closed."""
    fields, i, n = [], 0, len(s)
    while True:
        if i < n and s[i] == '"':
            j, buf = i + 1, []
            while True:
                k = s.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and s[k + 1] == '"':
                    buf.append(s[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(s[j:k])
                i = k + 1
                break
            k = s.find(d, i)
            k = n if k < 0 else k
            buf.append(s[i:k])
            fields.append("".join(buf))
            i = k
        else:
            k = s.find(d, i)
            k = n if k < 0 else k
            fields.append(s[i:k])
            i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def split_rows(spark, lines, d):
    df = spark.createDataFrame([(x,) for x in lines], "t string")
    out = df.select(
        F.when(dl.well_quoted(F.col("t"), F.lit(d)), dl.split_fields(F.col("t"), F.lit(d))).alias("f")
    ).collect()
    return [r["f"] for r in out]


def test_header_cases(spark):
    lines = ['1,,', '2,"Acme",NY', '3,"Acme, Inc",NY', '4,a,NY,extra', '5,a', '"x""y",z', ',a', '"unterminated, v']
    assert split_rows(spark, lines, ",") == [
        ["1", "", ""], ["2", "Acme", "NY"], ["3", "Acme, Inc", "NY"], ["4", "a", "NY", "extra"], ["5", "a"],
        ['x"y', "z"], ["", "a"], None,
    ]


def test_tab_lines_keep_commas(spark):
    assert split_rows(spark, ["a,b\tc", '"q\tr"\ts'], "\t") == [["a,b", "c"], ["q\tr", "s"]]


def test_layout_expressions(spark):
    df = spark.createDataFrame(
        [("﻿a,b\tc", "Areas_part.One.csv"), ("nodelim", "x.txt"), ("p\tq", "BenefitsCostSharing_partTwo.txt")],
        "h string, f string",
    )
    h = dl.strip_bom(F.col("h"))
    d = dl.header_delimiter(h)
    rows = df.select(d.alias("d"), dl.header_columns(h, d).alias("c"), dl.topic_of(F.col("f")).alias("t"),
                     dl.dataset_of(F.col("f")).alias("s")).collect()
    assert [tuple(r) for r in rows] == [
        (",", ["a", "b\tc"], "Areas_part", "Areas"),
        ("\t", ["nodelim"], "x", "x"),
        ("\t", ["p", "q"], "BenefitsCostSharing_partTwo", "BenefitsCostSharing"),
    ]


def test_reject_reasons(spark):
    # Made-up lines for a three-column comma header.
    rows = [("1,a,NY",), ("1,a",), ("1,a,NY,x",), ("",), ('1,"open,NY',), (None,)]
    df = spark.createDataFrame(rows, "t string")
    fields = dl.split_fields(F.col("t"), F.lit(","))
    reason = dl.reject_reason(F.col("t"), F.lit(","), F.size(fields), F.lit(3))
    assert [r[0] for r in df.select(reason).collect()] == [
        None, "too_few_fields", "too_many_fields", "malformed", "malformed", "malformed",
    ]


def test_repair_quoted_commas(spark):
    lines = ['1,"Acme, Inc",NY', '2,"a, b","c, d",e', '3,plain,x', '4,"open, x']
    df = spark.createDataFrame([(x,) for x in lines], "t string")
    got = [r[0] for r in df.select(dl.repair_quoted_commas(F.col("t"))).collect()]
    assert got == ['1,"Acme  Inc",NY', '2,"a  b","c  d",e', "3,plain,x", '4,"open, x']
    for original, repaired in zip(lines[:3], got[:3]):
        assert len(repaired.split(",")) == len(tokenize(original, ","))


alphabet = st.sampled_from(['a', 'b', ',', '"', '\t', ' ', 'é'])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=25), st.sampled_from([",", "\t"]))
def test_split_matches_brute_force(spark, lines, d):
    assert split_rows(spark, lines, d) == [tokenize(x, d) for x in lines]


field_text = st.text(st.sampled_from(['a', 'Z', ',', '"', ' ', '\t', 'ü', '1']), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=1, max_size=20), st.sampled_from([",", "\t"]))
def test_parsing_undoes_csv_formatting(spark, records, d):
    import csv
    import io

    lines = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, delimiter=d, quotechar='"', doublequote=True, lineterminator="",
                   quoting=csv.QUOTE_MINIMAL).writerow(fields)
        lines.append(buf.getvalue())
    assert split_rows(spark, lines, d) == records
