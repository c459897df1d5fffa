"""Similar texts are all found, however they differ."""

import random

import pytest

from ledgerlake.operators.similar import join_similar
from ledgerlake.plans import customers
from ledgerlake.sources.tables import read_table


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_all_similar_texts_are_joined(spark, edits):
    rnd = random.Random(edits)
    texts = ["", "é", *("".join(rnd.choices("abé", k=rnd.randint(0, 9))) for _ in range(150))]
    left = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "a int, t string")
    right = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[::-1], None])], "b int, t string")
    got = sorted((r.a, r.b, r.edits) for r in join_similar(left, right, "t", edits).collect())
    want = [(i, j, edits_between(s, t)) for i, s in enumerate(texts) for j, t in enumerate(texts[::-1])]
    assert got == [w for w in want if w[2] <= edits]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_acquired_customers_are_linked(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    clean = lambda r: None if None in (r.FIRST_NAME, r.LAST_NAME, r.STREET_NAME) else (f"{r.FIRST_NAME.strip(' ').lower()} {r.LAST_NAME.strip(' ').lower()}", r.STREET_NAME.strip(" ").lower())
    members = {(r.MEMBER_NO, clean(r)) for r in read_table(spark, base, "acquired_customer").collect() if clean(r)}
    known = {(r.SSN, clean(r)) for r in read_table(spark, base, "cdw_sapp_customer").collect() if clean(r) and r.SSN}
    want = {}
    for member, (name, street) in members:
        for ssn, (other, elsewhere) in known:
            if abs(len(name) - len(other)) <= 2 and abs(len(street) - len(elsewhere)) <= 2 and len({*name} ^ {*other}) <= 4:
                pair = edits_between(name, other), edits_between(street, elsewhere)
                if max(pair) <= 2:
                    want[member, ssn] = min(sum(pair), want.get((member, ssn), 4))
    got = {(r.MEMBER_NO, r.SSN): r.distance for r in customers.run_link_acquired_customers(spark, base).collect()}
    assert got == want and want
