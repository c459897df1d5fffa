"""Customers connected through shared cards, against groups merged one link at a time."""

import random

import pytest

from ledgerlake.operators.groups import connected_groups
from ledgerlake.plans.customers import run_card_sharing_groups
from ledgerlake.sources.tables import CREDITCARD, CUSTOMER, read_table


def merged(links):
    group = {}
    for who, what in links:
        one, other = group.setdefault(("who", who), {("who", who)}), group.setdefault(("what", what), {("what", what)})
        if one is not other:
            one |= other
            group.update(dict.fromkeys(other, one))
    return {id(g): g for g in group.values()}.values()


def test_long_chains_and_widely_shared_values(spark):
    rnd = random.Random(3)
    links = [(f"m{i}", f"v{i + j}") for i in range(60) for j in (0, 1)] + [(f"x{i}", "all") for i in range(50)]
    links += [(f"r{rnd.randrange(80)}", f"s{rnd.randrange(90)}") for _ in range(90)] + [(None, "v1"), ("x1", None), ("x1", "all")]
    rnd.shuffle(links)
    found = {}
    for r in connected_groups(spark.createDataFrame(links, "m string, v string"), "m", "v").collect():
        found.setdefault(r.label, []).append(r.m)
    want = [sorted(x for kind, x in g if kind == "who") for g in merged(x for x in links if None not in x)]
    assert sorted(map(sorted, found.values())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_card_sharing_groups(spark, request, folder):
    base = request.getfixturevalue(folder)
    links = {tuple(r) for r in read_table(spark, base, CREDITCARD).select("CUST_SSN", "CREDIT_CARD_NO").collect()}
    links |= {tuple(r) for r in read_table(spark, base, CUSTOMER).select("SSN", "CREDIT_CARD_NO").collect()}
    want = set()
    for g in merged((str(a), str(b)) for a, b in links if a not in (None, "") and b not in (None, "")):
        members = [x for kind, x in g if kind == "who"]
        if len(members) > 1:
            want |= {(m, min(members), len(members), len(g) - len(members)) for m in members}
    got = [tuple(r) for r in run_card_sharing_groups(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want
