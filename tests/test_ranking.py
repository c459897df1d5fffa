"""Skew-safe ranking and running sums equal their plain definitions."""

import random

from pyspark.sql import functions as F

from ledgerlake.operators.ranking import rank_within, top_k_with_ties
from ledgerlake.operators.running import running_sum


def skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if i % 3 else rnd.choice(["a", "b", "c", "d"])
        rows.append((i, group, float(rnd.randint(0, 40))))  # many ties
    return rows


def brute_rank(rows, group, value, desc=True):
    out = {}
    for r in rows:
        better = sum(1 for o in rows if o[group] == r[group] and ((o[value] > r[value]) if desc else (o[value] < r[value])))
        out[r[0]] = 1 + better
    return out


def test_top_k_with_ties_matches_definition(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["rank"] for r in top_k_with_ties(df, ["g"], "v", 3).collect()}
    ranks = brute_rank(rows, 1, 2)
    assert got == {i: rk for i, rk in ranks.items() if rk <= 3}


def test_global_top_k(spark):
    rows = skewed_rows(500)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["rank"] for r in top_k_with_ties(df, [], "v", 10).collect()}
    everyone = [(r[0], "all", r[2]) for r in rows]
    ranks = brute_rank(everyone, 1, 2)
    assert got == {i: rk for i, rk in ranks.items() if rk <= 10}


def test_rank_within_matches_definition(spark):
    rows = skewed_rows(1200)
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["rank"] for r in rank_within(df, ["g"], "v", range_buckets=8).collect()}
    assert got == brute_rank(rows, 1, 2)
    asc = {r["id"]: r["rank"] for r in rank_within(df, ["g"], "v", descending=False, range_buckets=8).collect()}
    assert asc == brute_rank(rows, 1, 2, desc=False)


def test_running_sum_matches_sequential(spark):
    rnd = random.Random(3)
    rows = [(i, "hot" if i % 2 else f"c{i % 7}", rnd.randint(1, 5), rnd.randint(1, 28),
             None if i % 11 == 0 else round(rnd.uniform(1, 100), 2)) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, card string, m int, d int, v double")
    out = running_sum(df, ["card"], ["m", "d"], ["id"], F.col("v"), "total")
    got = {r["id"]: r["total"] for r in out.collect()}
    expected = {}
    for card in {r[1] for r in rows}:
        acc = 0.0
        for r in sorted((r for r in rows if r[1] == card), key=lambda r: (r[2], r[3], r[0])):
            acc += r[4] or 0.0
            expected[r[0]] = acc
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)
