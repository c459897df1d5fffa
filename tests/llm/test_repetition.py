"""Runs of repeated words against a search over all periods, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import repetition


def runs_of(words: list[str], min_length: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing all words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= 3 * period and end - start + period >= min_length:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rnd: random.Random) -> list[str]:
    words = []
    for _ in range(rnd.randint(0, 5)):
        words += rnd.choices("ab", k=rnd.randint(0, 6)) + rnd.choices("abA", k=rnd.randint(1, 12)) * rnd.randint(1, 9)
    return words


@pytest.mark.parametrize("tile", [16, 64, repetition.TILE])
def test_runs_equal_brute_force(spark, tile):
    rnd = random.Random(tile)
    texts = [made_up(rnd) for _ in range(150)] + [["x"] * 500, rnd.choices("abc", k=90) * 5]
    docs = spark.createDataFrame([(i, "\n ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.length, r.period) for r in repetition.periodic_runs(docs, tile=tile).collect())
    assert got == sorted((i, *run) for i, words in enumerate(texts) for run in runs_of(words))


def test_only_the_first_period_stays(spark):
    texts = ["  say\tit " + "again and " * 5 + "stop\n", "no no no no no no", "é  ü\x0b", "", None, "a b " * 3]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r.doc_id: r for r in repetition.collapse_runs(docs.union(docs.where("doc_id < 2"))).collect()}
    assert [got[i].text for i in range(6)] == ["say it again and stop", "no", "é ü", "", "", "a b a b a b"]
    assert [tuple(r) for r in got[0].runs] == [(2, 10, 2)] and not got[5].runs


def test_digests_of_odd_texts(spark, odd_docs):
    rows = repetition.digest_runs(odd_docs)
    assert rows.count() == odd_docs.count()
    assert rows.where((F.col("n_runs") > 0) != F.col("exponent_milli").isNotNull()).count() == 0
    assert repetition.digest_runs(odd_docs.limit(0)).count() == 0


def test_tiles_share_four_periods():
    for n in (1, 64, 65, 1000, 5000):
        cut = list(repetition.tiles(n, 64))
        periods = sorted({(least, most) for *_, least, most in cut})
        assert periods[0][0] == 1 and periods[-1][1] == n and all(a[1] + 1 == b[0] for a, b in zip(periods, periods[1:]))
        for least, most in periods:
            spans = [(first, end) for first, end, low, _ in cut if low == least]
            assert spans[0][0] == 0 and spans[-1][1] == n
            assert all(end - first >= 4 * most for (_, end), (first, _) in zip(spans, spans[1:]))
