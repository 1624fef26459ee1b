"""Bucketed rank counts equal brute-force counts, with groups, ties, negatives and NULLs."""

import random
from decimal import Decimal as D

from tallyhouse.operators.ranking import value_ranks


def test_rank_counts_match_brute_force(spark):
    rnd = random.Random(5)
    # Made-up amounts: repeated values, negatives, large magnitudes and a NULL group key.
    rows = []
    for _ in range(3000):
        group = rnd.choice(["a", "b", None])
        value = rnd.choice([D("0.00"), D("-3.50"), D("1.00"), D("1.01"), D("999999999.99")])
        if rnd.random() < 0.7:
            value = D(rnd.randint(-50_000, 5_000_000)) / 100
        rows.append((group, value if rnd.random() > 0.02 else None))
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    got = {(r["g"], r["v"]): (r["n_less"], r["n_greater"], r["n_upto"], r["n_total"])
           for r in value_ranks(df, "v", by=["g"]).collect()}
    for g in ["a", "b", None]:
        vals = [v for gg, v in rows if gg == g and v is not None]
        for v in set(vals):
            less = sum(1 for x in vals if x < v)
            greater = sum(1 for x in vals if x > v)
            assert got[(g, v)] == (less, greater, len(vals) - greater, len(vals))
    assert len(got) == len({(g, v) for g, v in rows if v is not None})


def test_rank_counts_without_groups(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, -1, 0, 7, 5, None]], "v int")
    got = {r["v"]: (r["n_less"], r["n_greater"]) for r in value_ranks(df, "v").collect()}
    assert got == {-1: (0, 5), 0: (1, 4), 5: (2, 1), 7: (5, 0)}
