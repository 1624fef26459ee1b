"""How often rows are sent between tasks: tables of sales are large, so once is enough."""

import os
from datetime import datetime
from decimal import Decimal

from tallyhouse.operators import enrichment
from tallyhouse.operators.cleaning import clean, rejected_rows
from tallyhouse.plans import history
from tallyhouse.schemas import  TRANSACTIONS
from tallyhouse.sources.csv_files import hash_sums, multiset_difference
from tallyhouse.sources.tables import ShopTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sale(sale_id, day, price="5.00", customer="C1"):
    """A made-up sale on a day of March 2024."""
    amount = Decimal(price)
    return (sale_id, customer, "P1", 1, amount, amount, None, None, "completed", datetime(2024, 3, day), None, None)


def test_cleaning_sends_each_row_once_and_sorts_none_before(spark):
    plan = _plan(clean(spark.createDataFrame([_sale("T1", 1)], TRANSACTIONS)))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_rejected_rows_of_a_sale_are_found_in_one_task(spark):
    rows = [_sale("T1", 1), _sale("T1", 2), _sale("T1", 2), _sale("T2", 1, "-1.00"), _sale("T2", 1, "-1.00"), _sale("T3", 1, customer=None)]
    rows += [_sale(None, 1), _sale(None, 1), _sale(None, 2)]
    rejected = rejected_rows(spark.createDataFrame(rows, TRANSACTIONS))
    found = sorted((r["transaction_id"] or "", r["transaction_date"].day, r["reason"]) for r in rejected.collect())
    assert found == [
        ("", 1, "duplicate"),
        ("", 1, "duplicate"),
        ("", 2, "null_key"),
        ("T1", 1, "duplicate"),
        ("T1", 2, "duplicate"),
        ("T2", 1, "duplicate"),
        ("T2", 1, "invalid_amount"),
        ("T3", 1, "null_key"),
    ]
    assert _plan(rejected.where("transaction_id IS NOT NULL")).count("Exchange") == 1


def test_tables_are_compared_without_sending_their_values(spark):
    a = spark.createDataFrame([("x", None), (None, "x"), ("", "y"), ("z", "z"), ("z", "z")], "p string, q string")
    b = spark.createDataFrame([("x", None), ("x", None), (None, "y"), ("z", "z")], "p string, q string")
    assert tuple(multiset_difference(a, b).first()) == (3, 2)
    assert tuple(multiset_difference(a, a).first()) == (0, 0)
    plan = _plan(multiset_difference(a, b))
    assert "hashpartitioning(p" not in plan


def test_written_tables_are_verified_without_sending_rows(spark):
    assert "hashpartitioning" not in _plan(hash_sums(spark.createDataFrame([("x", None), ("z", "z")], "p string, q string")))


def test_sales_are_not_sorted_to_join_large_dimensions(spark, tiny_dir, monkeypatch):
    t = ShopTables(spark, tiny_dir)
    expected = sorted(map(repr, enrichment.enrich(t.purchases, t.customers, t.products).collect()))
    monkeypatch.setattr(enrichment, "LARGE_DIMENSION", 0)
    enriched = enrichment.enrich(t.purchases, t.customers, t.products)
    assert _plan(enriched).count("ShuffledHashJoin") == 2 and "Sort" not in _plan(enriched)
    assert sorted(map(repr, enriched.collect())) == expected
