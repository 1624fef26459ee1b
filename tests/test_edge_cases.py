"""Hand-built rows covering every cleaning rule and derived column.

All ids, names and amounts below are made up for the test.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyhouse.operators.cleaning import clean, cleaning_funnel, rejected_rows
from tallyhouse.operators.enrichment import enrich
from tallyhouse.plans import metrics
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS


def ts(s):
    return datetime.fromisoformat(s)


def tx_row(tid, cust, prod, qty, price, total, status, when):
    return (
        tid,
        cust,
        prod,
        qty,
        None if price is None else D(price),
        None if total is None else D(total),
        None,
        None,
        status,
        ts(when),
        None,
        None,
    )


@pytest.fixture(scope="module")
def edge(spark):
    customers = spark.createDataFrame(
        [
            ("C1", None, None, None, None, date(2024, 1, 1), None, None, None, "00501", "Premium"),
            ("C2", None, None, None, None, date(2024, 3, 10), None, None, None, "10001", "Standard"),
            ("C3", None, None, None, None, date(2023, 12, 31), None, None, None, "20002", "premium"),
            ("C4", None, None, None, None, date(2024, 2, 1), None, None, None, "30003", "Basic"),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            ("P1", "Alpha Laptop", "Electronics", None, D("500.00"), D("400.00"), 10, None, None, None),
            ("P2", "Beta Fiction", "Books", None, D("10.05"), D("7.50"), 0, None, None, None),
            ("P3", "Gamma Shirt", "Clothing", None, D("40.00"), D("25.00"), 200, None, None, None),
            ("P4", "Delta Shoes", "Clothing", None, D("90.00"), D("58.00"), 50, None, None, None),
        ],
        PRODUCTS,
    )
    rows = [
        tx_row("T01", "C1", "P1", 1, "500.00", "500.00", "completed", "2024-03-01 09:00:00"),
        tx_row("T01", "C1", "P1", 1, "500.00", "500.00", "completed", "2024-03-01 09:00:00"),
        tx_row("T02", "C1", "P2", 3, "10.05", "30.15", " Completed ", "2024-03-01 23:59:59"),
        tx_row("T03", "C2", "P1", 1, "499.99", "499.99", "refunded", "2024-03-01 09:00:00"),
        tx_row("T04", "C3", "P3", 2, "40.00", "0.00", "pending", "2024-03-02 00:00:00"),
        tx_row("T05", "C9", "P3", 1, "20.00", "20.00", "cancelled", "2024-03-02 10:00:00"),
        tx_row("T06", "C2", "P9", 2, "15.00", "30.00", None, "2024-03-02 11:00:00"),
        tx_row(None, "C1", "P1", 1, "500.00", "500.00", "completed", "2024-03-02 12:00:00"),
        tx_row(None, "C2", "P2", 1, "10.05", "10.05", "completed", "2024-03-02 13:00:00"),
        tx_row("T07", None, "P1", 1, "500.00", "500.00", "completed", "2024-03-02 14:00:00"),
        tx_row("T08", "C1", None, 1, "500.00", "500.00", "completed", "2024-03-02 15:00:00"),
        tx_row("T09", "C1", "P1", 0, "500.00", "0.00", "completed", "2024-03-02 16:00:00"),
        tx_row("T10", "C1", "P1", 1, "-5.00", "5.00", "completed", "2024-03-02 17:00:00"),
        tx_row("T11", "C1", "P3", 1, "40.00", "-40.00", "completed", "2024-03-02 18:00:00"),
        tx_row("T12", "C1", "P3", 1, None, "40.00", "completed", "2024-03-02 19:00:00"),
        tx_row("T13", "C3", "P3", 1, "40.00", "40.00", "completed", "2024-03-03 08:00:00"),
        tx_row("T13", "C3", "P3", 0, "40.00", "0.00", "completed", "2024-03-03 09:00:00"),
    ]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    return tx, customers, products


def test_funnel(edge):
    tx, _, _ = edge
    row = cleaning_funnel(tx).first().asDict()
    assert row == {
        "initial_records": 17,
        "duplicates_removed": 3,
        "nulls_removed": 3,
        "invalid_removed": 5,
        "final_records": 6,
        "retained_pct": 35.3,
    }


def test_lenient_keeps_negative_total(edge):
    tx, _, _ = edge
    ids = sorted(r[0] for r in clean(tx, profile="lenient").select("transaction_id").collect())
    assert ids == ["T01", "T02", "T03", "T04", "T05", "T06", "T11"]


def test_rejected_rows_add_up(edge):
    tx, _, _ = edge
    reasons = {}
    for r in rejected_rows(tx).collect():
        reasons[r["reason"]] = reasons.get(r["reason"], 0) + 1
    assert reasons == {"duplicate": 3, "null_key": 3, "invalid_amount": 5}


def test_enriched_rows(edge):
    tx, customers, products = edge
    e = enrich(clean(tx), customers, products)
    got = {
        r["transaction_id"]: (
            r["status"],
            r["customer_lifetime_days"],
            r["profit"],
            r["profit_margin_pct"],
            r["is_premium_customer"],
            r["is_high_value"],
        )
        for r in e.collect()
    }
    assert got == {
        "T01": ("COMPLETED", 60, D("100.00"), D("20.00"), True, True),
        "T02": ("COMPLETED", 60, D("7.65"), D("25.37"), True, False),
        "T03": ("REFUNDED", -9, D("99.99"), D("20.00"), False, False),
        "T04": ("PENDING", 62, D("30.00"), None, False, False),
        "T05": ("CANCELLED", None, D("-5.00"), D("-25.00"), False, False),
        "T06": (None, -8, None, None, False, False),
    }
    flags = {r[0]: r[1] for r in clean(tx).select("transaction_id", "data_quality").collect()}
    assert flags["T02"] == "VALID" and flags["T04"] == "CHECK_NEEDED"


def test_daily_and_category_tables(edge):
    tx, customers, products = edge
    e = enrich(clean(tx), customers, products)
    daily = [tuple(r) for r in metrics.daily_sales(e).collect()]
    assert [d[:4] + (d[5],) for d in daily] == [
        (date(2024, 3, 1), 3, D("1030.14"), D("207.64"), 2),
        (date(2024, 3, 2), 3, D("50.00"), D("25.00"), 3),
    ]
    assert daily[0][4] == pytest.approx(343.38)
    assert len(metrics.sales_by_timestamp(e).collect()) == 5
    cats = [tuple(r)[:4] for r in metrics.category_performance(e).collect()]
    assert cats == [
        ("Electronics", 2, D("999.99"), D("199.99")),
        ("Books", 1, D("30.15"), D("7.65")),
        (None, 1, D("30.00"), None),
        ("Clothing", 2, D("20.00"), D("25.00")),
    ]


def test_empty_input_gives_zero_funnel(spark):
    empty = spark.createDataFrame([], TRANSACTIONS)
    row = cleaning_funnel(empty).first().asDict()
    assert row == {
        "initial_records": 0,
        "duplicates_removed": 0,
        "nulls_removed": 0,
        "invalid_removed": 0,
        "final_records": 0,
        "retained_pct": None,
    }


def test_cleaning_is_idempotent_and_partition_independent(edge):
    tx, _, _ = edge
    once = clean(tx, profile="lenient")
    twice = clean(once, profile="lenient")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    spread = clean(tx.repartition(7))
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(
        map(tuple, clean(tx.coalesce(1)).collect()), key=repr
    )


def test_latest_version_wins_inside_a_daylight_saving_gap(spark):
    from tallyhouse.operators.dedupe import survivors

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up versions of one sale: 03:15 is later than 02:30 on the wall clock,
        # although 02:30 does not exist as an instant in New York that night.
        rows = [
            tx_row("T1", "C1", "P1", 1, "5.00", "5.00", "completed", "2024-03-10 02:30:00"),
            tx_row("T1", "C1", "P1", 2, "5.00", "10.00", "completed", "2024-03-10 03:15:00"),
        ]
        best = survivors(spark.createDataFrame(rows, TRANSACTIONS)).collect()
        assert [r["quantity"] for r in best] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
