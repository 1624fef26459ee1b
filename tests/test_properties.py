"""Laws of cleaning and the summaries, over generated tables full of defects."""

from datetime import datetime, timedelta
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators.cleaning import clean, cleaning_funnel, rejected_rows
from tallyhouse.operators.enrichment import enrich
from tallyhouse.plans import metrics
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, TRANSACTIONS

# Made-up rows: few ids so that repeats and corrections are common, and every
# amount defect the cleaning rules look for.
ids = st.sampled_from(["T1", "T2", "T3", "T4", None])
customers = st.sampled_from(["C1", "C2", "C9", None])
products = st.sampled_from(["P1", "P2", "P9", None])
money = st.sampled_from([None, D("-1.00"), D("0.00"), D("10.05"), D("30.15"), D("499.99")])
qty = st.sampled_from([None, -1, 0, 1, 3])
status = st.sampled_from([None, "", "completed", " Completed ", "REFUNDED", "pending\t"])
when = st.integers(0, 5).map(lambda h: datetime(2024, 3, 1) + timedelta(hours=h))
row = st.tuples(ids, customers, products, qty, money, money, st.just(None), st.just(None),
                status, when, st.just(None), st.just(None))
tables = st.lists(row, min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=tables)
def test_funnel_and_rejections_add_up(spark, rows):
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    f = cleaning_funnel(tx).first()
    kept = clean(tx).count()
    assert f["initial_records"] == len(rows)
    assert f["duplicates_removed"] + f["nulls_removed"] + f["invalid_removed"] + kept == len(rows)
    assert f["final_records"] == kept
    assert rejected_rows(tx).count() + kept == len(rows)


@SETTINGS
@given(rows=tables)
def test_cleaning_is_idempotent(spark, rows):
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    once = clean(tx, profile="lenient")
    twice = clean(once, profile="lenient")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SETTINGS
@given(rows=tables)
def test_summaries_agree_on_revenue(spark, rows):
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    cust = spark.createDataFrame(
        [("C1", None, None, None, None, None, None, None, None, None, "Premium"),
         ("C2", None, None, None, None, None, None, None, None, None, "Basic")], CUSTOMERS)
    prod = spark.createDataFrame(
        [("P1", "One", "A", None, D("10.00"), D("6.00"), 1, None, None, None),
         ("P2", "Two", "B", None, D("20.00"), None, 0, None, None, None)], PRODUCTS)
    e = enrich(clean(tx), cust, prod)
    total = sum((r[0] for r in e.select("total_amount").collect()), D("0"))

    def revenue(df, col):
        return sum((r[0] for r in df.select(col).collect() if r[0] is not None), D("0"))

    assert revenue(metrics.daily_sales(e), "total_revenue") == total
    assert revenue(metrics.category_performance(e), "total_revenue") == total
    assert revenue(metrics.customer_lifetime_value(e), "lifetime_value") == total
    assert revenue(metrics.product_performance(e), "total_revenue") == total
