"""Customer clustering and synthetic transactions, checked by brute force and by their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean
from tallyhouse.plans.segmentation import customer_kmeans_segments
from tallyhouse.plans.synthetic import (
    PAYMENT_METHODS,
    STATUS_WEIGHTS,
    STATUSES,
    synth_transactions,
)
from tallyhouse.sources.tables import ShopTables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ShopTables(spark, os.path.join(data_root, "sf0.01"))


def test_every_buyer_gets_its_nearest_cluster(tables):
    cleaned = clean(tables.purchases)
    seg = customer_kmeans_segments(cleaned, tables.customers, k=4, seed=7)
    rows = seg.select("customer_id", "cluster", "scaled_features").collect()
    buyers = cleaned.select("customer_id").distinct().count()
    assert len(rows) == buyers
    assert len({r["customer_id"] for r in rows}) == buyers
    x = np.array([r["scaled_features"] for r in rows])
    labels = np.array([r["cluster"] for r in rows])
    assert set(labels) <= set(range(4)) and len(set(labels)) > 1
    centers = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.array(sorted(set(labels)))[
        np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    ]
    # At a k-means fixed point each point sits in the cluster of its nearest mean.
    assert (nearest == labels).mean() >= 0.99


def test_same_seed_same_clusters(tables):
    cleaned = clean(tables.purchases)
    a = customer_kmeans_segments(cleaned, tables.customers, seed=3).select("customer_id", "cluster")
    b = customer_kmeans_segments(cleaned.repartition(5), tables.customers, seed=3).select(
        "customer_id", "cluster"
    )
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_synthetic_transactions_follow_their_distributions(spark, tables):
    n = 20_000
    tx = synth_transactions(spark, tables.customers, tables.products, n=n, seed=11)
    assert tx.count() == n
    assert tx.select("transaction_id").distinct().count() == n
    assert clean(tx).count() == n
    tol = 0.01 + 3 / math.sqrt(n)
    status = {r[0]: r[1] / n for r in tx.groupBy("status").count().collect()}
    for s, w in zip(STATUSES, STATUS_WEIGHTS):
        assert abs(status.get(s, 0) - w) <= tol
    pay = {r[0]: r[1] / n for r in tx.groupBy("payment_method").count().collect()}
    assert set(pay) == set(PAYMENT_METHODS)
    for share in pay.values():
        assert abs(share - 0.2) <= tol
    no_discount = tx.where(F.col("discount_pct") == 0).count() / n
    assert abs(no_discount - 3 / 7) <= tol
    free = tx.where(F.col("shipping_cost") == 0).count() / n
    assert abs(free - 0.3) <= tol + 0.01
    known_c = tables.customers.select("customer_id").distinct()
    known_p = tables.products.select("product_id").distinct()
    assert tx.join(known_c, "customer_id", "left_anti").count() == 0
    assert tx.join(known_p, "product_id", "left_anti").count() == 0
    bad_tax = tx.where(F.round(F.col("total_amount") * 0.08, 2) != F.col("tax_amount")).count()
    assert bad_tax == 0


def test_synthetic_rows_do_not_depend_on_partitioning(spark, tables):
    a = synth_transactions(spark, tables.customers, tables.products, n=500, seed=5)
    b = synth_transactions(
        spark, tables.customers.repartition(7), tables.products.repartition(3), n=500, seed=5
    )
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_generated_tables_clean_completely(spark):
    from tallyhouse.plans.synthetic import CATEGORIES, PRODUCT_SPECS, synth_customers, synth_products
    from tallyhouse.schemas import CUSTOMERS, PRODUCTS

    customers = synth_customers(spark, n=300, seed=3)
    products = synth_products(spark, n=120, seed=3)
    assert [f.name for f in customers.schema.fields] == [f.name for f in CUSTOMERS.fields]
    assert [f.name for f in products.schema.fields] == [f.name for f in PRODUCTS.fields]
    assert customers.select("customer_id").distinct().count() == 300
    assert products.select("product_id").distinct().count() == 120
    specs = {s: (p0, p1) for s, p0, p1, *_ in PRODUCT_SPECS}
    for r in products.collect():
        assert r["subcategory"] in CATEGORIES[r["category"]]
        lo, hi = specs[r["subcategory"]]
        assert lo <= r["price"] <= hi and 0 < r["cost"] < r["price"]
        assert 0 <= r["stock_quantity"] <= 500
    tx = synth_transactions(spark, customers, products, n=2_000, seed=3)
    assert clean(tx).count() == 2_000
    again = synth_customers(spark, n=300, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, customers.collect()))
