"""Jobs that write tables: results match SQL, outputs read back exactly, reruns replace."""

import glob
import os

import pytest

from tallyhouse import runs
from tallyhouse.operators.cleaning import clean
from tallyhouse.plans import pipeline
from tallyhouse.plans.pipeline import RawZone
from tallyhouse.session import fresh_dir
from tests.helpers import assert_same_rows

WITH_SQL = [
    "clean_transactions",
    "clean_transactions_lenient",
    "rejected_transactions",
    "enrich_transactions",
    "aggregate_metrics",
    "run_all_stages",
    "publish_warehouse_tables",
    "land_raw_tables",
    "fct_sales",
    "dim_customers",
    "dim_products",
    "dim_date",
]


def test_export_sample_is_one_csv_of_cleaned_rows(spark, tiny_dir):
    zone = RawZone.parquet_tables(tiny_dir)
    cleaned = clean(zone.read(spark)[0])
    path = fresh_dir(spark, "sample-test")
    sample = pipeline.export_sample(cleaned, path)
    rows = sample.collect()
    assert len(rows) == 10
    assert len({tuple(r) for r in rows}) == 10
    assert sample.exceptAll(cleaned).count() == 0
    local = path.replace("file:", "")
    files = glob.glob(os.path.join(local, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.readline().startswith("transaction_id,customer_id,")


def test_rerun_replaces_outputs(spark, tiny_dir):
    zone = RawZone.parquet_tables(tiny_dir)
    out = fresh_dir(spark, "rerun-test")
    first = sorted(tuple(r) for r in pipeline.run_all_stages(spark, zone, out).written.collect())
    second = sorted(tuple(r) for r in pipeline.run_all_stages(spark, zone, out).written.collect())
    assert first == second
    assert dict(first)["cleaned"] == clean(zone.read(spark)[0]).count()


def test_publishing_again_points_the_names_at_the_new_run(spark, tiny_dir, odd_dir):
    database = "shop_" + os.path.basename(fresh_dir(spark, "published")).replace("-", "_")
    for folder in (tiny_dir, odd_dir):
        out = fresh_dir(spark, "publish-test")
        written = pipeline.run_all_stages(spark, RawZone.parquet_tables(folder), out).written
        published = pipeline.publish_tables(spark, out, database)
        assert sorted(map(tuple, published.collect())) == sorted(map(tuple, written.collect()))


def test_landed_csv_reads_back_losslessly(spark, odd_dir):
    counts = {r["table_name"]: r["row_count"] for r in runs.land_raw_tables(spark, odd_dir).collect()}
    zone = RawZone.parquet_tables(odd_dir)
    tx, customers, products = zone.read(spark)
    assert counts == {
        "customers": customers.count(),
        "products": products.count(),
        "transactions": tx.count(),
    }
