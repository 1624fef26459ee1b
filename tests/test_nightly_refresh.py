"""Restated days, refreshed daily sales, the published warehouse, and CSV files in and out."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse import runs
from tallyhouse.duckdb_sql import duckdb_sql
from tallyhouse.plans import history, pipeline
from tallyhouse.plans.pipeline import RawZone
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, PURCHASE_BATCHES, TRANSACTIONS
from tallyhouse.session import fresh_dir
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_match_a_replay_of_all_loads(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(runs.sales_restatements(spark, path), path, duckdb_sql("sales_restatements"))


def sale(sale_id, day, price="5.00", customer="C1"):
    """A made-up sale on a day of March 2024."""
    at = datetime(2024, 3, day, 10)
    return (sale_id, customer, "P1", 1, Decimal(price), Decimal(price), None, None, "completed", at, None, None)


def loads(spark, *numbered):
    at = datetime(2024, 4, 1)
    rows = [(f"load-{n}", at.date(), at + timedelta(days=n), *row) for n, rows in numbered for row in rows]
    return spark.createDataFrame(rows, PURCHASE_BATCHES)


@pytest.fixture(scope="module")
def shop(spark):
    """A few made-up sales, and loads that add, correct, move and repeat some."""
    sales = spark.createDataFrame([sale("T1", 1), sale("T2", 1), sale("T3", 2)], TRANSACTIONS)
    customer = ("C1", "Ada", "Test", None, None, None, None, None, None, None, "Premium")
    customers = spark.createDataFrame([customer], CUSTOMERS)
    product = {"product_id": "P1", "product_name": "Lamp", "category": "Home", "cost": Decimal("2.00"), "price": Decimal("5.00")}
    products = spark.createDataFrame([tuple(product.get(f.name) for f in PRODUCTS.fields)], PRODUCTS)
    first = [sale("T3", 4, "7.00"), sale("T4", 2), sale("T4", 2)]
    return sales, [(1, first), (2, [sale("T5", 1), sale("T4", 5, "-1.00")])], customers, products


def test_exported_tables_read_back(spark, tiny_dir):
    rows = {r.table_name: r for r in runs.export_results_csv(spark, tiny_dir).collect()}
    assert [rows[n].column_count for n in pipeline.STAGE_TABLES] == [13, 29, 6, 6, 7, 7]
    assert len({r.total_revenue for n, r in rows.items() if n != "cleaned"}) == 1


def test_every_csv_record_is_kept_or_set_aside(spark, tmp_path):
    """A made-up file with a line break and doubled quotes in fields, and one malformed record."""
    header = ",".join(f.name for f in TRANSACTIONS.fields)
    line = '{0},C1,P1,{1},10.00,10.00,0.05,"{2}",completed,2024-03-01 09:00:00,1.00,0.50'
    records = [line.format("T1", 1, "gift\ncard"), line.format("T2", 1, 'the ""blue"" card'), line.format("T3", "abc", "card")]
    (tmp_path / "sales.csv").write_text("\n".join([header, *records]) + "\n")
    out = fresh_dir(spark, "test-csv")
    result = pipeline.clean_job(spark, RawZone(str(tmp_path), "", "", multi_line=True), out)
    assert {(r.transaction_id, r.payment_method) for r in result.cleaned.collect()} == {("T1", "gift\ncard"), ("T2", 'the "blue" card')}
    rejects = spark.read.parquet(f"{out}/{pipeline.MALFORMED_PATH}/transactions").collect()
    assert len(rejects) == 1 and rejects[0].raw_line.startswith("T3,")


def test_a_folder_of_csv_files_joins_the_history(spark, shop, tmp_path):
    from tallyhouse.sources.landing import read_lines

    header = ",".join(f.name for f in TRANSACTIONS.fields)
    good = "T{0},C1,P1,1,10.00,10.00,0.05,card,completed,2024-03-01 09:00:00,1.00,0.50"
    (tmp_path / "a.csv").write_text("\r\n".join([header, good.format(8), "cut,short", ""]))
    (tmp_path / "b.csv").write_text("\n".join([header, good.format(9), good.format(8)]))
    out = fresh_dir(spark, "test-ingest")
    for _ in range(2):
        rows = history.ingest_lines(spark, shop[0], read_lines(spark, str(tmp_path)), out)
        assert sorted((r.transaction_id, r.total_amount) for r in rows.collect()) == [
            *[(f"T{i}", Decimal("5.00")) for i in (1, 2, 3)], ("T8", Decimal("10.00")), ("T9", Decimal("10.00"))
        ]
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(os.path.basename(r.file_name), r.raw_line) for r in bad] == [("a.csv", "cut,short")]
    counts = {os.path.basename(r.file_name): (r.good_lines, r.malformed_lines) for r in spark.read.parquet(f"{out}/file_counts").collect()}
    assert counts == {"a.csv": (1, 1), "b.csv": (2, 0)}
