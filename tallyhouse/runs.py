"""Entry points of the writing jobs, taking a session and the folder of raw tables.

Each call writes into a new folder under the session's shared checkpoint
directory (see :func:`tallyhouse.session.fresh_dir`) and returns what it
wrote, read back from storage. Production runs call
:mod:`tallyhouse.plans.pipeline` directly with explicit locations, or use
the command line in :mod:`tallyhouse.cli`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean
from tallyhouse.plans import history, incremental, pipeline, refresh
from tallyhouse.plans.incremental import SalesTable
from tallyhouse.plans.pipeline import RawZone
from tallyhouse.session import fresh_dir
from tallyhouse.sources.tables import ShopTables


def _zone(source_dir: str) -> RawZone:
    return RawZone.parquet_tables(source_dir)


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict cleaning written to the processed zone; returns the written rows."""
    return pipeline.clean_job(spark, _zone(source_dir), fresh_dir(spark, "clean")).cleaned


def clean_transactions_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient cleaning written to the processed zone; returns the written rows."""
    out = fresh_dir(spark, "clean-lenient")
    return pipeline.clean_job(spark, _zone(source_dir), out, profile="lenient").cleaned


def rejected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows removed by strict cleaning, written to the quarantine folder."""
    out = fresh_dir(spark, "quarantine")
    return pipeline.clean_job(spark, _zone(source_dir), out, quarantine=True).rejected


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, then enrich and write the enriched table; returns the written rows."""
    zone = _zone(source_dir)
    out = fresh_dir(spark, "enrich")
    pipeline.clean_job(spark, zone, out)
    return pipeline.enrich_job(spark, f"{out}/{pipeline.CLEANED_PATH}", zone, out).enriched


def aggregate_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four summary tables from one materialized enriched input; return the manifest."""
    zone = _zone(source_dir)
    out = fresh_dir(spark, "aggregate")
    pipeline.clean_job(spark, zone, out)
    enriched = pipeline.enrich_job(spark, f"{out}/{pipeline.CLEANED_PATH}", zone, out).enriched
    return pipeline.aggregate_job(spark, enriched, out)


def run_all_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full daily run (six tables); returns each written table's row count."""
    return pipeline.run_all_stages(spark, _zone(source_dir), fresh_dir(spark, "daily-run")).written


def publish_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages, then publish the six tables in a database of their own."""
    out = fresh_dir(spark, "warehouse")
    pipeline.run_all_stages(spark, _zone(source_dir), out)
    database = "shop_" + re.sub(r"\W", "_", out.rsplit("-", 1)[-1])
    return pipeline.publish_tables(spark, out, database, location=f"{out}/warehouse.db")


def land_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the three raw tables as headered CSV folders; returns row counts."""
    return pipeline.land_raw_tables(spark, _zone(source_dir), fresh_dir(spark, "landing"))


def export_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ten cleaned rows as one headered CSV file; returns the rows read back."""
    cleaned = clean(_zone(source_dir).read(spark)[0])
    return pipeline.export_sample(cleaned, fresh_dir(spark, "sample"))


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return pipeline.build_marts(spark, _zone(source_dir), fresh_dir(spark, "marts"), (name,))[name]


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact; return it as written."""
    return _mart(spark, source_dir, "fct_sales")


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension; return it as written."""
    return _mart(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension; return it as written."""
    return _mart(spark, source_dir, "dim_products")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the date dimension; return it as written."""
    return _mart(spark, source_dir, "dim_date")


def incremental_daily_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start from the raw history, merge every daily load in order, return the cleaned rows."""
    from tallyhouse.plans.incremental import incremental_daily_load as merge_loads

    t = ShopTables(spark, source_dir)
    table = SalesTable(fresh_dir(spark, "incremental"))
    return merge_loads(spark, table, t.purchases, t.purchase_batches)


def withdraw_load(spark: SparkSession, source_dir: str, load_id: str = "load-2025-01-10") -> DataFrame:
    """Merge every daily load, then take one back out; returns the cleaned rows without it."""
    t, table = ShopTables(spark, source_dir), SalesTable(fresh_dir(spark, "withdraw"))
    incremental.initialize(spark, table, t.purchases)
    incremental.apply_together(spark, table, t.purchase_batches)
    incremental.withdraw_load(spark, table, t.purchases, t.purchase_batches, load_id)
    return table.cleaned(spark).drop(incremental.DAY)


def _file_glob(source_dir: str, name: str) -> str:
    """A glob matching the table's Parquet file or folder, usable as a file-stream source.

    A file stream needs a folder or a glob; a glob also lets more files of
    the same table arrive next to the first one.
    """
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def _stream_paths(spark: SparkSession, label: str, with_customers: bool = False):
    root = fresh_dir(spark, label)
    return root, SalesTable(f"{root}/table", with_customers=with_customers), f"{root}/_checkpoint"


def stream_clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw transaction file into a continuously cleaned table."""
    from tallyhouse.streaming import jobs as streaming

    _, table, checkpoint = _stream_paths(spark, "stream-clean")
    return streaming.stream_clean_transactions(
        spark, _file_glob(source_dir, "purchases"), table, checkpoint
    )


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the increment loads into daily sales; returns the table after catching up."""
    from tallyhouse.streaming import jobs as streaming

    _, table, checkpoint = _stream_paths(spark, "stream-daily")
    return streaming.stream_daily_sales(
        spark, _file_glob(source_dir, "purchase_batches"), table, checkpoint
    )


def stream_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the increment loads into per-customer totals."""
    from tallyhouse.streaming import jobs as streaming

    _, table, checkpoint = _stream_paths(spark, "stream-customers", with_customers=True)
    return streaming.stream_customer_totals(
        spark, _file_glob(source_dir, "purchase_batches"), table, checkpoint
    )


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the increment loads into per-load quality counts."""
    from tallyhouse.streaming import jobs as streaming

    root = fresh_dir(spark, "stream-quality")
    return streaming.stream_quality_counts(
        spark,
        _file_glob(source_dir, "purchase_batches"),
        f"{root}/quality_counts",
        f"{root}/_checkpoint",
    )


def sale_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every version of every sale with its validity period; returns the written rows."""
    tables, out = ShopTables(spark, source_dir), fresh_dir(spark, "version-history")
    pipeline.write_path(history.sale_version_history(tables.purchases, tables.purchase_batches), out)
    return spark.read.parquet(out)


def ingest_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add landed CSV lines to the sales history and write the cleaned table, the malformed
    lines and the counts per file; returns the cleaned rows."""
    tables = ShopTables(spark, source_dir)
    return history.ingest_lines(spark, tables.purchases, tables.landing_lines, fresh_dir(spark, "ingest"))


def sales_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which days' sales each daily load changed, with the figures before and after."""
    tables = ShopTables(spark, source_dir)
    return history.sales_restatements(tables.purchases, tables.purchase_batches)


def export_results_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages and write their six tables as CSV folders, verified by reading them back."""
    out = fresh_dir(spark, "export")
    pipeline.run_all_stages(spark, _zone(source_dir), out)
    return pipeline.export_csv(spark, out, f"{out}/csv")


def daily_sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every daily load and keep daily sales with profit current; returns the daily table."""
    t, table = ShopTables(spark, source_dir), SalesTable(fresh_dir(spark, "daily-refresh"))
    return refresh.daily_sales_refresh(spark, table, t.purchases, t.purchase_batches, t.customers, t.products)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly run on new storage: merge loads, check quality and publish eight tables."""
    t, root = ShopTables(spark, source_dir), fresh_dir(spark, "nightly")
    database = "nightly_" + root.rsplit("-", 1)[-1]
    return refresh.refresh_warehouse(spark, root, database, t.purchases, t.purchase_batches, t.customers, t.products)
