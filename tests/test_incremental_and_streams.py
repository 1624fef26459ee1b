"""Incremental loads and streams end where a full rebuild ends, however they are fed."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.duckdb_sql import duckdb_sql
from tests.helpers import assert_same_rows


def test_load_lateness_matches_sql(spark, sf_dir):
    assert_same_rows(jobs.load_lateness(spark, sf_dir), sf_dir, duckdb_sql("load_lateness"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _sale(sale_id, customer, day):
    """A made-up sale of 5.00 on a day of March 2024."""
    at = datetime(2024, 3, day, 10)
    return (sale_id, customer, "P1", 1, Decimal("5.00"), Decimal("5.00"), None, None, "completed", at, None, None)


HISTORY = [_sale("T1", "C1", 1), _sale("T2", "C2", 1), _sale("T3", "C1", 2), _sale("T4", "C4", 3)]
# Moves a sale to another customer and day, empties a day, and adds a sale.
LOAD = [_sale("T1", "C2", 2), _sale("T4", "C4", 5), _sale("T5", "C5", 4)]


def _contents(spark, table):
    return [_rows(part(spark)) for part in (table.cleaned, table.daily_sales, table.customer_totals)]


def _as_batch(df, load_id):
    return df.selectExpr(f"'{load_id}' AS load_id", "timestamp_ntz'2024-03-09 00:00:00' AS loaded_at", "*")
