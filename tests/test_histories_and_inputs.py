"""Sale histories, landed files, CSV input as shops write it, and single extreme rows."""

import os
from decimal import Decimal

import pytest

from tallyhouse import jobs, runs
from tallyhouse.duckdb_sql import duckdb_sql
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.enrichment import profit_column
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.csv_files import read_csv_rejects, read_csv_table
from tallyhouse.sources.landing import parse_landed_lines
from tallyhouse.streaming.jobs import stream_clean_transactions
from tests.helpers import assert_same_rows

HEADER = ",".join(f.name for f in TRANSACTIONS.fields)
LINE = "T{0},C1,P1,1,10.00,10.00,0.05,Card,completed,{1},1.00,0.50"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_version_history_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(runs.sale_version_history(spark, path), path, duckdb_sql("sale_version_history"))


def test_landed_sales_join_the_history(spark, tiny_dir):
    ids = {r.transaction_id for r in runs.ingest_landed_files(spark, tiny_dir).select("transaction_id").collect()}
    assert ids > {r.transaction_id for r in jobs.clean_transactions(spark, tiny_dir).select("transaction_id").collect()}


def test_preview_has_five_enriched_rows(spark, tiny_dir):
    assert len(jobs.preview_enriched(spark, tiny_dir).collect()) == 5


def test_csv_timestamps_in_every_spelling_and_malformed_lines_apart(spark, tmp_path):
    times = ["2024-03-01 09:00:00", "2024-03-01T09:00:00", "2024-03-01 09:00:00.123456"]
    bad = [LINE.format(8, times[0]).replace(",1,10.00", ",abc,10.00", 1), "T9,C1"]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *(LINE.format(i, t) for i, t in enumerate(times)), *bad]) + "\n")
    rows = read_csv_table(spark, str(tmp_path), TRANSACTIONS).orderBy("transaction_id").collect()
    assert [str(r.transaction_date) for r in rows] == ["2024-03-01 09:00:00"] * 2 + ["2024-03-01 09:00:00.123456"]
    rejects = read_csv_rejects(spark, str(tmp_path), TRANSACTIONS).collect()
    assert sorted((r.file_name, r.raw_line) for r in rejects) == sorted(("a.csv", b) for b in bad)


def test_very_long_field_is_parsed(spark):
    line = LINE.format(1, "2024-03-01 09:00:00").replace("Card", '"' + "x, " * 60_000 + '"')
    lines = spark.createDataFrame([("f", 2, line)], "file_name string, line_no int, line string")
    assert parse_landed_lines(lines).where("raw_line IS NULL").count() == 1


def test_profit_beyond_its_type_is_null(spark):
    rows = [(Decimal("100.00"), Decimal("1.00"), 2_000_000_000), (Decimal("3.00"), Decimal("1.00"), 2)]
    df = spark.createDataFrame(rows, "unit_price decimal(12,2), cost decimal(12,2), quantity int")
    assert [r.p for r in df.select(profit_column().alias("p")).collect()] == [None, Decimal("4.00")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
