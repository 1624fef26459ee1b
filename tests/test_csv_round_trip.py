"""Headered CSV folders read back exactly what was written."""

import os
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyhouse.schemas import CUSTOMERS, TRANSACTIONS
from tallyhouse.session import fresh_dir
from tallyhouse.sources.csv_files import multiset_difference, read_csv_rejects, read_csv_table, same_rows, write_csv_table


def test_awkward_text_survives(spark):
    # Made-up customers whose fields hold the characters CSV handling tends to lose.
    rows = [
        ("C1", "  Ana ", "O'Neil, Jr.", 'say "hi"', "", date(2024, 1, 1), "GR", "Αθήνα", None, "00501", "Premium"),
        ("C2", "\ttab", "日本語", None, "555-0101", None, "FR ", "Paris", "IDF", "02134-0001", None),
        ("C2", "\ttab", "日本語", None, "555-0101", None, "FR ", "Paris", "IDF", "02134-0001", None),
        ("C3", "x" * 120, "back\\slash", "a,b", '""', date(2023, 12, 31), None, "", "", "", "basic "),
    ]
    df = spark.createDataFrame(rows, CUSTOMERS)
    path = fresh_dir(spark, "csv-test")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, CUSTOMERS)
    diff = multiset_difference(df, back).first()
    assert (diff["missing"], diff["extra"]) == (0, 0)
    assert back.where("phone = ''").count() == 1
    assert back.where("state IS NULL").count() == 1


def test_money_and_microseconds_survive(spark):
    rows = [
        ("T1", "C1", "P1", 3, D("10.05"), D("30.15"), D("0.05"), "card", "completed",
         datetime(2024, 3, 1, 9, 0, 0, 123456), D("0.00"), D("-1.25")),
        ("T2", None, None, None, None, None, None, None, None,
         datetime(2024, 12, 31, 23, 59, 59, 1), None, None),
    ]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    path = fresh_dir(spark, "csv-test")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, TRANSACTIONS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    local = path.replace("file:", "")
    first = sorted(f for f in os.listdir(local) if f.endswith(".csv"))[0]
    with open(os.path.join(local, first), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(f.name for f in TRANSACTIONS.fields)


def test_every_query_leaves_out_the_same_malformed_lines(spark):
    # Made-up file whose second line has text in the number column.
    schema = StructType([StructField("name", StringType()), StructField("quantity", IntegerType())])
    path = fresh_dir(spark, "csv-test")
    spark.createDataFrame([("name,quantity\na,1\nb,abc\nc,3",)], "value string").coalesce(1).write.text(path)
    table = read_csv_table(spark, path, schema)
    assert table.count() == 2
    assert [r.name for r in table.select("name").collect()] == ["a", "c"]
    assert [r.raw_line for r in read_csv_rejects(spark, path, schema).collect()] == ["b,abc"]


def test_rows_are_compared_with_their_number(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "name string, town string")

    rows = [("a", None), ("a", None), (None, "a"), ("", "b")]
    assert same_rows(table(*rows), table(*reversed(rows)))
    assert same_rows(table(), table())
    assert not same_rows(table(*rows), table(*rows[1:]))
    assert not same_rows(table(*rows), table(rows[0], *rows[2:], rows[2]))
    assert not same_rows(table(("a", None)), table((None, "a")))
    assert not same_rows(table(("", "b")), table((None, "b")))
