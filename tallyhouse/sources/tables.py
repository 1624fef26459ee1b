"""Load the shop's tables with their declared schemas.

Tables live one per path under a root: ``<root>/<name>.parquet`` by default,
or ``<root>/<name>`` for folders of CSV files. The schema is always given, so
no read scans data to infer types, and Parquet scans get column pruning and
filter pushdown from Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import TABLES

PARQUET = "parquet"


def table_path(root: str, name: str, fmt: str = PARQUET) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if fmt == PARQUET else f"{root}/{name}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = PARQUET,
    schema: StructType | None = None,
) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    schema = schema or TABLES[name]
    if fmt == PARQUET:
        return spark.read.schema(schema).parquet(table_path(root, name, fmt))
    if fmt == "csv":
        from tallyhouse.sources.csv_files import read_csv_table

        return read_csv_table(spark, table_path(root, name, fmt), schema)
    return spark.read.schema(schema).format(fmt).load(table_path(root, name, fmt))


class ShopTables:
    """Lazy handles on the raw tables under one root."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = PARQUET):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.fmt)

    @property
    def purchases(self) -> DataFrame:
        return self["purchases"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def purchase_batches(self) -> DataFrame:
        return self["purchase_batches"]

    @property
    def landing_lines(self) -> DataFrame:
        return self["landing_lines"]
