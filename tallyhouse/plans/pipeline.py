"""The daily batch run: clean, enrich and aggregate, writing each stage to its zone.

Storage under a root::

    raw/transactions, raw/customers, raw/products        landed input (CSV or Parquet)
    processed/transactions                               cleaned table
    processed/quarantine/transactions                    rejected raw rows with a reason
    processed/malformed/{transactions, customers, products}   CSV records that do not fit the schema
    processed/enriched                                   enriched table
    processed/aggregates/{daily_sales, category_perf, customer_ltv, product_perf}
    marts/{fct_sales, dim_customers, dim_products, dim_date}

Each stage reads what the previous one wrote, so a failed stage leaves
everything downstream of it untouched, and every write replaces earlier
contents so a rerun on the same input produces identical tables. Reports
such as the cleaning funnel are computed from the same inputs on request,
not by extra passes inside the writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import clean, cleaning_funnel, rejected_rows
from tallyhouse.operators.enrichment import enrich
from tallyhouse.plans import marts, metrics
from tallyhouse.schemas import CLEANED, CUSTOMERS, PRODUCTS, TRANSACTIONS
from tallyhouse.session import materialize
from tallyhouse.sources.csv_files import multiset_difference, read_csv_rejects, read_csv_table, same_rows, write_csv_table

CLEANED_PATH = "processed/transactions"
QUARANTINE_PATH = "processed/quarantine/transactions"
MALFORMED_PATH = "processed/malformed"
ENRICHED_PATH = "processed/enriched"
AGGREGATES_PATH = "processed/aggregates"
MARTS_PATH = "marts"

# Summary tables and the column holding each one's revenue.
SUMMARY_REVENUE = {
    "daily_sales": "total_revenue",
    "category_perf": "total_revenue",
    "customer_ltv": "lifetime_value",
    "product_perf": "total_revenue",
}


@dataclass(frozen=True)
class RawZone:
    """Where the three raw input tables are and in which format."""

    transactions: str
    customers: str
    products: str
    fmt: str = "csv"
    #: Whether quoted CSV fields may hold line breaks; a whole file is then read by one task.
    multi_line: bool = False

    @classmethod
    def under(cls, root: str, fmt: str = "csv") -> "RawZone":
        root = root.rstrip("/")
        return cls(f"{root}/raw/transactions", f"{root}/raw/customers", f"{root}/raw/products", fmt)

    @classmethod
    def parquet_tables(cls, folder: str) -> "RawZone":
        """A folder holding purchases.parquet, customers.parquet and products.parquet."""
        folder = folder.rstrip("/")
        return cls(
            f"{folder}/purchases.parquet",
            f"{folder}/customers.parquet",
            f"{folder}/products.parquet",
            "parquet",
        )

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            read_path(spark, self.transactions, TRANSACTIONS, self.fmt, self.multi_line),
            read_path(spark, self.customers, CUSTOMERS, self.fmt, self.multi_line),
            read_path(spark, self.products, PRODUCTS, self.fmt, self.multi_line),
        )

    def write_malformed(self, spark: SparkSession, out_root: str, *names: str) -> None:
        """Write the records of CSV inputs that do not fit their schema to ``processed/malformed``."""
        if self.fmt != "csv":
            return
        for name in names:
            schema = {"transactions": TRANSACTIONS, "customers": CUSTOMERS, "products": PRODUCTS}[name]
            rejects = read_csv_rejects(spark, getattr(self, name), schema, self.multi_line)
            write_path(rejects, _join(out_root, f"{MALFORMED_PATH}/{name}"))


def read_path(spark: SparkSession, path: str, schema, fmt: str = "parquet", multi_line: bool = False) -> DataFrame:
    if fmt == "csv":
        return read_csv_table(spark, path, schema, multi_line)
    return spark.read.schema(schema).format(fmt).load(path)


def write_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the contents of ``path`` with ``df``."""
    if fmt == "csv":
        write_csv_table(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def _join(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}"


@dataclass
class CleanResult:
    cleaned: DataFrame
    funnel: DataFrame
    status_counts: DataFrame
    rejected: DataFrame | None = None


def clean_job(
    spark: SparkSession,
    raw: RawZone,
    out_root: str,
    profile: str = "strict",
    quarantine: bool = False,
) -> CleanResult:
    """Clean the raw transactions and write them to ``processed/transactions``.

    Returns the written table (read back), the cleaning funnel and the
    status distribution of the written rows. With ``quarantine`` the
    rejected raw rows are written to ``processed/quarantine/transactions``.
    """
    tx = read_path(spark, raw.transactions, TRANSACTIONS, raw.fmt, raw.multi_line)
    raw.write_malformed(spark, out_root, "transactions")
    path = _join(out_root, CLEANED_PATH)
    write_path(clean(tx, profile=profile), path)
    schema = CLEANED if profile == "strict" else TRANSACTIONS
    written = spark.read.schema(schema).parquet(path)
    if profile == "strict":
        funnel = cleaning_funnel(tx)
    else:
        funnel = _row_counts({"initial_records": tx, "final_records": written})
    rejected = None
    if quarantine:
        qpath = _join(out_root, QUARANTINE_PATH)
        write_path(rejected_rows(tx), qpath)
        rejected = spark.read.parquet(qpath)
    return CleanResult(written, funnel, metrics.value_counts(written, "status"), rejected)


@dataclass
class EnrichResult:
    enriched: DataFrame
    row_counts: DataFrame


def enrich_job(
    spark: SparkSession, cleaned_path: str, raw: RawZone, out_root: str
) -> EnrichResult:
    """Enrich the cleaned table with both raw dimensions and write ``processed/enriched``."""
    cleaned = spark.read.schema(CLEANED).parquet(cleaned_path)
    _, customers, products = raw.read(spark)
    raw.write_malformed(spark, out_root, "customers", "products")
    path = _join(out_root, ENRICHED_PATH)
    write_path(enrich(cleaned, customers, products), path)
    written = spark.read.parquet(path)
    counts = _row_counts(
        {"cleaned": cleaned, "customers": customers, "products": products, "enriched": written}
    )
    return EnrichResult(written, counts)


def summary_tables(enriched: DataFrame) -> dict[str, DataFrame]:
    """The four summary tables, each sorted by its revenue measure, descending,
    with the group keys (ascending, NULLs last) breaking ties."""
    daily = metrics.daily_sales(enriched).orderBy(
        *metrics.desc_then_keys("total_revenue", ["transaction_date"])
    )
    return {
        "daily_sales": daily,
        "category_perf": metrics.category_performance(enriched),
        "customer_ltv": metrics.customer_lifetime_value(enriched),
        "product_perf": metrics.product_performance(enriched),
    }


def aggregate_job(spark: SparkSession, enriched: DataFrame, out_root: str) -> DataFrame:
    """Write the four summary tables; return (table_name, row_count, total_revenue).

    ``enriched`` should be materialized (a written table or a checkpoint) so
    that the four aggregations read it instead of recomputing the joins.
    Tables are written one after another and independently.
    """
    manifest = None
    for name, table in summary_tables(enriched).items():
        path = _join(out_root, f"{AGGREGATES_PATH}/{name}")
        write_path(table, path)
        row = spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(SUMMARY_REVENUE[name]).cast("decimal(22,2)").alias("total_revenue"),
        )
        row = row.select(F.lit(name).alias("table_name"), "row_count", "total_revenue")
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


def verify_read_back(name: str, table: DataFrame, back: DataFrame) -> None:
    """Raise if ``back`` does not hold exactly the rows of ``table``; only then are the differing rows counted."""
    if same_rows(table, back):
        return
    diff = multiset_difference(table, back).first()
    raise ValueError(f"{name}: read-back differs ({diff['missing']} missing, {diff['extra']} extra rows)")


def export_csv(spark: SparkSession, run_root: str, csv_root: str) -> DataFrame:
    """Write the six tables of a run as headered CSV folders under ``csv_root``, and verify them.

    Each folder is read back with the table's types and compared with the table as a
    multiset; a difference raises. Returns table_name, row_count, column_count and
    total_revenue of what was read back.
    """
    manifest = None
    for name, rel in STAGE_TABLES.items():
        table, path = spark.read.parquet(_join(run_root, rel)), _join(csv_root, name)
        write_csv_table(table, path)
        back = read_csv_table(spark, path, table.schema, multi_line=True)
        verify_read_back(name, table, back)
        revenue = F.sum(SUMMARY_REVENUE.get(name, "total_amount")).cast("decimal(22,2)")
        row = back.agg(F.count(F.lit(1)).alias("row_count"), revenue.alias("total_revenue")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(back.columns)).alias("column_count"), "total_revenue"
        )
        manifest = row if manifest is None else manifest.unionByName(row)
    return manifest


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


@dataclass
class RunResult:
    written: DataFrame
    funnel: DataFrame


def run_all_stages(spark: SparkSession, raw: RawZone, out_root: str) -> RunResult:
    """Clean, enrich and aggregate; return (table_name, row_count) of the six written tables."""
    cleaned = clean_job(spark, raw, out_root)
    enriched = enrich_job(spark, _join(out_root, CLEANED_PATH), raw, out_root)
    aggregate_job(spark, enriched.enriched, out_root)
    paths = {
        "cleaned": CLEANED_PATH,
        "enriched": ENRICHED_PATH,
        **{name: f"{AGGREGATES_PATH}/{name}" for name in SUMMARY_REVENUE},
    }
    written = _row_counts({n: spark.read.parquet(_join(out_root, p)) for n, p in paths.items()})
    return RunResult(written, cleaned.funnel)


STAGE_TABLES = {
    "cleaned": CLEANED_PATH,
    "enriched": ENRICHED_PATH,
    **{name: f"{AGGREGATES_PATH}/{name}" for name in SUMMARY_REVENUE},
}


def publish_tables(
    spark: SparkSession, out_root: str, database: str, location: str | None = None
) -> DataFrame:
    """Publish the six stage tables by name in ``database``.

    A name is an external table over the written folder, so nothing is copied;
    publishing again points the names at the new folders. Returns (table_name,
    row_count) as counted through the published names.
    """
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, rel in STAGE_TABLES.items():
        table, path = f"`{database}`.`{name}`", _join(out_root, rel)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet")
    return _row_counts({name: spark.table(f"`{database}`.`{name}`") for name in STAGE_TABLES})


MARTS = ("fct_sales", "dim_customers", "dim_products", "dim_date")


def build_marts(
    spark: SparkSession, raw: RawZone, out_root: str, names: tuple[str, ...] = MARTS
) -> dict[str, DataFrame]:
    """Write the named marts under ``marts/``; return them read back.

    Only the inputs of those marts are read. Sales are cleaned once, and kept in
    the shared folder if several marts need them.
    """
    tx, customers, products = raw.read(spark)
    cleaned = clean(tx)
    if len(set(names) - {"dim_products"}) > 1:
        cleaned = materialize(cleaned)
    plans = {
        "fct_sales": marts.fct_sales(cleaned, products),
        "dim_customers": marts.dim_customers(customers, cleaned),
        "dim_products": marts.dim_products(products),
        "dim_date": marts.dim_date(cleaned),
    }
    out = {}
    for name in names:
        path = _join(out_root, f"{MARTS_PATH}/{name}")
        write_path(plans[name], path)
        out[name] = spark.read.parquet(path)
    return out


def export_sample(cleaned: DataFrame, path: str, n: int = 10) -> DataFrame:
    """Write up to ``n`` cleaned rows (lowest transaction ids) as one headered CSV file.

    The limit is a bounded top-n, so no global sort happens; the chosen rows
    are read back from the written file with the declared schema.
    """
    sample = cleaned.orderBy(F.col("transaction_id").asc_nulls_last()).limit(n)
    write_csv_table(sample.coalesce(1), path)
    return read_csv_table(cleaned.sparkSession, path, CLEANED, multi_line=True)


def land_raw_tables(spark: SparkSession, source: RawZone, raw_root: str) -> DataFrame:
    """Write the three input tables as headered CSV folders under ``raw/``.

    Each folder is read back with the declared schema and compared with the
    input as a multiset; a difference raises. Returns (table_name, row_count).
    """
    target = RawZone.under(raw_root, fmt="csv")
    tx, customers, products = source.read(spark)
    pairs = {
        "customers": (customers, target.customers, CUSTOMERS),
        "products": (products, target.products, PRODUCTS),
        "transactions": (tx, target.transactions, TRANSACTIONS),
    }
    out = None
    for name, (df, path, schema) in pairs.items():
        write_csv_table(df, path)
        back = read_csv_table(spark, path, schema, multi_line=True)
        verify_read_back(name, df, back)
        row = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out
