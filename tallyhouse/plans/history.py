"""Versions of sales, revenue by order status, and persons behind customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import TRANSACTION_COLUMNS, amounts_valid, clean, keys_present
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import ordering_struct
from tallyhouse.operators.spreading import spread
from tallyhouse.schemas import MONEY_SUM
from tallyhouse.sources.landing import landing_file_counts, parse_landed_lines

STATUSES = ("COMPLETED", "PENDING", "CANCELLED", "REFUNDED")


def monthly_revenue_by_status(cleaned: DataFrame) -> DataFrame:
    """Revenue per calendar month, split by order status; the parts add up to booked_revenue."""
    amount, status = F.col("total_amount"), F.col("status")

    def revenue(rows: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast(MONEY_SUM).alias(name)

    known = F.coalesce(status.isin(*STATUSES), F.lit(False))
    month = F.trunc(F.to_date("transaction_date"), "month").alias("sale_month")
    return (
        cleaned.groupBy(month)
        .agg(
            revenue(F.lit(True), "booked_revenue"),
            *[revenue(status == s, f"{s.lower()}_revenue") for s in STATUSES],
            revenue(~known, "other_revenue"),
        )
        .orderBy("sale_month")
    )


def sale_version_history(purchases: DataFrame, batches: DataFrame) -> DataFrame:
    """Every distinct version of every sale with its validity period and first load.

    Versions are ordered so that the last one is the row that cleaning keeps. A
    version found in ``purchases`` has no load time.
    """
    keep = F.col("transaction_id").isNotNull()
    first = purchases.where(keep).select(*TRANSACTION_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    loads = batches.where(keep).select(*TRANSACTION_COLUMNS, F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    # All versions of a sale are sent to one task, once.
    versions = spread(first.unionByName(loads), "transaction_id").groupBy(*TRANSACTION_COLUMNS).agg(
        F.min("loaded_at").alias("earliest"), F.bool_or(F.col("loaded_at").isNull()).alias("exported")
    )
    rest = [F.col(c).desc_nulls_first() for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "transaction_date")]
    ordered = Window.partitionBy("transaction_id").orderBy(F.col("transaction_date").asc(), *rest)
    following = F.lead("transaction_date").over(ordered)
    return versions.select(
        *TRANSACTION_COLUMNS,
        F.row_number().over(ordered).alias("version_no"),
        F.col("transaction_date").alias("valid_from"),
        following.alias("valid_to"),
        F.lead(F.lit(True)).over(ordered).isNull().alias("is_current"),
        F.when(~F.col("exported"), F.col("earliest")).alias("first_loaded_at"),
    )


def sales_restatements(purchases: DataFrame, batches: DataFrame) -> DataFrame:
    """Days whose sales each load changed, with their number and revenue before and after it.

    Loads follow their first loaded_at, then load_id. Every load is not replayed: for each
    sale, the version that counts after each load that has one is found in one pass, and
    a change takes the old version off its day and puts the new one on its own. Adding up
    these signed differences day by day gives the figures.
    """
    columns = [F.col(c) for c in TRANSACTION_COLUMNS]
    order = batches.groupBy("load_id").agg(F.min("loaded_at").alias("at")).select("load_id", F.struct("at", "load_id").alias("load"))
    none = F.lit(None).cast(order.schema["load"].dataType)
    rows = purchases.select(*columns, none.alias("load")).unionByName(batches.join(order, "load_id").select(*columns, "load"))
    rows = rows.where("transaction_id IS NOT NULL")
    counts = keys_present() & amounts_valid(check_total=True)
    sale = F.when(counts, F.struct(F.to_date("transaction_date").alias("day"), F.col("total_amount").alias("amount")))
    version = F.struct(ordering_struct(rows.drop("load"), "transaction_id", "transaction_date").alias("place"), sale.alias("sale"))
    best = rows.groupBy("transaction_id", "load").agg(F.min(version).alias("version"))

    # The history has no load and comes first.
    in_order = Window.partitionBy("transaction_id").orderBy(F.asc_nulls_first("load"))
    after = F.min("version").over(in_order.rowsBetween(Window.unboundedPreceding, 0))["sale"]
    before = F.min("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))["sale"]
    changes = best.select("load", before.alias("before"), after.alias("after")).where("load IS NULL OR NOT before <=> after")
    signed = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("sale")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("sale"))))
    signed = changes.select("load", signed.alias("change")).where("change.sale IS NOT NULL")
    days = signed.groupBy("load", F.col("change.sale.day").alias("sale_date")).agg(
        F.sum("change.sign").alias("n"), F.sum(F.col("change.sign") * F.col("change.sale.amount")).cast(MONEY_SUM).alias("revenue")
    )
    of_day = Window.partitionBy("sale_date").orderBy(F.asc_nulls_first("load")).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("n_after", F.sum("n").over(of_day)).withColumn("revenue_after", F.sum("revenue").over(of_day).cast(MONEY_SUM))
    return days.where("load IS NOT NULL AND (n <> 0 OR revenue <> 0)").select(
        "load.load_id",
        "sale_date",
        (F.col("n_after") - F.col("n")).alias("transactions_before"),
        F.col("n_after").alias("transactions_after"),
        (F.col("revenue_after") - F.col("revenue")).cast(MONEY_SUM).alias("revenue_before"),
        F.col("revenue_after"),
    )


def customer_identities(customers: DataFrame) -> DataFrame:
    """Accounts that share an email address, directly or through others, grouped into persons.

    Addresses are compared without outer spaces and letter case; missing and blank
    ones link nothing. An address is tied to one of its accounts, so one that very
    many accounts share makes no more links than accounts.
    """
    email = F.upper(F.trim("email"))
    accounts = customers.select("customer_id", email.alias("email")).distinct()
    usable = accounts.where("email <> ''")
    least = usable.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = usable.join(least, "email").select(F.col("customer_id").alias("a"), "b")
    persons = connected_components(links).select(F.col("node").alias("customer_id"), "component")
    named = accounts.select("customer_id").distinct().join(persons, "customer_id", "left")
    named = named.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    sizes = named.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return named.join(sizes, "person_id").select("customer_id", "person_id", "accounts")


def ingest_lines(spark: SparkSession, purchases: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Add landed CSV lines (file_name, line_no, line) to the sales history; returns the cleaned sales.

    Writes under ``out``, replacing earlier contents: ``parsed`` (every line, parsed once),
    ``quarantine`` (the malformed lines' file, number and text), ``file_counts`` (good and
    malformed lines per file) and ``cleaned``. Loading a file again changes nothing, because
    each sale is kept once.
    """
    parse_landed_lines(lines).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    rejects = parsed.where("raw_line IS NOT NULL").select("file_name", "line_no", "raw_line")
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    landing_file_counts(parsed).write.mode("overwrite").parquet(f"{out}/file_counts")
    landed = parsed.where("raw_line IS NULL").select(*TRANSACTION_COLUMNS)
    clean(purchases.select(*TRANSACTION_COLUMNS).unionByName(landed)).write.mode("overwrite").parquet(f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned")
