"""Distributed, seeded generation of synthetic transactions for given customers and products.

Every value is a pure function of (seed, row index, purpose), drawn with
``xxhash64``, so the rows do not depend on partitioning or on the number of
executors and the same seed always gives the same table. Customer and
product ids are numbered densely once (distributed, without collecting them)
and each transaction picks an index uniformly; the choice is then resolved
with an equi-join, so neither dimension passes through the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import canonical_rows
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.session import materialize

# Value domains of generated transactions.
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal", "bank_transfer", "apple_pay"]
STATUSES = ["completed", "pending", "cancelled", "refunded"]
STATUS_WEIGHTS = [0.85, 0.08, 0.05, 0.02]
# Discount fractions, each equally likely: no discount three times in seven.
DISCOUNTS = ["0", "0", "0", "0.05", "0.10", "0.15", "0.20"]
TAX_RATE = Decimal("0.08")
FREE_SHIPPING_SHARE = 0.3
MAX_SHIPPING = 20
ID_DIGITS = 7

_TWO_53 = float(2**53)


def draw(seed: int, purpose: str) -> Column:
    """Uniform number in [0, 1) from the seed, the row index ``id`` and a purpose name."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), F.col("id"))
    return F.pmod(h, F.lit(2**53)).cast("double") / _TWO_53


def dense_index(df: DataFrame, column: str) -> DataFrame:
    """Number the rows 0..n-1 in ``column`` order in ``_idx``, distributed.

    Rows are sorted into ranges and numbered within each; the ranges before a row's
    own then add their sizes. Only those sizes, one row for each range, meet in one task.
    """
    # The id holds the partition above bit 33 and the row within it below.
    placed = materialize(df.orderBy(column).withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_id", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.col("_id") - F.shiftleft("_range", 33)
    return placed.join(starts, "_range").select(*df.columns, (F.col("_start") + within).alias("_idx"))


def _pick(u: Column, choices: list[str]) -> Column:
    """Element of ``choices`` chosen uniformly by ``u``."""
    arr = F.array(*[F.lit(c) for c in choices])
    return F.element_at(arr, (F.floor(u * len(choices)) + 1).cast("int"))


def _weighted(u: Column, choices: list[str], weights: list[float]) -> Column:
    out = None
    cumulative = 0.0
    for choice, w in zip(choices[:-1], weights[:-1]):
        cumulative += w
        out = (F.when(u < cumulative, F.lit(choice)) if out is None
               else out.when(u < cumulative, F.lit(choice)))
    return out.otherwise(F.lit(choices[-1]))


def synth_transactions(
    spark: SparkSession,
    customers: DataFrame,
    products: DataFrame,
    n: int = 10_000,
    as_of: datetime = datetime(2025, 1, 1),
    seed: int = 42,
) -> DataFrame:
    """``n`` valid transactions between the given customers and (positively priced) products."""
    cust = dense_index(customers.select("customer_id").where(F.col("customer_id").isNotNull())
                       .distinct(), "customer_id")
    prod = canonical_rows(products, "product_id").where(F.col("price") > 0)
    prod = dense_index(prod.select("product_id", "price"), "product_id")
    n_cust = cust.agg(F.count(F.lit(1))).first()[0]
    n_prod = prod.agg(F.count(F.lit(1))).first()[0]
    if n_cust == 0 or n_prod == 0:
        raise ValueError("need at least one customer and one priced product")

    start = as_of - timedelta(days=365)
    span_us = int((as_of - start).total_seconds() * 1_000_000)
    base = spark.range(n).select(
        "id",
        F.floor(draw(seed, "customer") * n_cust).cast("long").alias("_c"),
        F.floor(draw(seed, "product") * n_prod).cast("long").alias("_p"),
        (F.floor(draw(seed, "quantity") * 5) + 1).cast("int").alias("quantity"),
        _pick(draw(seed, "discount"), DISCOUNTS).cast("decimal(4,2)").alias("discount_pct"),
        _pick(draw(seed, "payment"), PAYMENT_METHODS).alias("payment_method"),
        _weighted(draw(seed, "status"), STATUSES, STATUS_WEIGHTS).alias("status"),
        (
            F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.floor(draw(seed, "time") * span_us) / 1_000_000)
        ).alias("transaction_date"),
        F.when(
            draw(seed, "free_shipping") < FREE_SHIPPING_SHARE, F.lit(Decimal("0.00"))
        ).otherwise(F.round(draw(seed, "shipping") * MAX_SHIPPING, 2)).cast("decimal(12,2)").alias(
            "shipping_cost"
        ),
    )
    rows = base.join(cust.withColumnRenamed("_idx", "_c"), "_c").join(
        prod.withColumnRenamed("_idx", "_p"), "_p"
    )
    unit = F.round(F.col("price") * (F.lit(1) - F.col("discount_pct")), 2).cast("decimal(12,2)")
    rows = rows.withColumn("unit_price", unit).withColumn(
        "total_amount", (F.col("unit_price") * F.col("quantity")).cast("decimal(12,2)")
    )
    tid = F.concat(
        F.lit("TXN"),
        F.when(F.length(F.col("id").cast("string")) >= ID_DIGITS, F.col("id").cast("string"))
        .otherwise(F.lpad(F.col("id").cast("string"), ID_DIGITS, "0")),
    )
    out = rows.select(
        tid.alias("transaction_id"),
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
        "discount_pct",
        "payment_method",
        "status",
        "transaction_date",
        "shipping_cost",
        F.round(F.col("total_amount") * TAX_RATE, 2).cast("decimal(12,2)").alias("tax_amount"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TRANSACTIONS.fields])


# Customer segments, drawn uniformly.
SEGMENTS = ["Premium", "Standard", "Basic"]

# Product categories and their subcategories, each drawn uniformly within its level.
CATEGORIES = {
    "Electronics": ["Laptop", "Phone", "Tablet", "Headphones"],
    "Clothing": ["Shirt", "Pants", "Shoes"],
    "Books": ["Fiction", "Educational"],
}

# Per subcategory: price range, weight range in kg, and markup of price over cost.
PRODUCT_SPECS = [
    ("Laptop", 500, 2500, 1.2, 2.5, "0.30"),
    ("Phone", 200, 1500, 0.15, 0.25, "0.35"),
    ("Tablet", 150, 1000, 0.3, 0.7, "0.35"),
    ("Headphones", 20, 400, 0.1, 0.5, "0.50"),
    ("Shirt", 15, 100, 0.2, 0.4, "0.60"),
    ("Pants", 30, 150, 0.4, 0.7, "0.60"),
    ("Shoes", 40, 250, 0.5, 1.2, "0.55"),
    ("Fiction", 10, 25, 0.3, 0.8, "0.35"),
    ("Educational", 30, 150, 0.8, 2.5, "0.30"),
]
SUPPLIERS = 20
MAX_STOCK = 500

# Invented name parts and places for generated customers.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Farah", "Goran", "Hana", "Ivo", "Juno"]
LAST_NAMES = ["Arden", "Brooks", "Castel", "Dunmore", "Ellery", "Fairlie", "Garrow", "Hollis"]
PLACES = [
    ("Northland", "Port Ellis", "NL-1"),
    ("Northland", "Cray Harbor", "NL-2"),
    ("Westmark", "Alder", "WM-1"),
    ("Westmark", "Brightwater", "WM-3"),
    ("Southreach", "Calloway", "SR-2"),
]
PRODUCT_WORDS = ["Nova", "Orbit", "Summit", "Harbor", "Ember", "Quill", "Atlas", "Willow"]


def _padded(prefix: str, digits: int) -> Column:
    s = F.col("id").cast("string")
    return F.concat(
        F.lit(prefix), F.when(F.length(s) >= digits, s).otherwise(F.lpad(s, digits, "0"))
    )


def _date_between(u: Column, first, last) -> Column:
    days = (last - first).days
    return F.date_add(F.lit(first.isoformat()).cast("date"), F.floor(u * (days + 1)).cast("int"))


def synth_customers(
    spark: SparkSession, n: int = 1_000, as_of: datetime = datetime(2025, 1, 1), seed: int = 42
) -> DataFrame:
    """``n`` customers with contact fields, a signup in the two years before ``as_of``
    and a uniformly drawn segment."""
    first = _pick(draw(seed, "first_name"), FIRST_NAMES)
    last = _pick(draw(seed, "last_name"), LAST_NAMES)
    place = F.element_at(
        F.array(*[F.struct(F.lit(c).alias("c"), F.lit(t).alias("t"), F.lit(s).alias("s"))
                  for c, t, s in PLACES]),
        (F.floor(draw(seed, "place") * len(PLACES)) + 1).cast("int"),
    )
    today = as_of.date()
    out = spark.range(n).select(
        _padded("CUST", 5).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.lower(F.concat_ws(".", first, last, F.col("id").cast("string"))).alias("_local"),
        F.format_string("555-%04d", F.floor(draw(seed, "phone") * 10000).cast("int")).alias("phone"),
        _date_between(draw(seed, "signup"), today - timedelta(days=730), today).alias("signup_date"),
        place["c"].alias("country"),
        place["t"].alias("city"),
        place["s"].alias("state"),
        F.format_string("%05d", F.floor(draw(seed, "zip") * 100000).cast("int")).alias("zip_code"),
        _pick(draw(seed, "segment"), SEGMENTS).alias("customer_segment"),
    )
    return out.select(
        "customer_id", "first_name", "last_name",
        F.concat(F.col("_local"), F.lit("@example.com")).alias("email"),
        "phone", "signup_date", "country", "city", "state", "zip_code", "customer_segment",
    )


def synth_products(
    spark: SparkSession, n: int = 100, as_of: datetime = datetime(2025, 1, 1), seed: int = 42
) -> DataFrame:
    """``n`` products; price, weight and markup depend on the subcategory.

    The nine-row specification table is broadcast; its size is fixed by the
    constants above, not by the data.
    """
    cats = list(CATEGORIES)
    category = _pick(draw(seed, "category"), cats)
    sub_u = draw(seed, "subcategory")
    subcategory = None
    for c in cats:
        choice = _pick(sub_u, CATEGORIES[c])
        subcategory = (F.when(category == c, choice) if subcategory is None
                       else subcategory.when(category == c, choice))
    specs = spark.createDataFrame(
        [(s, float(p0), float(p1), float(w0), float(w1), m) for s, p0, p1, w0, w1, m in PRODUCT_SPECS],
        "subcategory string, p0 double, p1 double, w0 double, w1 double, markup string",
    )
    today = as_of.date()
    base = spark.range(n).select(
        "id",
        category.alias("category"),
        subcategory.alias("subcategory"),
        draw(seed, "price").alias("_up"),
        draw(seed, "weight").alias("_uw"),
        _pick(draw(seed, "word"), PRODUCT_WORDS).alias("_word"),
        F.floor(draw(seed, "stock") * (MAX_STOCK + 1)).cast("int").alias("stock_quantity"),
        F.format_string("SUP%03d", (F.floor(draw(seed, "supplier") * SUPPLIERS) + 1).cast("int"))
        .alias("supplier_id"),
        _date_between(
            draw(seed, "created"), today - timedelta(days=3 * 365), today - timedelta(days=365)
        ).alias("created_date"),
    )
    joined = base.join(F.broadcast(specs), "subcategory")
    price = F.round(F.col("p0") + F.col("_up") * (F.col("p1") - F.col("p0")), 2).cast("decimal(12,2)")
    out = joined.select(
        _padded("PROD", 4).alias("product_id"),
        F.concat_ws(" ", F.col("_word"), F.col("subcategory")).alias("product_name"),
        "category",
        "subcategory",
        price.alias("price"),
        F.col("markup").cast("decimal(4,2)").alias("_markup"),
        "stock_quantity",
        "supplier_id",
        F.round(F.col("w0") + F.col("_uw") * (F.col("w1") - F.col("w0")), 2).cast("decimal(6,2)")
        .alias("weight_kg"),
        "created_date",
        "id",
    )
    return out.select(
        "product_id", "product_name", "category", "subcategory", "price",
        F.round(F.col("price") / (F.lit(1) + F.col("_markup")), 2).cast("decimal(12,2)").alias("cost"),
        "stock_quantity", "supplier_id", "weight_kg", "created_date",
    )
