"""Star enrichment of cleaned transactions.

Cleaned transactions are left-joined to customers on customer_id and to
products on product_id, raw: a repeated dimension key repeats the sale, and
an unknown key keeps it once with NULL attributes. Derived columns:

* ``customer_lifetime_days``: calendar days from signup to the sale (may be negative),
* ``is_premium_customer``: segment is exactly ``Premium``,
* ``profit``: (unit_price − cost) × quantity,
* ``profit_margin_pct``: profit × 100 / total_amount, 2 places, NULL on a zero total,
* ``is_high_value``: total_amount >= 500.

The joins are plain equi-joins. Small dimensions are left to Spark, which
broadcasts them below its threshold. Of a large one each task holds its part in
memory and the sales, of which there are many more, pass by without being sorted.
Adaptive execution splits skewed partitions (a hot customer such as a
guest-checkout account) in either case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.spreading import input_bytes
from tallyhouse.schemas import ENRICHED_COLUMNS

CUSTOMER_ATTRIBUTES = [
    "first_name",
    "last_name",
    "email",
    "customer_segment",
    "country",
    "city",
    "signup_date",
]
PRODUCT_ATTRIBUTES = ["product_name", "category", "subcategory", "price", "cost"]

PREMIUM_SEGMENT = "Premium"
HIGH_VALUE_THRESHOLD = 500
#: Dimensions read from more bytes than this are too large to send to every task.
LARGE_DIMENSION = 16 << 20


def _dimension(df: DataFrame, *columns: str) -> DataFrame:
    """The dimension's columns, joined without sorting if it is large."""
    dim = df.select(*columns)
    return dim.hint("shuffle_hash") if input_bytes(dim) > LARGE_DIMENSION else dim


def attach_customers(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join to every customers row with the same id (repeats multiply sales)."""
    dim = _dimension(customers, "customer_id", *CUSTOMER_ATTRIBUTES)
    return tx.join(dim, on="customer_id", how="left")


def attach_products(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Left join to every products row with the same id (repeats multiply sales)."""
    dim = _dimension(products, "product_id", *PRODUCT_ATTRIBUTES)
    return tx.join(dim, on="product_id", how="left")


def profit_column() -> F.Column:
    """(unit_price − cost) × quantity as decimal(12,2); NULL without a cost or beyond that type."""
    return ((F.col("unit_price") - F.col("cost")) * F.col("quantity")).try_cast("decimal(12,2)")


def margin_column(profit: F.Column, total: F.Column) -> F.Column:
    """Rounded half away from zero to 2 places; NULL for a zero total or beyond decimal(12,2)."""
    return F.round(F.try_divide(profit * 100, total), 2).try_cast("decimal(12,2)")


def enrich(
    cleaned: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    premium_segment: str = PREMIUM_SEGMENT,
    high_value_threshold: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """The 29-column enriched table: cleaned sales with attributes and derived columns."""
    joined = attach_products(attach_customers(cleaned, customers), products)
    derived = (
        joined.withColumn(
            "customer_lifetime_days",
            F.datediff(F.to_date("transaction_date"), F.col("signup_date")).cast("int"),
        )
        .withColumn(
            "is_premium_customer",
            F.col("customer_segment").eqNullSafe(F.lit(premium_segment)),
        )
        .withColumn("profit", profit_column())
        .withColumn("profit_margin_pct", margin_column(F.col("profit"), F.col("total_amount")))
        .withColumn(
            "is_high_value",
            F.coalesce(F.col("total_amount") >= high_value_threshold, F.lit(False)),
        )
    )
    return derived.select(*ENRICHED_COLUMNS)
