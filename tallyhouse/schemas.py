"""Declared schemas of the shop's tables.

Every read uses one of these, so no job ever infers types. Money is
decimal(12,2), rates decimal(4,2) and timestamps are wall-clock values
without a zone (``timestamp_ntz``), so day boundaries never depend on the
session time zone.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(4, 2)
WEIGHT = T.DecimalType(6, 2)
# Sum of a money column: Spark widens decimal(12,2) by 10 digits.
MONEY_SUM = T.DecimalType(22, 2)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("weight_kg", WEIGHT),
        T.StructField("created_date", T.DateType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("discount_pct", RATE),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("shipping_cost", MONEY),
        T.StructField("tax_amount", MONEY),
    ]
)

LOAD_COLUMNS = ["load_id", "batch_date", "loaded_at"]

PURCHASE_BATCHES = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
    + TRANSACTIONS.fields
)

LANDING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CLEANED = T.StructType(
    TRANSACTIONS.fields + [T.StructField("data_quality", T.StringType())]
)

# The 29 columns of the enriched table, in output order.
ENRICHED_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "status",
    "quantity",
    "unit_price",
    "total_amount",
    "discount_pct",
    "shipping_cost",
    "tax_amount",
    "payment_method",
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "customer_segment",
    "country",
    "city",
    "signup_date",
    "customer_lifetime_days",
    "is_premium_customer",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "price",
    "cost",
    "profit",
    "profit_margin_pct",
    "is_high_value",
]

# Raw shop tables by their storage name.
TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "purchases": TRANSACTIONS,
    "purchase_batches": PURCHASE_BATCHES,
    "landing_lines": LANDING_LINES,
}
