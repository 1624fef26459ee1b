"""Approximate reports for very large histories: distinct counts, quantiles, top sellers.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both are merged
map-side, so a group with a third of all rows still sends one small sketch
per partition. Top sellers use an exact grouped sum, whose map-side
combining already bounds the shuffle to one row per product and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviations: the 5% daily bound is five deviations, the 2% per-segment
# bound over three. Each halving of the deviation quadruples the sketch (and its cost).
DAILY_CUSTOMERS_RSD = 0.01
SEGMENT_BUYERS_RSD = 0.0065
# Rank error of percentile_approx is 1/accuracy of the group's row count.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_customers(cleaned: DataFrame) -> DataFrame:
    """Per sale day, a HyperLogLog estimate of distinct customers."""
    return cleaned.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.approx_count_distinct("customer_id", DAILY_CUSTOMERS_RSD).alias("approx_customers")
    )


def approx_distinct_customers(e: DataFrame) -> DataFrame:
    """Per segment as stored, a HyperLogLog estimate of distinct buyers."""
    return e.groupBy("customer_segment").agg(
        F.approx_count_distinct("customer_id", SEGMENT_BUYERS_RSD).alias("approx_buyers")
    )


def approx_order_value_quantiles(e: DataFrame) -> DataFrame:
    """Per category: exact count and sketch quantiles (0.5, 0.9, 0.99) of order value."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = e.groupBy("category").agg(
        F.count("total_amount").alias("transactions"), q.alias("_q")
    )
    return per.select(
        "category",
        "transactions",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_top_products(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most units; ties broken by product id."""
    units = cleaned.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("est_units"))
    return units.orderBy(F.col("est_units").desc(), F.col("product_id").asc_nulls_last()).limit(k)
