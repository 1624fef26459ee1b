"""Exact rank counts over large inputs without a global sort.

For each distinct value of a column (optionally within groups), how many rows
hold a smaller value, a larger value, or at most this value. Rows are first
counted per distinct value, so repeated values never gather in one task.
Distinct values are then placed in monotonic logarithmic buckets: a window
over bucket totals (at most tens of thousands of rows per group) gives the
rows below each bucket, and a window inside each bucket gives the rest. No
task ever orders more than one bucket's distinct values, and all counts are
exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 1024


def log_bucket(c: Column) -> Column:
    """Monotonic bucket of a number: 1024 buckets per doubling of |v|, signed.

    Equal values share a bucket and a smaller value never lands in a later
    bucket, which is all the exact counting needs; the logarithmic width
    keeps buckets of money amounts and counts evenly filled, and the number
    of buckets stays below about 80,000 for any value up to 10^12.
    """
    magnitude = F.floor(F.log2(F.abs(c).cast("double") + 1.0) * BUCKETS_PER_DOUBLING)
    return (F.signum(c.cast("double")) * magnitude).cast("bigint")


def value_ranks(values: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Per (group, distinct value): ``n_less``, ``n_greater``, ``n_upto`` and ``n_total`` rows.

    NULL values are left out; NULL group keys form a group of their own.
    """
    by = list(by or [])
    counts = (
        values.where(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", log_bucket(F.col(column)))
    )
    group = Window.partitionBy(*by)
    before = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(*by, "_b").agg(F.sum("_c").alias("_bt"))
    totals = totals.select(
        *[F.col(k).alias(f"_k_{k}") for k in by],
        F.col("_b").alias("_tb"),
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_below_bucket"),
        F.sum("_bt").over(group).alias("_n"),
    )
    same = [F.col("_b") == F.col("_tb")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in by]
    # Without groups the totals hold one row per bucket, a proven small bound.
    right = F.broadcast(totals) if not by else totals
    joined = counts.join(right, reduce(lambda a, b: a & b, same), "inner")
    inner = Window.partitionBy(*by, "_b").orderBy(column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    less = F.col("_below_bucket") + F.coalesce(F.sum("_c").over(inner), F.lit(0))
    ranked = joined.select(*by, column, "_c", "_n", less.alias("_less"))
    return ranked.select(
        *by,
        column,
        F.col("_less").cast("bigint").alias("n_less"),
        (F.col("_n") - F.col("_less") - F.col("_c")).cast("bigint").alias("n_greater"),
        (F.col("_less") + F.col("_c")).cast("bigint").alias("n_upto"),
        F.col("_n").cast("bigint").alias("n_total"),
    )
