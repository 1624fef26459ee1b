"""Sales summaries over enriched (or cleaned) transactions.

Revenue is ``sum(total_amount)`` over every status: pending, cancelled and
refunded sales count, as in the shop's own reports. Sums of money stay in
decimals (``decimal(22,2)``) and means are the exact decimal sum divided by
the count, as doubles. Every aggregation is a plain ``groupBy`` so Spark
combines rows map-side before the shuffle; sorts are only applied to final,
already aggregated outputs.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import mean, share_pct
from tallyhouse.operators.dedupe import canonical_rows
from tallyhouse.operators.ranking import value_ranks
from tallyhouse.schemas import MONEY_SUM


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of a money column as decimal(22,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(MONEY_SUM)


def money_sum_or_zero(c: str | Column) -> Column:
    """Money sum that is 0.00 instead of NULL when there is nothing to add."""
    return F.coalesce(money_sum(c), F.lit(Decimal("0.00")).cast(MONEY_SUM))


def desc_then_keys(measure: str, keys: list[str]) -> list[Column]:
    """Measure descending, then group keys ascending, NULLs last everywhere."""
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def sales_by_timestamp(e: DataFrame) -> DataFrame:
    """Measures per exact transaction timestamp with a non-distinct customer count."""
    return (
        e.groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_sum("total_amount").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            mean("total_amount").alias("avg_order_value"),
            F.count("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("transaction_date").asc_nulls_last())
    )


def daily_sales(e: DataFrame) -> DataFrame:
    """Measures per calendar day of the wall-clock timestamp, distinct customers."""
    return (
        e.groupBy(F.to_date("transaction_date").alias("transaction_date"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_sum("total_amount").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            mean("total_amount").alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("transaction_date").asc_nulls_last())
    )


def category_performance(e: DataFrame) -> DataFrame:
    """Per category as stored: counts, revenue, profit, mean row margin and mean value."""
    return (
        e.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_sum("total_amount").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            mean("profit_margin_pct").alias("avg_profit_margin"),
            mean("total_amount").alias("avg_transaction_value"),
        )
        .orderBy(*desc_then_keys("total_revenue", ["category"]))
    )


def customer_lifetime_value(e: DataFrame) -> DataFrame:
    """Per (customer, segment): transactions, value, profit, mean order, last purchase."""
    return (
        e.groupBy("customer_id", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            money_sum("total_amount").alias("lifetime_value"),
            money_sum("profit").alias("lifetime_profit"),
            mean("total_amount").alias("avg_order_value"),
            F.max("transaction_date").alias("last_purchase_date"),
        )
        .orderBy(*desc_then_keys("lifetime_value", ["customer_id", "customer_segment"]))
    )


def product_performance(e: DataFrame) -> DataFrame:
    """Per (product, name, category): times sold, units, revenue and profit."""
    keys = ["product_id", "product_name", "category"]
    return (
        e.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("times_sold"),
            F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
            money_sum("total_amount").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
        )
        .orderBy(*desc_then_keys("total_revenue", keys))
    )


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a bounded top-k (TakeOrderedAndProject):
    each partition keeps k rows, so nothing is globally sorted; the rank is
    then numbered over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def top_customers(e: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ranked."""
    clv = customer_lifetime_value(e)
    return top_k(clv, desc_then_keys("lifetime_value", ["customer_id", "customer_segment"]), k)


def top_products(e: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked."""
    keys = ["product_id", "product_name", "category"]
    return top_k(product_performance(e), desc_then_keys("total_revenue", keys), k)


def daily_category_revenue(e: DataFrame) -> DataFrame:
    """Transactions, revenue and profit per calendar day and category as stored."""
    return e.groupBy(F.to_date("transaction_date").alias("sale_date"), "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )


def category_share(e: DataFrame) -> DataFrame:
    """Revenue rank (ties share) and % share per category.

    The window runs over the category aggregate, one row per category, so it
    is small whatever the size of the sales history.
    """
    per = e.groupBy("category").agg(money_sum("total_amount").alias("total_revenue"))
    everything = Window.partitionBy()
    return per.select(
        "category",
        "total_revenue",
        F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())).cast("int").alias(
            "revenue_rank"
        ),
        share_pct(F.col("total_revenue"), F.sum("total_revenue").over(everything)).alias(
            "revenue_share_pct"
        ),
    )


def executive_summary(e: DataFrame) -> DataFrame:
    """One row: revenue, mean order value, transactions and distinct customers."""
    return e.agg(
        money_sum("total_amount").alias("total_revenue"),
        mean("total_amount").alias("avg_order_value"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def segment_summary(e: DataFrame) -> DataFrame:
    """Per segment as stored: distinct buyers, transactions, revenue, profit, revenue per buyer."""
    return (
        e.groupBy("customer_segment")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count(F.lit(1)).alias("transactions"),
            money_sum("total_amount").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
        )
        .withColumn(
            "revenue_per_buyer",
            F.try_divide(F.col("total_revenue").cast("double"), F.col("buyers").cast("double")),
        )
    )


def monthly_category_growth(e: DataFrame) -> DataFrame:
    """Monthly revenue per category against the immediately preceding month.

    The previous month is found with a lag over each category's months; a
    gap month gives NULL. The window sees one row per (category, month).
    """
    monthly = e.groupBy(
        F.trunc("transaction_date", "month").alias("month"), "category"
    ).agg(money_sum("total_amount").alias("revenue"))
    w = Window.partitionBy("category").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    out = monthly.select(
        "month",
        "category",
        "revenue",
        F.when(prev_month == F.add_months("month", -1), prev_rev).alias("prev_revenue"),
    )
    return out.withColumn(
        "growth_pct",
        F.try_divide(
            (F.col("revenue") - F.col("prev_revenue")).cast("double") * 100.0,
            F.col("prev_revenue").cast("double"),
        ),
    )


def calendar(first: Column, last: Column) -> Column:
    """Every date from ``first`` to ``last`` inclusive, as an exploded column."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY")))


def rolling_7day_revenue(cleaned: DataFrame) -> DataFrame:
    """Daily revenue over every day of the sales period, plus a trailing 7-day total.

    Days are one row each, so the ordered window covers at most a few
    thousand rows regardless of the number of sales.
    """
    daily = cleaned.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("total_amount").alias("revenue"),
    )
    days = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).select(
        calendar(F.col("lo"), F.col("hi")).alias("sale_date")
    )
    full = days.join(daily, "sale_date", "left").select(
        "sale_date",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("revenue", F.lit(Decimal("0.00")).cast(MONEY_SUM)).alias("revenue"),
    )
    w = Window.orderBy("sale_date").rowsBetween(-6, 0)
    return full.withColumn("revenue_7d", F.sum("revenue").over(w).cast(MONEY_SUM)).orderBy(
        "sale_date"
    )


def revenue_by_country(e: DataFrame) -> DataFrame:
    """Per country as stored: distinct buyers, transactions and revenue, highest revenue first."""
    return (
        e.groupBy("country")
        .agg(
            F.count_distinct("customer_id").alias("buyers"),
            F.count(F.lit(1)).alias("transactions"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .orderBy(*desc_then_keys("total_revenue", ["country"]))
    )


def payment_method_mix(cleaned: DataFrame) -> DataFrame:
    """Per payment method: transactions, revenue and share of all revenue."""
    per = cleaned.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("total_amount").alias("total_revenue"),
    )
    return per.withColumn(
        "revenue_share_pct",
        share_pct(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy())),
    )


STATUSES = ["COMPLETED", "PENDING", "CANCELLED", "REFUNDED"]


def status_rates_by_category(e: DataFrame) -> DataFrame:
    """Per category: counts by normalized status, the rest as other, refund and cancel rates."""
    counts = [F.count_if(F.col("status") == s).alias(s.lower()) for s in STATUSES]
    per = e.groupBy("category").agg(F.count(F.lit(1)).alias("transactions"), *counts)
    other = F.col("transactions") - sum((F.col(s.lower()) for s in STATUSES), F.lit(0))
    return per.select(
        "category",
        "transactions",
        *[s.lower() for s in STATUSES],
        other.cast("bigint").alias("other"),
        (F.col("refunded") / F.col("transactions")).alias("refund_rate"),
        (F.col("cancelled") / F.col("transactions")).alias("cancel_rate"),
    )


def discount_impact(e: DataFrame) -> DataFrame:
    """Per discount fraction: transactions, units, revenue, profit and mean row margin."""
    return (
        e.groupBy("discount_pct")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("quantity").cast("bigint").alias("units"),
            money_sum("total_amount").alias("total_revenue"),
            money_sum("profit").alias("total_profit"),
            mean("profit_margin_pct").alias("avg_profit_margin"),
        )
        .orderBy(F.col("discount_pct").asc_nulls_last())
    )


def loss_sales_by_product(e: DataFrame) -> DataFrame:
    """Per product sold at a loss: loss-making sales, total loss and their revenue."""
    return (
        e.where(F.col("profit") < 0)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("loss_transactions"),
            money_sum("profit").alias("total_loss"),
            money_sum("total_amount").alias("loss_revenue"),
        )
        .orderBy(F.col("total_loss").asc_nulls_last(), F.col("product_id").asc_nulls_last())
    )


def supplier_performance(cleaned: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier, over sales matched to the canonical row of their product."""
    dim = canonical_rows(products, "product_id").select("product_id", "supplier_id", "cost")
    sales = cleaned.join(dim, "product_id", "inner")
    row_profit = (F.col("unit_price") - F.col("cost")) * F.col("quantity")
    return sales.groupBy("supplier_id").agg(
        F.count_distinct("product_id").alias("products_sold"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum(row_profit).alias("total_profit"),
    )


def gross_order_value_daily(cleaned: DataFrame) -> DataFrame:
    """Per day: net sales, shipping, tax and their sum."""
    per = cleaned.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        money_sum("total_amount").alias("net_revenue"),
        money_sum_or_zero("shipping_cost").alias("shipping"),
        money_sum_or_zero("tax_amount").alias("tax"),
    )
    gross = (F.col("net_revenue") + F.col("shipping") + F.col("tax")).cast("decimal(24,2)")
    return per.withColumn("gross_revenue", gross)


def weekday_hour_heatmap(cleaned: DataFrame) -> DataFrame:
    """All 168 (ISO weekday, hour) cells; empty cells hold zeros.

    Sales are aggregated first; the 168-row grid is then joined to at most
    168 aggregated rows.
    """
    per = cleaned.groupBy(
        (F.weekday("transaction_date") + 1).cast("int").alias("iso_weekday"),
        F.hour("transaction_date").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("total_amount").alias("revenue"),
    )
    grid = (
        cleaned.sparkSession.range(7 * 24)
        .select(
            (F.col("id") / 24 + 1).cast("int").alias("iso_weekday"),
            (F.col("id") % 24).cast("int").alias("hour"),
        )
    )
    return (
        grid.join(F.broadcast(per), ["iso_weekday", "hour"], "left")
        .select(
            "iso_weekday",
            "hour",
            F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
            F.coalesce("revenue", F.lit(Decimal("0.00")).cast(MONEY_SUM)).alias("revenue"),
        )
        .orderBy("iso_weekday", "hour")
    )


SEGMENTS = ["Premium", "Standard", "Basic"]


def segment_category_matrix(e: DataFrame) -> DataFrame:
    """Per category: revenue from Premium, Standard, Basic and any other segment."""
    seg = F.col("customer_segment")
    known = seg.isin(*SEGMENTS)
    cells = [
        money_sum_or_zero(F.when(seg == s, F.col("total_amount"))).alias(f"{s.lower()}_revenue")
        for s in SEGMENTS
    ]
    other = money_sum_or_zero(
        F.when(~F.coalesce(known, F.lit(False)), F.col("total_amount"))
    ).alias("other_revenue")
    return e.groupBy("category").agg(*cells, other)


def category_rollup(e: DataFrame) -> DataFrame:
    """ROLLUP(category, subcategory, product_id) labelled by level."""
    gid = F.grouping_id("category", "subcategory", "product_id")
    return (
        e.rollup("category", "subcategory", "product_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            money_sum("total_amount").alias("revenue"),
            gid.alias("_gid"),
        )
        .select(
            F.when(F.col("_gid") == 0, "product")
            .when(F.col("_gid") == 1, "subcategory")
            .when(F.col("_gid") == 3, "category")
            .otherwise("total")
            .alias("level"),
            "category",
            "subcategory",
            "product_id",
            "transactions",
            "revenue",
        )
    )


PERCENTILES = {"p50": Decimal("0.5"), "p90": Decimal("0.9"), "p99": Decimal("0.99")}


def order_value_percentiles(e: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of total_amount per category.

    The percentile for q is the smallest value whose running count reaches
    ceil(q × n). Running counts come from bucketed exact rank counts per
    category (:func:`tallyhouse.operators.ranking.value_ranks`), so no task
    orders all amounts of a large category.
    """
    ranks = value_ranks(e.select("category", "total_amount"), "total_amount", by=["category"])
    picks = []
    for name, q in PERCENTILES.items():
        target = F.ceil(F.col("n_total") * F.lit(q))
        picks.append(F.min(F.when(F.col("n_upto") >= target, F.col("total_amount"))).alias(name))
    pct = ranks.groupBy(F.col("category").alias("_cat")).agg(
        F.max("n_total").alias("transactions"), *picks
    )
    # Categories whose amounts are all NULL still get a row, with NULL percentiles.
    all_categories = e.select("category").distinct()
    return all_categories.join(pct, F.col("category").eqNullSafe(F.col("_cat")), "left").select(
        "category",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        *[F.col(n).cast("decimal(12,2)").alias(n) for n in PERCENTILES],
    )


def value_counts(df: DataFrame, column: str, count_name: str = "transaction_count") -> DataFrame:
    """Rows per value of ``column`` (NULL a group), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())
    )


def stock_monitor(
    products: DataFrame,
    cleaned: DataFrame,
    as_of: date = date(2025, 1, 1),
    window_days: int = 30,
    low_days: int = 14,
) -> DataFrame:
    """Per product: stock value, units sold in the trailing window, days of cover, state."""
    dim = canonical_rows(products, "product_id").select("product_id", "stock_quantity", "cost")
    d = F.to_date("transaction_date")
    start = F.date_sub(F.lit(as_of), window_days)
    sold = (
        cleaned.where((d >= start) & (d < F.lit(as_of)))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("_units"))
    )
    units = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    cover = F.try_divide(
        F.col("stock_quantity").cast("double"),
        F.col("units_sold_30d").cast("double") / float(window_days),
    )
    out = dim.join(sold, "product_id", "left").select(
        "product_id",
        "stock_quantity",
        (F.col("stock_quantity") * F.col("cost")).cast("decimal(23,2)").alias("stock_value"),
        units.alias("units_sold_30d"),
    )
    out = out.withColumn(
        "days_of_cover", F.when(F.col("units_sold_30d") > 0, cover)
    )
    state = (
        F.when(F.col("stock_quantity").isNull(), F.lit(None).cast("string"))
        .when(F.col("stock_quantity") == 0, "out")
        .when(F.col("days_of_cover") < low_days, "low")
        .otherwise("ok")
    )
    return out.withColumn("stock_state", state)


def head(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """A preview of ``n`` rows; with ``order_by`` the first ``n`` in that order.

    Ordered previews plan as a bounded top-n, so nothing is sorted globally.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
