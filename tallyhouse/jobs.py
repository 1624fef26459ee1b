"""Report entry points: each takes a session and the folder of raw tables.

These are the functions a scheduler or notebook calls. Every one reads the
raw tables under ``source_dir`` with their declared schemas, runs the
cleaning and enrichment stages lazily, and returns the report as a
DataFrame; nothing is collected or written here. Jobs that write tables live
in :mod:`tallyhouse.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import clean, cleaning_funnel as _funnel, rejected_rows
from tallyhouse.operators.dedupe import survivors
from tallyhouse.operators.enrichment import enrich
from tallyhouse.plans import customers as cust
from tallyhouse.plans import history, marts, metrics, quality
from tallyhouse.sources.tables import ShopTables


def _cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(ShopTables(spark, source_dir).purchases)


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ShopTables(spark, source_dir)
    return enrich(clean(t.purchases), t.customers, t.products)


# Cleaning


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly cleaned transactions (13 columns)."""
    return _cleaned(spark, source_dir)


def clean_transactions_lenient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient cleaning: dedup, key check and price/quantity check, no total check or quality flag."""
    return clean(ShopTables(spark, source_dir).purchases, profile="lenient")


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One deterministic row per transaction id (latest version), before any validation."""
    return survivors(ShopTables(spark, source_dir).purchases)


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row funnel of strict cleaning: rows removed by each rule and percent retained."""
    return _funnel(ShopTables(spark, source_dir).purchases)


def rejected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row strict cleaning drops, with the rule that dropped it."""
    return rejected_rows(ShopTables(spark, source_dir).purchases)


def cleaned_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status distribution of cleaned transactions, most frequent first."""
    return metrics.value_counts(_cleaned(spark, source_dir), "status")


def raw_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status distribution of the raw file as delivered, most frequent first."""
    return metrics.value_counts(ShopTables(spark, source_dir).purchases, "status")


def amount_check_float(spark: SparkSession, source_dir: str) -> DataFrame:
    """The floating-point amount check per cleaned transaction, for comparison with the exact one."""
    return quality.amount_check_float(_cleaned(spark, source_dir))


# Enrichment and the four summary tables


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned transactions with customer and product attributes, tenure, profit, margin and flags."""
    return _enriched(spark, source_dir)


def sales_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measures per exact transaction timestamp, with a non-distinct customer count."""
    return metrics.sales_by_timestamp(_enriched(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: transactions, revenue, profit, mean order value, distinct customers."""
    return metrics.daily_sales(_enriched(spark, source_dir))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: transactions, revenue, profit, mean row margin and mean value."""
    return metrics.category_performance(_enriched(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and segment: transactions, value, profit, mean order and last purchase."""
    return metrics.customer_lifetime_value(_enriched(spark, source_dir))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, name and category: times sold, units, revenue and profit."""
    return metrics.product_performance(_enriched(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime value, ranked."""
    return metrics.top_customers(_enriched(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue, ranked."""
    return metrics.top_products(_enriched(spark, source_dir))


# Reports over enriched rows


def daily_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, revenue and profit per calendar day and category."""
    return metrics.daily_category_revenue(_enriched(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue rank and percentage share of all revenue."""
    return metrics.category_share(_enriched(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: revenue, mean order value, transactions, distinct customers."""
    return metrics.executive_summary(_enriched(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer segment: buyers, transactions, revenue, profit, revenue per buyer."""
    return metrics.segment_summary(_enriched(spark, source_dir))


def monthly_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per category against the same category's previous month."""
    return metrics.monthly_category_growth(_enriched(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, transactions and revenue per customer country."""
    return metrics.revenue_by_country(_enriched(spark, source_dir))


def status_rates_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: transactions by status and the refund and cancellation rates."""
    return metrics.status_rates_by_category(_enriched(spark, source_dir))


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per discount level: transactions, units, revenue, profit and mean margin."""
    return metrics.discount_impact(_enriched(spark, source_dir))


def loss_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold at a loss: loss-making sales, total loss and their revenue."""
    return metrics.loss_sales_by_product(_enriched(spark, source_dir))


def segment_category_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue pivot: one row per category, one column per customer segment."""
    return metrics.segment_category_matrix(_enriched(spark, source_dir))


def category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and revenue rolled up product → subcategory → category → total."""
    return metrics.category_rollup(_enriched(spark, source_dir))


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order value per category."""
    return metrics.order_value_percentiles(_enriched(spark, source_dir))


def high_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched transactions with and without the high-value flag."""
    return metrics.value_counts(_enriched(spark, source_dir), "is_high_value")


def segment_transaction_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched transactions (not customers) per segment, most frequent first."""
    return metrics.value_counts(_enriched(spark, source_dir), "customer_segment")


def enriched_numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, min and max of order total, profit and margin."""
    return quality.enriched_numeric_profile(_enriched(spark, source_dir))


# Reports over cleaned rows


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue over every day of the period with a trailing seven-day total."""
    return metrics.rolling_7day_revenue(_cleaned(spark, source_dir))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, revenue and revenue share per payment method."""
    return metrics.payment_method_mix(_cleaned(spark, source_dir))


def gross_order_value_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: net sales, shipping, tax and gross order value."""
    return metrics.gross_order_value_daily(_cleaned(spark, source_dir))


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and revenue for all 168 weekday × hour cells."""
    return metrics.weekday_hour_heatmap(_cleaned(spark, source_dir))


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: products sold, transactions, units, revenue and profit."""
    t = ShopTables(spark, source_dir)
    return metrics.supplier_performance(clean(t.purchases), t.products)


def stock_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: stock value, units sold in the last 30 days, days of cover, stock state."""
    t = ShopTables(spark, source_dir)
    return metrics.stock_monitor(t.products, clean(t.purchases))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per buyer, each scored 1 to 5."""
    return cust.customer_rfm(_cleaned(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the ten others most typically bought by the same customers."""
    return cust.product_recommendations(_cleaned(spark, source_dir))


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: buying customers split into first-time and returning."""
    return cust.new_vs_returning_daily(_cleaned(spark, source_dir))


def purchase_interval_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per repeat buyer: purchases and the mean and longest gap between them."""
    return cust.purchase_interval_stats(_cleaned(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts: active customers, retention and revenue by month."""
    return cust.cohort_retention(_cleaned(spark, source_dir))


# Quality and raw-table reports


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality checks over the raw tables, one row per check with its violations."""
    t = ShopTables(spark, source_dir)
    return quality.quality_report(t.purchases, t.customers, t.products)


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product ids listed more than once, with row and version counts."""
    t = ShopTables(spark, source_dir)
    return quality.duplicate_dimension_keys(t.customers, t.products)


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales whose customer or product is missing from its dimension."""
    t = ShopTables(spark, source_dir)
    return quality.orphan_transactions(clean(t.purchases), t.customers, t.products)


def sales_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales dated before the customer's signup, with days early."""
    t = ShopTables(spark, source_dir)
    return quality.sales_before_signup(clean(t.purchases), t.customers)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the raw tables and of each stage's output."""
    t = ShopTables(spark, source_dir)
    cleaned = clean(t.purchases)
    return quality.table_row_counts(
        {
            "customers": t.customers,
            "products": t.products,
            "purchases": t.purchases,
            "cleaned": cleaned,
            "enriched": enrich(cleaned, t.customers, t.products),
        }
    )


def raw_sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row overview of the raw file: time range, revenue, mean order value."""
    return quality.raw_sales_overview(ShopTables(spark, source_dir).purchases)


def top_categories_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five categories with the most raw transactions (uncleaned lookup)."""
    t = ShopTables(spark, source_dir)
    return quality.top_categories_raw(t.purchases, t.products)


# Marts


def fct_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per cleaned transaction with date key and profit."""
    t = ShopTables(spark, source_dir)
    return marts.fct_sales(clean(t.purchases), t.products)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with first and last purchase and purchase count."""
    t = ShopTables(spark, source_dir)
    return marts.dim_customers(t.customers, clean(t.purchases))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with unit margin at list price."""
    return marts.dim_products(ShopTables(spark, source_dir).products)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension from the first to the last cleaned sale."""
    return marts.dim_date(_cleaned(spark, source_dir))


def inventory_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: products, units in stock, stock value and stock-outs."""
    return marts.inventory_by_category(ShopTables(spark, source_dir).products)


def load_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily load: rows, distinct rows, corrections, new ids and how late its sales are."""
    from tallyhouse.plans.incremental import load_lateness as lateness

    t = ShopTables(spark, source_dir)
    return lateness(t.purchases, t.purchase_batches)


def load_raw_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the landed CSV lines, malformed lines kept apart in raw_line."""
    from tallyhouse.sources.landing import parse_landed_lines

    return parse_landed_lines(ShopTables(spark, source_dir).landing_lines)


def landing_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good and malformed line counts per landed file."""
    from tallyhouse.sources.landing import landing_file_counts as counts
    from tallyhouse.sources.landing import parse_landed_lines

    return counts(parse_landed_lines(ShopTables(spark, source_dir).landing_lines))


# Approximate reports


def approx_daily_unique_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per day (HyperLogLog)."""
    from tallyhouse.plans import approx

    return approx.approx_daily_unique_customers(_cleaned(spark, source_dir))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers per customer segment (HyperLogLog)."""
    from tallyhouse.plans import approx

    return approx.approx_distinct_customers(_enriched(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per category."""
    from tallyhouse.plans import approx

    return approx.approx_order_value_quantiles(_enriched(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty best-selling products by units."""
    from tallyhouse.plans import approx

    return approx.approx_top_products(_cleaned(spark, source_dir))


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers clustered into four behaviour groups."""
    from tallyhouse.plans.segmentation import customer_kmeans_segments as segments

    t = ShopTables(spark, source_dir)
    return segments(clean(t.purchases), t.customers)


def synth_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten thousand seeded synthetic transactions over the given customers and products."""
    from tallyhouse.plans.synthetic import synth_transactions as synth

    t = ShopTables(spark, source_dir)
    return synth(spark, t.customers, t.products)


# Histories and identities


def monthly_revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue split into completed, pending, cancelled, refunded and other sales."""
    return history.monthly_revenue_by_status(_cleaned(spark, source_dir))


def preview_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows of the enriched table for a quick look."""
    return metrics.head(_enriched(spark, source_dir), 5)


def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind each customer account, found through shared email addresses."""
    return history.customer_identities(ShopTables(spark, source_dir).customers)
