"""Transaction cleaning: dedup, key check, amount check, status and quality flag.

Two profiles exist. ``strict`` (the default) applies, in this order:

1. one survivor per transaction_id (see :mod:`tallyhouse.operators.dedupe`),
2. drop survivors with a NULL transaction, customer or product id,
3. keep unit_price > 0, quantity > 0 and total_amount >= 0 (NULL fails),
4. upper-case status and trim its U+0020 spaces,
5. add ``data_quality``: VALID when unit_price × quantity equals
   total_amount exactly in decimals, else CHECK_NEEDED.

``lenient`` skips the total check and the quality flag. Dedup runs before
validation on purpose: a rejected later version removes an earlier valid one,
and no other copy replaces a dropped survivor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import trim_spaces
from tallyhouse.operators.dedupe import COPIES, survivors
from tallyhouse.schemas import TRANSACTIONS

KEY_COLUMNS = ["transaction_id", "customer_id", "product_id"]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

VALID = "VALID"
CHECK_NEEDED = "CHECK_NEEDED"


def keys_present(cols: list[str] = KEY_COLUMNS) -> Column:
    """True when transaction, customer and product ids are all present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def amounts_valid(check_total: bool = True) -> Column:
    """True only when every checked amount is non-NULL and in range."""
    cond = (F.col("unit_price") > 0) & (F.col("quantity") > 0)
    if check_total:
        cond = cond & (F.col("total_amount") >= 0)
    return F.coalesce(cond, F.lit(False))


def normalize_status(df: DataFrame) -> DataFrame:
    """Upper-case status with surrounding U+0020 spaces removed; NULL stays NULL."""
    return df.withColumn("status", F.upper(trim_spaces("status")))


def exact_amount_flag() -> Column:
    """Decimal comparison: 10.05 × 3 equals 30.15 exactly."""
    ok = F.col("unit_price") * F.col("quantity") == F.col("total_amount")
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(VALID)).otherwise(F.lit(CHECK_NEEDED))


def float_amount_flag() -> Column:
    """The floating-point check: unit_price == total / quantity in doubles."""
    ok = F.col("unit_price").cast("double") == F.try_divide(
        F.col("total_amount").cast("double"), F.col("quantity").cast("double")
    )
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(VALID)).otherwise(F.lit(CHECK_NEEDED))


def clean(tx: DataFrame, profile: str = "strict") -> DataFrame:
    """Cleaned transactions: 13 columns (strict) or the 12 input columns (lenient)."""
    if profile not in ("strict", "lenient"):
        raise ValueError(f"unknown cleaning profile {profile!r}")
    strict = profile == "strict"
    out = (
        survivors(tx.select(*TRANSACTION_COLUMNS))
        .where(keys_present())
        .where(amounts_valid(check_total=strict))
    )
    out = normalize_status(out)
    if strict:
        out = out.withColumn("data_quality", exact_amount_flag())
    return out


def cleaning_funnel(tx: DataFrame) -> DataFrame:
    """One row: initial rows, rows removed by each rule, final rows, % retained.

    Computed in one pass over the dedup groups, whose sizes give the
    duplicate count; a row counts against the first rule it fails.
    """
    groups = survivors(tx.select(*TRANSACTION_COLUMNS), with_copies=True)
    has_keys = keys_present()
    valid = amounts_valid(check_total=True)
    agg = groups.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("bigint").alias("initial_records"),
        F.count(F.lit(1)).alias("_groups"),
        F.count_if(~has_keys).alias("nulls_removed"),
        F.count_if(has_keys & ~valid).alias("invalid_removed"),
    )
    final = F.col("_groups") - F.col("nulls_removed") - F.col("invalid_removed")
    pct = F.round(
        F.try_divide(F.col("final_records").cast("decimal(20,0)") * 100, F.col("initial_records")), 1
    ).cast("double")
    return (
        agg.select(
            "initial_records",
            (F.col("initial_records") - F.col("_groups")).alias("duplicates_removed"),
            F.col("nulls_removed").cast("bigint").alias("nulls_removed"),
            F.col("invalid_removed").cast("bigint").alias("invalid_removed"),
            final.cast("bigint").alias("final_records"),
        )
        .withColumn("retained_pct", pct)
    )


def rejected_rows(tx: DataFrame) -> DataFrame:
    """Every raw row that strict cleaning does not keep, with the rule that removed it.

    Exact copies of a survivor appear as often as they were removed, with the reason
    ``duplicate`` like older versions. Survivors that fail a rule have that rule's reason.
    All versions of a sale are sent to one task, once; rows without a transaction id, which
    can be very many, are not gathered.
    """
    raw = tx.select(*TRANSACTION_COLUMNS)
    reason = F.when(~keys_present(), F.lit("null_key")).when(~amounts_valid(check_total=True), F.lit("invalid_amount"))
    named = raw.where("transaction_id IS NOT NULL").repartition("transaction_id")
    versions = named.groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").cast("int").alias("_copies"))
    # The order in which survivors are chosen.
    others = [F.asc_nulls_last(c) for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "transaction_date")]
    best_first = Window.partitionBy("transaction_id").orderBy(F.desc_nulls_last("transaction_date"), *others)
    versions = versions.withColumn("_best", F.row_number().over(best_first) == 1)
    removed = F.array_repeat(F.lit("duplicate"), F.col("_copies") - F.col("_best").cast("int"))
    failed = F.when(F.col("_best") & reason.isNotNull(), F.array(reason)).otherwise(F.array().cast("array<string>"))
    versions = versions.select(*TRANSACTION_COLUMNS, F.explode(F.concat(removed, failed)).alias("reason"))

    unnamed = raw.where("transaction_id IS NULL")
    best = survivors(unnamed)
    duplicates = unnamed.exceptAll(best).withColumn("reason", F.lit("duplicate"))
    removed = duplicates.unionByName(best.withColumn("reason", F.lit("null_key")))
    return versions.unionByName(removed.withColumn("transaction_id", F.lit(None).cast("string")))
