"""Deterministic one-row-per-key selection.

The survivor of a key is its row with the latest timestamp; ties go to the
least value of each other column in table order, NULLs last, strings by code
point. All NULL keys form one group.

The selection is a grouped ``min`` over an ordering struct. Most keys have one row,
so rows are sent to their group as they are: combining them first would sort every
input split in memory and send the wider structs. Only the rows without a key, which can
be very many, are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import epoch_micros, nulls_last_key
from tallyhouse.operators.spreading import spread

COPIES = "_copies"


def ordering_struct(df: DataFrame, key: str, ts_col: str | None) -> F.Column:
    others = [c for c in df.columns if c not in (key, ts_col)]
    fields = []
    if ts_col is not None:
        # Latest first: NULL timestamps last, then descending time.
        fields.append(F.col(ts_col).isNull().alias("_ts_null"))
        fields.append((-epoch_micros(ts_col)).alias("_ts_desc"))
        fields.append(F.col(ts_col).alias(f"_v_{ts_col}"))
    fields.extend(nulls_last_key(others))
    return F.struct(*fields)


def survivors(
    df: DataFrame,
    key: str = "transaction_id",
    ts_col: str | None = "transaction_date",
    with_copies: bool = False,
) -> DataFrame:
    """One row per ``key`` value (NULL keys are one group), columns unchanged.

    With ``with_copies`` a ``_copies`` column counts the rows of each group,
    which the cleaning funnel uses to count duplicates without a second pass.
    """
    columns = df.columns
    present = F.col(key).isNotNull()
    aggs = [F.min(ordering_struct(df, key, ts_col)).alias("_best")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias(COPIES))
    # Grouping by (hash of the key, key) forms the same groups, but the sort
    # behind the aggregation then compares well-spread hash prefixes instead
    # of ids that share their leading characters.
    groups = [F.xxhash64(key).alias("_key_hash"), key]
    grouped = spread(df.where(present), key).groupBy(*groups).agg(*aggs)
    # As a constant, the missing key tells Spark that a later filter on keys needs none of these rows.
    missing = df.where(~present).groupBy(F.lit(0).alias("_key_hash")).agg(*aggs)
    grouped = grouped.drop("_key_hash").unionByName(
        missing.drop("_key_hash").withColumn(key, F.lit(None).cast(df.schema[key].dataType))
    )
    out = [F.col(key) if c == key else F.col(f"_best._v_{c}").alias(c) for c in columns]
    if with_copies:
        out.append(F.col(COPIES))
    return grouped.select(*out)


def canonical_rows(df: DataFrame, key: str) -> DataFrame:
    """The least row per ``key``, comparing the other columns in table order,
    NULLs last: the canonical version of a repeated dimension key."""
    return survivors(df, key=key, ts_col=None)
