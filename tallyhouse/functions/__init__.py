"""Column expressions shared by the operators; all are Spark built-ins."""

from tallyhouse.functions.columns import (
    date_key,
    epoch_micros,
    mean,
    nulls_last_key,
    share_pct,
    trim_spaces,
)

__all__ = [
    "date_key",
    "epoch_micros",
    "mean",
    "nulls_last_key",
    "share_pct",
    "trim_spaces",
]
