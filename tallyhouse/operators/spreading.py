"""Send rows to as many tasks as their amount needs.

The session's number of shuffle partitions is fixed, so each task would sort more rows as the
tables grow. Where large tables are sorted or grouped, the size of the files read decides instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Bytes of input files for each task: some 400,000 sales in Parquet, or 150 MB when they are sorted.
TASK_BYTES = 8 << 20
#: Spark reports absurdly large sizes for inputs that it knows nothing about.
UNKNOWN_BYTES = 1 << 50


def input_bytes(df: DataFrame) -> int:
    """Size of the files and tables that ``df`` reads, without those of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Send rows with equal ``keys`` to one task, in more tasks than usual if the input is large."""
    tasks = input_bytes(df) // TASK_BYTES
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)
