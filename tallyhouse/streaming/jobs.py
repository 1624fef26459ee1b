"""Streaming jobs: keep cleaned sales, daily sales, customer totals and load quality current.

Sources are file streams (Parquet or CSV) read with declared schemas. Each
micro-batch is merged into an incrementally maintained table
(:mod:`tallyhouse.plans.incremental`) with ``foreachBatch``; the merge is an
upsert by transaction id against the deduplicated rows, so late rows of any
age land on their own day, corrections replace earlier versions (moving a
sale between days if needed) and a replayed batch changes nothing. Progress
is kept in the query's checkpoint and the table's load log: a restarted
query resumes at the first unfinished micro-batch, and a batch that was
already merged before a stop is skipped. Malformed CSV lines of a micro-batch
are written to the table's ``malformed`` folder.

Quality counts are a plain streaming aggregation whose state lives in the
checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import TRANSACTION_COLUMNS, amounts_valid, keys_present
from tallyhouse.plans.incremental import SalesTable, apply_load, initialize
from tallyhouse.schemas import LOAD_COLUMNS, PURCHASE_BATCHES, TRANSACTIONS
from tallyhouse.sources.csv_files import RAW_LINE, stream_csv_table, well_formed


def file_stream(
    spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    """Files as they arrive in ``path``; CSV streams also hold malformed lines (RAW_LINE)."""
    if fmt == "csv":
        return stream_csv_table(spark, path, schema, **({"max_files": max_files} if max_files else {}))
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def upsert_stream(
    spark: SparkSession,
    source: DataFrame,
    table: SalesTable,
    checkpoint: str,
    name: str,
    once: bool = True,
):
    """Merge every micro-batch of ``source`` into ``table``; returns the started query.

    With ``once`` the query processes what is available and stops
    (``availableNow``); otherwise it runs until stopped.
    """
    initialize(spark, table, spark.createDataFrame([], TRANSACTIONS))

    stream_id: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if not stream_id:
            # Batches are numbered from 0 in every checkpoint; its own id tells them apart.
            stream_id.append(session.read.text(f"{checkpoint}/metadata").first().value)
        stream = json.loads(stream_id[0])["id"]
        if RAW_LINE in batch.columns:
            # A folder for each micro-batch: one that is replayed writes the same again.
            malformed = batch.where(F.col(RAW_LINE).isNotNull()).select(F.col(RAW_LINE).alias("raw_line"))
            malformed.write.mode("overwrite").parquet(table.path(f"malformed/stream={stream}/batch={batch_id}"))
            rows = well_formed(batch, TRANSACTIONS)
        else:
            rows = batch.select(*TRANSACTION_COLUMNS)
        apply_load(session, table, rows, f"{name}:{stream}:{batch_id}", stream=stream)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.queryName(name).start()


def stream_clean_transactions(
    spark: SparkSession,
    source_path: str,
    table: SalesTable,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Clean raw transaction files as they arrive; returns the cleaned rows after catching up.

    ``max_files`` bounds the files per micro-batch, so a large backlog is
    merged in steps rather than in one batch.
    """
    source = file_stream(spark, source_path, TRANSACTIONS, fmt, max_files)
    q = upsert_stream(spark, source, table, checkpoint, "clean")
    q.awaitTermination()
    return table.cleaned(spark).drop("sale_date")


def _batch_rows(
    spark: SparkSession, source_path: str, fmt: str, max_files: int | None = None
) -> DataFrame:
    return file_stream(spark, source_path, PURCHASE_BATCHES, fmt, max_files).drop(*LOAD_COLUMNS)


def stream_daily_sales(
    spark: SparkSession,
    source_path: str,
    table: SalesTable,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Daily sales kept current from increment loads; returns the table after catching up."""
    source = _batch_rows(spark, source_path, fmt, max_files)
    q = upsert_stream(spark, source, table, checkpoint, "daily")
    q.awaitTermination()
    return table.daily_sales(spark)


def stream_customer_totals(
    spark: SparkSession,
    source_path: str,
    table: SalesTable,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Per-customer totals kept current from increment loads."""
    if not table.with_customers:
        raise ValueError("the table must keep customer totals")
    source = _batch_rows(spark, source_path, fmt, max_files)
    q = upsert_stream(spark, source, table, checkpoint, "customers")
    q.awaitTermination()
    return table.customer_totals(spark)


def quality_counts(batches: DataFrame) -> DataFrame:
    """Per load: rows received, rows missing a key, rows with keys but invalid amounts."""
    return batches.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_received"),
        F.count_if(~keys_present()).alias("null_key_rows"),
        F.count_if(keys_present() & ~amounts_valid(check_total=True)).alias("invalid_amount_rows"),
    )


def stream_quality_counts(
    spark: SparkSession, source_path: str, output_path: str, checkpoint: str, fmt: str = "parquet"
) -> DataFrame:
    """Raw per-load counts maintained by a streaming aggregation.

    The aggregation state (one row per load) lives in the checkpoint; after
    each micro-batch the complete result replaces ``output_path``.
    """
    source = file_stream(spark, source_path, PURCHASE_BATCHES, fmt)
    counts = quality_counts(well_formed(source, PURCHASE_BATCHES) if fmt == "csv" else source)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName("quality")
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(output_path)
