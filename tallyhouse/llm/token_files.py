"""Token ids of a corpus as ORC files, ordered by document id.

Every file holds one range of document ids in ascending order. ORC run-length
encodes the integers, keeps row indexes with least and greatest ids for each
stripe and row group, and Bloom filters on ``doc_id``; readers take stripes in
parallel and skip those without the documents they look for.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_text
from tallyhouse.llm.encoding import WordEncoder

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 * 1024 * 1024),
    "compression": "zstd",
}


def ragged(raw: list[bytes], kind: pa.DataType) -> pa.Array:
    """Lists of 32-bit integers from their bytes, without a Python object for each."""
    ends = np.cumsum([0, *map(len, raw)]) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(raw))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values).cast(kind)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write doc_id, row_number, n_tokens, ids to ``path``.

    ``end_id`` is appended to every document. A missing text counts as empty; rows
    without a doc_id come first. Repeated rows are all written. An empty table
    gives a folder without documents.
    """
    end = np.array([end_id], "<u4").tobytes()

    def start():
        encoder, rows = WordEncoder(vocabulary), 0

        def apply(batch):
            nonlocal rows
            raw = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            first, rows = rows, rows + len(raw)
            return {
                "doc_id": batch.column("doc_id"),
                "row_number": np.arange(first, rows),
                "n_tokens": [len(x) // 4 for x in raw],
                "ids": ragged(raw, pa.list_(pa.int32())),
            }

        return apply

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    encoded = map_text(ordered, start, "doc_id long, row_number long, n_tokens long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder of token files, or those with the given ids.

    The ids become a filter on the scan, so stripes and row groups whose ranges or
    Bloom filters exclude them are not read.
    """
    files = spark.read.schema("doc_id long, row_number long, n_tokens long, ids array<int>").orc(path)
    return files if doc_ids is None else files.where(F.col("doc_id").isin(doc_ids))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a folder of token files: where its ids start in the corpus, their number and CRC-32.

    Running totals are taken within each file; the files' own totals, one row
    for each, are then added up in the order of their document ids.
    """
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    rows = read_token_files(spark, path)
    files = rows.groupBy(number.alias("file")).agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))

    def start():
        def apply(batch):
            ids = batch.column("ids")
            raw = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
            ends = 4 * np.cumsum([0, *pc.list_value_length(ids).to_pylist()])
            return {c: batch.column(c) for c in ("doc_id", "file", "row_number", "n_tokens")} | {
                "ids_crc32": [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            }

        return apply

    digests = map_text(
        rows.select("doc_id", number.alias("file"), "row_number", "n_tokens", "ids"),
        start,
        "doc_id long, file long, row_number long, n_tokens long, ids_crc32 long",
        column=None,
    )
    earlier = Window.partitionBy("file").orderBy("row_number").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return (
        digests.withColumn("within", within)
        .join(files, "file")
        .select("doc_id", (F.col("file_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
