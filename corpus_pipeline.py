"""Cleaning a text corpus and packing it for training, stage by stage.

Each stage takes the documents that the one before has kept, and writes its own
result. ``run`` applies all of them to the ``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import near_duplicates, packing, quality, repeated_passages, toxicity
from tallyhouse.llm.batches import tokenizer_file
from tallyhouse.session import fresh_dir

VOCABULARY = "word_bpe_49k.json"


def drop_bad_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source, each row judged on its own."""
    return quality.judge(docs, carry=tuple(docs.columns)).where("kept").select("carried.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, judged by a model fitted to the folder's labels.

    Labelled texts are taken from the whole ``documents`` table, so that earlier
    stages do not change the model.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_sample(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exactly one row of each group of near-duplicates, one with the least doc_id.

    Rows are told apart by a number of their own, because several may have one doc_id or none.
    """
    path = fresh_dir(spark, "numbered-documents")
    row = "row_number"
    while row in map(str.lower, docs.columns):
        row += "_"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = numbered.select(row, "doc_id").join(groups, row).groupBy("component_id")
    first = first.agg(F.min_by(row, order).alias(row))
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur more than once."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    left = repeated_passages.remove_repeated(docs, carry=others)
    text = repeated_passages.whole_characters(F.col("kept"))
    rows = left.select("doc_id", text.alias("text"), *[F.col("carried")[c].alias(c) for c in others])
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row for each piece of a document, with its token ids."""
    return packing.pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality rules", drop_bad_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    root = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
