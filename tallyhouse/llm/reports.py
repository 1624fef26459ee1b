"""Corpus reports over a folder of tables: each applies one operator to a whole table.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text) as Parquet. Vocabulary files come from
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    archives,
    bpe,
    fingerprints,
    near_duplicates,
    ngram_join,
    packing,
    quality,
    ranked_search,
    repeated_passages,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from tallyhouse.llm.batches import tokenizer_file
from tallyhouse.session import fresh_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Seconds from 1970 to the end of the year 9999, less a day for time zones.
LATEST = 253_402_214_400


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and verdict for every document."""
    docs = table(spark, folder, "documents")
    return toxicity.grade_documents(docs, toxicity.fit_sample(docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_VOCABULARY))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents; for every hundredth id, also how many documents are about 80% alike."""
    prints = fingerprints.fingerprint_documents(table(spark, folder, "documents"))
    path = fresh_dir(spark, "document-fingerprints")
    prints.write.parquet(path)
    prints = spark.read.parquet(path)
    asked = prints.where(F.col("doc_id") % 100 == 0)
    near = asked.join(fingerprints.count_near(asked, prints.select("fingerprint")), "fingerprint")
    rest = prints.where(~(F.col("doc_id") % 100).eqNullSafe(0)).withColumn("n_near", F.lit(None).cast("long"))
    return near.select(rest.columns).unionByName(rest)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as ORC files and digest what they hold."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file(WORD_VOCABULARY))
    return token_files.token_digests(spark, path)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict of the quality rules for every document."""
    return quality.judge(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and return the capture history read from them.

    The table has no capture times: pages count as captured one second apart, by id, and ids
    beyond the year 9999 start again.
    """
    path = fresh_dir(spark, "archives")
    at = F.date_format(F.timestamp_seconds(F.pmod(F.coalesce(F.col("page_id"), F.lit(0)), F.lit(LATEST))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    archives.write_archives(table(spark, folder, "pages").withColumn("captured_at", at), path)
    return archives.capture_history(spark, path)


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    encoded = bpe.encode_documents(table(spark, folder, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 85% alike."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=3, threshold_pct=85)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all strings of 200 bytes that occur twice are removed."""
    left = repeated_passages.remove_repeated(table(spark, folder, "documents"), length=200)
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return left.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every usable embedding, one row each.

    ``deviation`` is NULL where the exact number, ``exact_deviation``, exceeds 64 bits.
    """
    vectors = table(spark, folder, "embeddings")
    model = whitening.fit(vectors)
    rows = whitening.whiten(vectors, model)
    error, explained = (whitening.identity_error(rows), model.explained) if model else (None, ())
    component = F.col("place") + 1
    shares = F.array(*[F.lit(x).cast("double") for x in explained]) if explained else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "white")).select(
        "vec_id",
        component.alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("white").alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by links between texts whose three-word shingles are at least 90% alike."""
    return ngram_join.ngram_join(table(spark, folder, "documents"), shingle_words=3, threshold_pct=90)


def benchmark_matches_sql() -> str:
    """DuckDB SQL that states what :func:`benchmark_matches` returns."""
    return (Path(__file__).parent / "benchmark_matches.sql").read_text()
