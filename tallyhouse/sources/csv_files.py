"""Headered CSV folders that read back exactly what was written.

Spark's CSV defaults lose information: writes trim padding and cut
timestamps to milliseconds, a backslash escapes quotes, and reads infer
types. These options keep spaces, tabs, quotes, commas, Unicode, leading
zeros and microseconds, and keep NULL (an empty field) apart from the empty
string (a quoted empty field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    # Files with line breaks inside fields are read whole, so they must stay small.
    "maxRecordsPerFile": "1000000",
}

# Spark maps a read value equal to nullValue to NULL, so a quoted empty field
# is first read as this marker and turned back into "" afterwards.
EMPTY_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # No timestamp pattern: Spark then reads a space or a T before the time, and any
    # number of second fractions.
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}
RAW_LINE = "_raw_line"


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder at ``path``, replacing its contents."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _read(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool, stream: dict[str, str] | None = None
) -> DataFrame:
    with_raw = StructType([*schema.fields, StructField(RAW_LINE, StringType())])
    options = {**READ_OPTIONS, "columnNameOfCorruptRecord": RAW_LINE, "multiLine": str(multi_line).lower()}
    reader = spark.readStream if stream else spark.read
    df = reader.schema(with_raw).options(**options, **(stream or {})).csv(path)
    # Spark parses only the fields that a query uses, so which lines are malformed would depend
    # on the query; this condition, always true, uses all fields.
    return df.where(F.hash(*[F.col(f.name) for f in schema.fields]) >= -(2**31))


def read_csv_rejects(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """The malformed lines that :func:`read_csv_table` leaves out: file_name and raw_line."""
    rejects = _read(spark, path, schema, multi_line).where(F.col(RAW_LINE).isNotNull())
    return rejects.select(F.col("_metadata.file_name").alias("file_name"), F.col(RAW_LINE).alias("raw_line"))


def read_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV folder with a declared schema (no inference).

    Lines that do not fit the schema are left out; :func:`read_csv_rejects` returns
    them. Files are split between tasks. ``multi_line`` allows line breaks inside
    quoted fields, but then one task reads a whole file, so keep such files small.
    """
    return well_formed(_read(spark, path, schema, multi_line), schema)


def stream_csv_table(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False, max_files: int = 1000) -> DataFrame:
    """A stream of the CSV files that arrive in ``path``, read as :func:`read_csv_table` does.

    Malformed lines stay in the stream, with their text in the column RAW_LINE, so that each
    micro-batch can set its own aside; :func:`well_formed` leaves them out. A micro-batch
    takes up to ``max_files`` files.
    """
    return _read(spark, path, schema, multi_line, {"maxFilesPerTrigger": str(max_files)})


def well_formed(df: DataFrame, schema: StructType) -> DataFrame:
    """The rows without a malformed line, with the columns of ``schema``."""
    return df.where(F.col(RAW_LINE).isNull()).select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def row_hashes(df: DataFrame) -> list[F.Column]:
    """Two independent 64-bit hashes of all values of a row."""
    # A hash passes over NULLs, so it also takes which values are missing.
    values = [F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns]), *[F.col(c) for c in df.columns]]
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]


def hash_sums(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the exact sums of their hashes. No rows are shuffled or sorted for it."""
    return df.agg(F.count("*"), *[F.sum(h.cast("decimal(20,0)")) for h in row_hashes(df)])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether ``a`` and ``b`` (with the same columns) hold the same rows, each as often, by their hash sums."""
    return tuple(hash_sums(a).first()) == tuple(hash_sums(b).first())


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of ``a`` missing from ``b`` and rows of ``b`` not in ``a``, as multisets.

    Rows are compared by a 128-bit hash of all their values, so that wide rows need not be
    shuffled and sorted.
    """

    def hashed(df: DataFrame, copies: int) -> DataFrame:
        first, second = row_hashes(df)
        return df.select(first.alias("_h"), second.alias("_i"), F.lit(copies).alias("_copies"))

    surplus = hashed(a, 1).unionByName(hashed(b, -1)).groupBy("_h", "_i").agg(F.sum("_copies").alias("_surplus"))
    return surplus.agg(
        F.coalesce(F.sum(F.greatest("_surplus", F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(-F.col("_surplus"), F.lit(0))), F.lit(0)).cast("bigint").alias("extra"),
    )
