"""Parse landed CSV transaction lines with the declared schema, quarantining bad lines.

The input is one row per line of the landed files (file name, line number,
text). Each line is cleaned of a leading byte-order mark and a trailing
carriage return; blank lines and repeated header lines are skipped. A line
is well-formed when it splits into exactly the 12 transaction fields (a
double-quoted field may hold commas and doubled quotes) and every non-empty
field parses as its column type. Well-formed lines become typed rows;
malformed ones keep their text in ``raw_line`` with NULL columns, so nothing
is guessed and nothing fails the job.

Everything is built-in Spark expressions over the line column, so parsing
runs in parallel over any number of files without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.schemas import TRANSACTIONS

COLUMNS = [f.name for f in TRANSACTIONS.fields]
HEADER = ",".join(COLUMNS)

# Possessive, so that a long field costs no stack.
_FIELD = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'
# Exactly 12 fields: the first, then 11 more each after a comma.
WELL_SPLIT = "^" + _FIELD + "(?:," + _FIELD + "){11}$"

INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file or folder of CSV files, as :func:`parse_landed_lines` takes them.

    Spark splits files between tasks, so lines have no number.
    """
    lines = spark.read.text(path)
    name = F.col("_metadata.file_path").alias("file_name")
    return lines.select(name, F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def clean_line(c: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, r"^\x{FEFF}", ""), r"\r\z", "")


def _typed(text: Column, field: T.StructField) -> tuple[Column, Column]:
    """(typed value, parse ok) of one field's text; NULL text is always ok."""
    dt = field.dataType
    if isinstance(dt, T.IntegerType):
        value = F.when(text.rlike(INTEGER), text.try_cast(dt))
    elif isinstance(dt, T.DecimalType):
        value = F.when(text.rlike(DECIMAL), text.try_cast(dt))
    elif isinstance(dt, T.TimestampNTZType):
        value = F.when(text.rlike(TIMESTAMP), text.try_cast(dt))
    else:
        value = text
    return value, text.isNull() | value.isNotNull()


TEXT_SCHEMA = ", ".join(f"`{c}` STRING" for c in COLUMNS)
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank, non-header line: file_name, line_no, 12 columns, raw_line.

    A line-level pattern decides whether the line splits into exactly 12
    fields; Spark's CSV parser (``from_csv``) then splits and unquotes them,
    and each field is checked against its type's pattern before a
    ``try_cast``.
    """
    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line")).alias("_line"))
    kept = cleaned.where((F.col("_line") != "") & (F.col("_line") != HEADER))
    split = kept.select(
        "file_name",
        "line_no",
        "_line",
        F.col("_line").rlike(WELL_SPLIT).alias("_split_ok"),
        F.from_csv(F.col("_line"), TEXT_SCHEMA, CSV_OPTIONS).alias("_f"),
    )
    typed_cols, ok_cols = [], []
    for i, field in enumerate(TRANSACTIONS.fields):
        value, ok = _typed(F.col(f"_f.{field.name}"), field)
        typed_cols.append(value.alias(field.name))
        ok_cols.append(ok.alias(f"_ok{i}"))
    typed = split.select("file_name", "line_no", "_line", "_split_ok", *typed_cols, *ok_cols)
    good = F.col("_split_ok")
    for i in range(len(COLUMNS)):
        good = good & F.col(f"_ok{i}")
    flagged = typed.withColumn("_good", good)
    return flagged.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        *[F.when(F.col("_good"), F.col(c)).alias(c) for c in COLUMNS],
        F.when(~F.col("_good"), F.col("_line")).alias("raw_line"),
    )


def landing_file_counts(parsed: DataFrame) -> DataFrame:
    """Per landed file: well-formed and malformed line counts."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("raw_line").isNull()).alias("good_lines"),
        F.count_if(F.col("raw_line").isNotNull()).alias("malformed_lines"),
    )
