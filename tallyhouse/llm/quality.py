"""Quality rules whose thresholds follow each language and source.

A fixed cutoff on, say, symbols per word fits one source and ruins another.
Here fixed rules remove only hopeless texts; what else is unusual is judged
against quantile sketches of the same language and source. A sketch counts rows in
logarithmic buckets. Counts add up, so sketches are built where the rows are, a source
that holds most of the rows is no burden, and the same rows always give the same
verdicts. Everything runs in Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: With so many usable texts, a source counts as much in its limits as its language's other sources.
EVEN_ROWS = 10
#: Shares that rise with bad quality, and the least value that can count as unusual.
SHARES = {"symbol_share": 0.02, "dup_line_share": 0.3, "repeat_share": 0.3}
#: A bucket's upper end over its lower end, and the bucket of shares that are zero.
STEP, ZERO = 1.02, -1000


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than space and the five ASCII controls from tab on."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of three words found more than once in the text."""

    def covered(positions: Column) -> Column:
        # Ascending starts of repeated windows: each adds the words up to the next.
        steps = F.transform(
            positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            same = F.filter(
                rows,
                lambda row, i: (row["h"] == F.get(rows, i + 1)["h"]) | (row["h"] == F.get(rows, i - 1)["h"]).eqNullSafe(True),
            )
            return F.sort_array(F.transform(same, lambda row: row["i"]))

        some = let(ordered, lambda rows: let(starts(rows), covered))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(some)

    def windows(w: Column) -> Column:
        # A separator that no word holds keeps ("a b", "c") apart from ("a", "b c").
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda first, i: F.xxhash64(
            first, F.get(w, i + 1), F.get(w, i + 2)
        ))

    return let(tokens, lambda w: let(windows(w), repeated))


def with_text_statistics(docs: DataFrame, text: Column, prefix: str = "") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words, names led by ``prefix``.

    Lines without a word do not count. A missing text has no words.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    packed = F.regexp_replace(text, SPACE, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    statistics = {
        "n_words": let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again"))),
        "word_chars": F.length(packed),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))),
    }
    pairs = {"n_words": "n_repeat_words", "n_lines": "n_dup_lines"}
    docs = docs.withColumns({prefix + name: c if name in pairs else c.cast("long") for name, c in statistics.items()})
    both = {prefix + n: F.col(prefix + n)["n"].cast("long") for n in pairs}
    return docs.withColumns(both | {prefix + again: F.col(prefix + n)["again"].cast("long") for n, again in pairs.items()})


def bucket_of(share: Column) -> Column:
    """Number of the sketch bucket that counts a share."""
    place = F.floor(F.log(share) / F.lit(math.log(STEP)))
    return F.when(share > 0, F.greatest(place, F.lit(ZERO + 1))).otherwise(ZERO).cast("int")


def quartiles(sketch: Column) -> Column:
    """Lower quartile, median and upper quartile of a sketch, an ascending array of (bucket, n).

    Each is the upper end of the bucket that holds it; NULL in a sketch without rows.
    """

    def reached(counts: Column, held: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("below"), F.lit(None).cast("int").alias("bucket"))
        found = F.aggregate(
            counts, start, lambda s, x: F.struct(
                (s["below"] + x["n"]).alias("below"),
                F.when((x["n"] > 0) & (s["below"] < held), x["bucket"]).otherwise(s["bucket"]).alias("bucket"),
            ), lambda s: s["bucket"],
        )
        return let(found, lambda b: F.when(b == ZERO, 0.0).otherwise(F.pow(F.lit(STEP), b + 1)))

    def of(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x["n"])
        return let(total, lambda n: F.array(*[reached(counts, q * n) for q in (0.25, 0.5, 0.75)]))

    return let(sketch, of)


def sketches_of(rows: DataFrame) -> DataFrame:
    """Sketches of every source: lang, source, share, its number of rows, and its own and its language's sketch."""
    shares = F.explode(F.array(*[F.struct(F.lit(c).alias("share"), bucket_of(F.col(c)).alias("bucket")) for c in SHARES]))
    counts = rows.select("lang", "source", shares.alias("x")).groupBy("lang", "source", "x.share", "x.bucket").agg(F.count("*").alias("n"))
    sketch = F.sort_array(F.collect_list(F.struct("bucket", "n")))
    own = counts.groupBy("lang", "source", "share").agg(F.sum("n").alias("rows"), sketch.alias("own"))
    whole = counts.groupBy("lang", "share", "bucket").agg(F.sum("n").alias("n")).groupBy("lang", "share").agg(sketch.alias("whole"))
    return own.join(whole, ["lang", "share"])


def without(whole: Column, part: Column) -> Column:
    """The sketch of the rows of ``whole`` that are not in ``part``."""
    return let(F.map_from_entries(part), lambda own: F.transform(
        whole, lambda x: F.struct(x["bucket"].alias("bucket"), (x["n"] - F.coalesce(own[x["bucket"]], F.lit(0))).alias("n"))
    ))


def judge(docs: DataFrame, reach: float = 3.0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Statistics and verdict per row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts under 50 words or with over half their words in
    repeated windows. Of the others, ``kept`` drops those whose share of symbols,
    duplicate lines or repeated words lies further above their group's upper quartile
    than ``reach`` times the range between its quartiles, and above a floor (SHARES).
    A group is a language and source; a missing one is a value of its own. Its upper
    quartile is no guide once over a quarter of it is bad, so the limit lies no further
    above the median than in the language's other sources, or than the lower quartile
    allows. That holds while under half of a group is bad. The fewer texts a group has,
    the more its limits follow the language's other sources. Equal texts of a group count
    once in its limits; repeated rows are returned as often as they come. The columns to
    ``carry`` come back in a struct, ``carried``, so that a verdict stays with its row.
    """
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(c) for c in ("lang", "source")]
    carried = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")] if carry else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keys, F.col("text").cast("string").alias("text"), *carried)
    path = fresh_dir(docs.sparkSession, "text-statistics")
    measured = with_text_statistics(rows, F.col("text")).withColumn("text_key", F.xxhash64("text")).drop("text")
    # Written once: the sketches and the verdicts below both read it.
    measured.write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    n = F.col("n_words")
    measured = measured.withColumns(
        {
            "base_failed": (n < 50) | (100 * F.col("n_repeat_words") > 50 * n),
            "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / F.greatest(n, F.lit(1)),
        }
    )
    usable = measured.drop("carried").where(~F.col("base_failed")).dropDuplicates(["lang", "source", "text_key"])
    sketches = sketches_of(usable).select(
        "lang", "source", "share", "rows", quartiles(F.col("own")).alias("own"), quartiles(without(F.col("whole"), F.col("own"))).alias("other")
    )
    low, middle, high = (F.col("own")[i] for i in range(3))
    other_low, other_middle, other_high = (F.col("other")[i] for i in range(3))
    floor = F.create_map(*[F.lit(x) for pair in SHARES.items() for x in pair])[F.col("share")]
    other_limit = F.greatest(floor, other_high + reach * (other_high - other_low))
    trust = F.col("rows") / (F.col("rows") + EVEN_ROWS)
    level = trust * middle + (1 - trust) * F.coalesce(other_middle, middle)
    # What is usual above the median: in other sources, or as far as below it in this one.
    room = F.greatest(other_limit - other_middle, trust * (1 + 2 * reach) * (middle - low))
    own = F.least(high + reach * (high - low), level + room)
    limit = F.greatest(floor, trust * own + (1 - trust) * (level + room))
    limits = sketches.withColumn("limit", limit).groupBy("lang", "source").agg(
        *[F.max(F.when(F.col("share") == c, F.col("limit"))).alias(f"{c}_limit") for c in SHARES]
    )
    usual = F.lit(True)
    for c in SHARES:
        usual &= F.col(c) <= F.coalesce(F.col(f"{c}_limit"), F.lit(1.0))
    return measured.join(limits, ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"), *SHARES, *[f"{c}_limit" for c in SHARES],
        *(["carried"] if carry else []),
    )
