"""Exact removal of passages that occur more than once in a corpus, by bounded suffix sorting.

A string of ``length`` bytes is repeated if it starts at two places. Sorting all
suffixes of a corpus would move every byte many times, so the work is split
first. Every string has an anchor, the 32 bytes in it with the least hash; equal
strings have equal anchors, so only places that share an anchor are compared.
Runs of strings with one anchor form a segment. Segments found twice are
repeated throughout. The others are sorted by bucket-pointer refinement: 8-byte
buckets are refined by the bucket numbers of later offsets, doubling the depth in
each step, until strings in one bucket agree on their whole length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_groups, map_text
from tallyhouse.llm.text_hashes import mixed
from tallyhouse.session import fresh_dir

GRAM = 32
#: Segments with one anchor that are sorted together in memory; more are counted string by string.
GROUP_SEGMENTS = 2000
SYMBOLS = mixed(np.arange(1, 257, dtype=np.uint64))
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: The low bits of an anchor's rank hold its place, so that the leftmost of equal grams wins.
PLACE = np.uint64(2**24 - 1)
STEP = 8_000_000


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def gram_hashes(raw: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes that start at each place."""
    total = np.append(np.uint64(0), np.cumsum(SYMBOLS[raw] * powers(BASE, len(raw))))
    h = (total[gram:] - total[:-gram]) * powers(INVERSE, len(raw) - gram + 1)
    return (h ^ (h >> np.uint64(32))) * BASE


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` values in a row: of a block's end and the next block's start."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text number, first start, number of strings, anchor hash, segment hash."""
    from xxhash import xxh3_64_intdigest

    out = []
    ends = np.cumsum([0, *map(len, texts)])
    raw = b"".join(texts)
    # A text longer than a step is taken in steps that share all but one byte of a string.
    for first in range(0, max(len(raw) - length + 1, 0), STEP):
        part = np.frombuffer(raw, np.uint8, min(STEP + length - 1, len(raw) - first), first)
        hashes = gram_hashes(part, GRAM)
        ranks = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_least(ranks, length - GRAM + 1) & PLACE).astype(int)
        starts = np.arange(first, first + len(anchors))
        owner = np.searchsorted(ends, starts, "right") - 1
        inside = starts + length <= ends[owner + 1]
        starts, owner, anchors = starts[inside], owner[inside], anchors[inside]
        if not len(starts):
            continue
        cut = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])))
        sizes = np.diff(np.append(cut, len(starts)))
        lows = starts[cut]
        digests = [xxh3_64_intdigest(raw[a:b]) for a, b in zip(lows.tolist(), (lows + sizes + length - 1).tolist())]
        out.append((owner[cut], lows - ends[owner[cut]], sizes, hashes[anchors[cut]], np.array(digests, np.uint64)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int),) * 3 + (np.zeros(0, np.uint64),) * 2


def repeated_strings(texts: list[bytes], length: int) -> np.ndarray:
    """Bucket numbers of the strings of ``length`` bytes that start at each place of the joined texts.

    Strings that reach past their text are meaningless and left to the caller.
    """
    raw = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    n = len(raw) - length
    words = np.lib.stride_tricks.sliding_window_view(raw, 8)[: n + length - 7]
    bucket = np.unique(np.ascontiguousarray(words).view(np.uint64).ravel(), return_inverse=True)[1]
    depth = 8
    while depth < length:
        # A string of twice the depth is its first half's bucket and that of the place where the second begins.
        offset = min(depth, length - depth)
        later = bucket[offset:]
        pairs = bucket[: len(later)].astype(np.int64) * (int(bucket.max(initial=0)) + 1) + later
        bucket = np.unique(pairs, return_inverse=True)[1]
        depth += offset
    return bucket[:n]


def text_key(text: Column) -> list[Column]:
    """Two independent hashes that stand for a text."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")]


def spans_of(starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by strings starting at ``sizes`` places from ``starts`` on."""
    order = np.argsort(starts, kind="stable")
    low, high = starts[order], (starts + sizes + length - 1)[order]
    reach = np.maximum.accumulate(high) if len(high) else high
    first = np.flatnonzero(np.append(True, low[1:] > reach[:-1])) if len(low) else np.zeros(0, int)
    return low[first], np.append(reach[first[1:] - 1], reach[-1:]) if len(low) else high


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Repeated strings by text: k1, k2, start and strings, the number of starts in a row."""
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "repeated-passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        release_shuffles(spark)
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def start():
        def apply(batch):
            owner, starts, sizes, anchors, digests = segments(batch.column("text").to_pylist(), length)
            rows = pa.array(owner)
            return {
                "k1": batch.column("k1").take(rows),
                "k2": batch.column("k2").take(rows),
                "start": starts,
                "strings": sizes,
                "anchor": anchors.view(np.int64),
                "segment": digests.view(np.int64),
            }

        return apply

    texts = docs.select(*text_key(F.col("text")), F.col("text").cast("binary").alias("text"))
    found = written(map_text(texts, start, "k1 long, k2 long, start int, strings int, anchor long, segment long"), "segments")

    # How often each segment occurs, and how many different ones share its anchor.
    each = written(found.groupBy("anchor", "segment").agg(F.count("*").alias("copies")), "copies")
    shared = each.groupBy("anchor").agg(F.sum("copies").alias("places"), F.count("*").alias("kinds"), F.min("copies").alias("least"))
    wanted = each.join(shared.where("places > 1"), "anchor").select("anchor", "segment", "copies", "kinds", "least")
    placed = written(found.join(wanted, ["anchor", "segment"]), "candidates")

    whole = placed.where("copies > 1").select("k1", "k2", "start", "strings")
    # One place of each kind is compared with the other kinds of its anchor.
    place = F.struct("k1", "k2", "start", "strings")
    kinds = (
        placed.where("kinds > 1 AND least = 1")
        .groupBy("anchor", "segment", "copies", "kinds")
        .agg(F.min(place).alias("place"))
        .groupBy("place.k1", "place.k2")
        .agg(F.collect_list(F.struct("place.start", "place.strings", "anchor", "copies", "kinds")).alias("cuts"))
    )
    cut = F.explode("cuts").alias("cut")
    pieces = texts.join(kinds, ["k1", "k2"]).select("k1", "k2", "text", cut)
    pieces = written(
        pieces.select(
            "k1", "k2", "cut.*", F.expr(f"substring(text, cut.start + 1, cut.strings + {length - 1})").alias("bytes")
        ).dropDuplicates(["k1", "k2", "start"]),
        "pieces",
    )

    def compare(rows: dict[str, np.ndarray]) -> list[np.ndarray]:
        sizes, texts = rows["strings"].astype(int), rows["bytes"].tolist()
        first = np.cumsum([0, *map(len, texts)])[:-1]
        owner = np.repeat(np.arange(len(texts)), sizes)
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        buckets = repeated_strings(texts, length)[first[owner] + within]
        again = np.bincount(buckets, rows["copies"][owner])[buckets] > 1
        again &= rows["copies"][owner] == 1  # the others are known to be repeated
        owner, within = owner[again], within[again]
        cut = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (within[1:] != within[:-1] + 1))[: len(owner)])
        runs = np.diff(np.append(cut, len(owner)))
        owner, within = owner[cut], within[cut]
        return [rows["k1"][owner], rows["k2"][owner], rows["start"][owner] + within, runs]

    schema = "k1 long, k2 long, start int, strings int"
    partly = map_groups(pieces.where(F.col("kinds") <= GROUP_SEGMENTS), "anchor", compare, schema, together=True)

    def each_string():
        from xxhash import xxh3_64_intdigest

        def apply(batch):
            sizes, texts = batch.column("strings").to_numpy(), batch.column("bytes").to_pylist()
            rows = pa.array(np.repeat(np.arange(len(texts)), sizes))
            within = np.concatenate([np.arange(n) for n in sizes])
            strings = [t[i : i + length] for t, n in zip(texts, sizes.tolist()) for i in range(n)]
            return {c: batch.column(c).take(rows) for c in ("k1", "k2", "copies")} | {
                "start": batch.column("start").take(rows).to_numpy() + within,
                "s1": np.array([xxh3_64_intdigest(s) for s in strings], np.uint64).view(np.int64),
                "s2": np.array([xxh3_64_intdigest(s, 1) for s in strings], np.uint64).view(np.int64),
            }

        return apply

    crowded = map_text(
        pieces.where(F.col("kinds") > GROUP_SEGMENTS), each_string,
        "k1 long, k2 long, copies long, start int, s1 long, s2 long", column="bytes",
    )
    crowded = written(crowded, "strings")
    again = crowded.groupBy("s1", "s2").agg(F.sum("copies").alias("places")).where("places > 1")
    single = crowded.where("copies = 1").join(again, ["s1", "s2"]).select("k1", "k2", "start", F.lit(1).alias("strings"))
    return whole.unionByName(partly).unionByName(single)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps: it does so when their plans are collected."""
    spark.sparkContext._jvm.System.gc()


def remove_repeated(docs: DataFrame, length: int = 200, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte of ``docs`` (doc_id, text) covered by a string found elsewhere too.

    Strings have ``length`` bytes of UTF-8 and lie within one text; all places of a
    repeated string are removed, and strings are judged on the texts as given. Returns
    doc_id, n_bytes, starts and ends of the removed spans, the ``kept`` bytes, and the
    columns named in ``carry`` as the struct ``carried``, NULL without any. A
    missing text is empty; texts shorter than ``length`` stay whole. Repeated rows
    are copies of each other, so long ones are removed whole.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    carried = (F.struct(*carry) if carry else F.lit(None).cast("struct<none:int>")).alias("carried")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, carried)
    spans = repeated_spans(rows.where(F.octet_length("text") >= length), length)
    # A set, because every copy of a text has reported the same spans.
    by_text = spans.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "strings")).alias("found"))
    keyed = rows.select("doc_id", "carried", *text_key(F.col("text")), F.col("text").cast("binary").alias("text"))

    def start():
        def apply(batch):
            starts, ends, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found")):
                pairs = found.values.flatten() if found.is_valid else None
                none = np.zeros(0, int)
                low, high = spans_of(*(c.to_numpy().astype(int) for c in pairs), length) if pairs else (none, none)
                starts.append(low)
                ends.append(high)
                kept.append(b"".join(text[a:b] for a, b in zip([0, *high.tolist()], [*low.tolist(), len(text)])))
            sizes = [len(t) for t in batch.column("text").to_pylist()]
            same = {c: batch.column(c) for c in ("doc_id", "carried")}
            return same | {"n_bytes": sizes, "starts": starts, "ends": ends, "kept": kept}

        return apply

    joined = keyed.join(by_text, ["k1", "k2"], "left").select("doc_id", "text", "found", "carried")
    kind = joined.schema["carried"].dataType.simpleString()
    schema = f"doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary, carried {kind}"
    return map_text(joined, start, schema)


def whole_characters(raw: Column) -> Column:
    """Bytes as text, without the parts of characters that a cut has left."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda b: b.decode("utf-8", "ignore"))

    decode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(decode, "string")(raw)
