"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius.

Every term of a text, a run of five words, votes on each bit of the fingerprint
with its hash and a weight that grows slowly with its count. The share of equal
bits estimates the angle between two texts' term vectors. Similar texts may differ
in dozens of bits. If a fingerprint is cut into blocks, these bits can't all be in every
block: in at least one, no more than the average differ. A table for each block, asked for
all values so close to the own one, therefore finds every similar text.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import arrow_schema_of, map_text, text_slices
from tallyhouse.llm.text_hashes import MULTIPLIER, WordHasher, ordered_shingles
from tallyhouse.session import fresh_dir, materialize

BITS = 256
TERM_WORDS = 5
#: Odd multipliers that spread a term's hash over the fingerprint's four 64-bit words.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)

#: Blocks of 18 or 19 bits, each with a table of its own.
BLOCKS = 14
#: Fingerprints looked up at once, and candidate pairs compared at once.
PROBED, CANDIDATES = 2_000, 1_000_000


class Fingerprinter:
    """Fingerprints of texts."""

    def __init__(self):
        self.hasher = WordHasher()

    def __call__(self, text: str) -> bytes:
        terms = ordered_shingles(self.hasher(text.lower().split()), TERM_WORDS)
        terms, counts = np.unique(terms, return_counts=True)
        spread = terms[:, None] * SPREAD[None, :]
        spread ^= spread >> np.uint64(32)
        spread = (spread * MULTIPLIER).byteswap()
        votes = np.zeros(BITS)
        # Most terms occur once: their votes are whole numbers and add up fastest.
        for count in np.unique(counts).tolist():
            same = np.unpackbits(spread[counts == count].view(np.uint8), axis=1)
            votes += (1 + np.log2(count)) * (2.0 * same.sum(0, dtype=np.int32) - len(same))
        return np.packbits(votes > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine between two texts' terms, from 0 to 1."""
    apart = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    return max(0.0, float(np.cos(np.pi * apart / BITS))) if apart else 1.0


ROWS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare(first: tuple, second: tuple, prints: Fingerprinter) -> tuple:
    """Result row of the first of two neighbours (doc_id, text, fingerprint).

    Its edited text ends in as many leading characters of the second text as half
    its own, or all of them.
    """
    doc_id, text, own = first
    half = len(text) // 2
    edited = text[: len(text) - half] + second[1][:half]
    other = own if edited == text else prints(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, own.hex(), other.hex(), likeness(own, other), likeness(own, second[2])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited version of it.

    Documents are taken in ascending doc_id, missing ids first and repeated ids by
    text; the last one's neighbour is the first. The texts move once, to ranges of
    ids. Each task leaves its first and last text for its neighbours, and these are
    compared in a second, small step. A missing text counts as empty; empty texts
    share one fingerprint.
    """
    spark = docs.sparkSession
    schema = f"{ROWS}, part int, head string, tail string"
    arrow = arrow_schema_of(schema)

    def run(batches):
        prints, part, last = Fingerprinter(), TaskContext.get().partitionId(), None
        for batch in batches:
            for piece in text_slices(batch):
                rows = []
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                    row = (doc_id, text, prints(text))
                    rows.append((*compare(last, row, prints), part, None, None) if last else (*[None] * 7, part, text, None))
                    last = row
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
        if last:
            row = (last[0], *[None] * 6, part, None, last[1])
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    path = fresh_dir(spark, "fingerprints")
    ordered.mapInArrow(run, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    names = [f.name for f in arrow_schema_of(ROWS)]

    # One number for each task: which part follows which, the first after the last.
    parts = sorted(r.part for r in found.where(F.col("head").isNotNull()).select("part").collect())
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    tails = found.where(F.col("tail").isNotNull()).select("doc_id", "tail", "part").join(following, "part")
    heads = found.where(F.col("head").isNotNull()).select(F.col("part").alias("next"), "head")
    rows_arrow = arrow_schema_of(ROWS)

    def join_parts(batches):
        prints = Fingerprinter()
        for batch in batches:
            rows = [
                compare((r["doc_id"], r["tail"], prints(r["tail"])), (None, r["head"], prints(r["head"])), prints)
                for r in batch.to_pylist()
            ]
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), rows_arrow)], schema=rows_arrow)

    seams = tails.join(heads, "next").select("doc_id", "tail", "head").mapInArrow(join_parts, ROWS)
    return found.where(F.col("fingerprint").isNotNull()).select(*names).unionByName(seams)


def radius_of(similarity: float) -> int:
    """Bits by which two texts are expected to differ if their sets of terms have this Jaccard similarity."""
    return round(BITS * np.arccos(2 * similarity / (1 + similarity)) / np.pi)


def packed(prints: list[str]) -> np.ndarray:
    """Hexadecimal fingerprints as rows of 64-bit words."""
    return np.frombuffer(bytes.fromhex("".join(prints)), ">u8").astype(np.uint64).reshape(-1, BITS // 64)


class BlockTables:
    """Finds all of a set of fingerprints that lie within ``radius`` bits of others.

    There is one table for each of BLOCKS blocks of bits. It lists the fingerprints by the
    value of that block.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius, self.most = prints, radius, radius // BLOCKS
        self.words = np.ascontiguousarray(prints.T)
        self.cuts = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
        self.tables = []
        for block in range(BLOCKS):
            values = self.values(prints, block)
            width = self.cuts[block + 1] - self.cuts[block]
            starts = np.append(0, np.cumsum(np.bincount(values, minlength=1 << width)))
            flips = [sum(1 << b for b in bits) for n in range(self.most + 1) for bits in combinations(range(width), n)]
            order = np.argsort(values, kind="stable").astype(np.int32)
            self.tables.append((order, starts, np.diff(starts) > 0, np.array(flips, np.int32)))

    def values(self, prints: np.ndarray, block: int) -> np.ndarray:
        """One block of bits of each fingerprint, as a number."""
        first, end = self.cuts[block], self.cuts[block + 1]
        word, shift = divmod(first, 64)
        found = prints[:, word] >> np.uint64(shift)
        if shift and end > 64 * (word + 1):
            found = found | (prints[:, word + 1] << np.uint64(64 - shift))
        return (found & np.uint64((1 << (end - first)) - 1)).astype(np.int32)

    def count(self, others: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each fingerprint of the tables, the ``rows`` of ``others`` near it."""
        totals = np.zeros(len(self.prints), np.int64)
        for at in range(0, len(others), PROBED):
            some, weights = others[at : at + PROBED], rows[at : at + PROBED]
            words = np.ascontiguousarray(some.T)
            for block, (order, starts, held, flips) in enumerate(self.tables):
                asked = (self.values(some, block)[:, None] ^ flips).ravel()
                hit = np.flatnonzero(held.take(asked))
                asked = asked[hit]
                first, sizes = starts[asked], starts[asked + 1] - starts[asked]
                ends, done, before = np.cumsum(sizes), 0, 0
                while done < len(hit):
                    # As many candidates at once as fit the bound, those of one value at least.
                    stop = max(done + 1, int(np.searchsorted(ends, before + CANDIDATES, "right")))
                    now = slice(done, stop)
                    places = np.arange(before, ends[stop - 1]) + np.repeat(first[now] + sizes[now] - ends[now], sizes[now])
                    self._add(totals, order.take(places), np.repeat(hit[now] // len(flips), sizes[now]), words, weights, block)
                    done, before = stop, int(ends[stop - 1])
        return totals

    def _add(self, totals: np.ndarray, own: np.ndarray, other: np.ndarray, others: np.ndarray, rows: np.ndarray, block: int) -> None:
        """Add the near ones among candidate pairs, each in the first block that finds it."""
        # Half of the bits rule out nearly all texts that are not alike.
        for words in ((0, 1), range(BITS // 64)):
            apart = sum(np.bitwise_count(self.words[w].take(own) ^ others[w].take(other)).astype(np.int16) for w in words)
            near = np.flatnonzero(apart <= self.radius)
            own, other = own[near], other[near]
        for earlier in range(block):
            differ = self.values(self.prints[own] ^ others[:, other].T, earlier)
            new = np.bitwise_count(differ) > self.most
            own, other = own[new], other[new]
        np.add.at(totals, own, rows[other])


def count_near(queries: DataFrame, prints: DataFrame, radius: int = radius_of(0.8), at_once: int = 1_000_000) -> DataFrame:
    """For each distinct ``fingerprint`` of ``queries``, the rows of ``prints`` within ``radius`` bits, as ``n_near``.

    The default radius stands for texts that are 80% alike. None within it is missed. Equal
    fingerprints are one entry with its number of rows, so many copies cost no more than
    one. Queries are sent to the tasks in parts of about ``at_once``, 32 bytes each; every
    part is one pass over the entries.
    """
    spark = queries.sparkSession
    entries = materialize(prints.groupBy("fingerprint").agg(F.count("*").alias("rows")))
    parts = -(-queries.count() // at_once)
    path = fresh_dir(spark, "near-fingerprints")
    schema = "fingerprint string, n_near long"
    spark.createDataFrame([], schema).write.parquet(path)
    for part in range(parts):
        asked = queries.select("fingerprint").where(F.pmod(F.xxhash64("fingerprint"), F.lit(parts)) == part).distinct()
        sent = spark.sparkContext.broadcast(packed(asked.toArrow().column(0).to_pylist()))

        def start(sent=sent):
            tables = BlockTables(sent.value, radius)

            def apply(batch):
                totals = tables.count(packed(batch.column("fingerprint").to_pylist()), batch.column("rows").to_numpy())
                found = np.flatnonzero(totals)
                names = [row.tobytes().hex() for row in tables.prints[found].astype(">u8")]
                return {"fingerprint": names, "n_near": totals[found]}

            return apply

        near = map_text(entries, start, schema, column=None)
        near.groupBy("fingerprint").agg(F.sum("n_near").alias("n_near")).write.mode("append").parquet(path)
        sent.destroy()
    return spark.read.schema(schema).parquet(path)
