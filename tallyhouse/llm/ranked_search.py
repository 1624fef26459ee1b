"""Ranked lexical search for a set of items over all documents, by reversed search.

The items are few and the documents many, so the items are indexed: for every term, the
items that hold it. Each document's term counts are streamed through that index, and
every item keeps a bounded heap of its best documents. Heaps of all tasks are merged.

Scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_text
from tallyhouse.session import fresh_dir

#: Occurrences of a term stop counting about here, relative to K1, and B percent of that depends on length.
K1, B = 8, 90
#: Pairs of item and term in one index; more items are searched for in several passes.
INDEX_PAIRS = 1_000_000
#: Scores that a task holds at once, as documents times items.
SCORES = 4_000_000
#: Groups in which an item's heaps are merged before all of them are.
MERGE_GROUPS = 64

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_LOWER = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_LOWER).split()


def as_bytes(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def item_terms(items: DataFrame, key: str) -> DataFrame:
    """Distinct terms of every row of ``items``: item, a number of its own, the key and terms."""

    def start():
        def apply(batch):
            return {
                "item": batch.column("item"),
                "key": batch.column("key"),
                "terms": [sorted(set(terms(t))) for t in batch.column("text").to_pylist()],
            }

        return apply

    rows = items.select(F.monotonically_increasing_id().alias("item"), F.col(key).alias("key"), as_bytes(F.col("text")).alias("text"))
    return map_text(rows, start, f"item long, key {dict(items.dtypes)[key]}, terms array<binary>")


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of its terms, and which of the vocabulary it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})
    size = len(vocabulary)

    def start():
        number = known.value.get

        def apply(batch):
            words = [terms(t) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(w) for w in words])
            found = np.array([number(w, -1) for ws in words for w in ws], np.int64)
            doc = np.repeat(np.arange(len(words)), lengths)[found >= 0]
            pairs, counts = np.unique(doc * size + found[found >= 0], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, len(words)) * size)
            return {
                "doc_id": batch.column("doc_id"),
                "n_terms": lengths,
                "held": np.split((pairs % size).astype(np.int32), cuts),
                "counts": np.split(counts, cuts),
            }

        return apply

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes(F.col("text")).alias("text"))
    return map_text(rows, start, "doc_id long, n_terms long, held array<int>, counts array<long>")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """Number of rows that hold each term of the vocabulary."""

    def start():
        def apply(batch):
            n = np.bincount(batch.column("held").flatten().to_numpy(zero_copy_only=False), minlength=size)
            held = np.flatnonzero(n)
            return {"term": held, "n": n[held]}

        return apply

    out = np.zeros(size, np.int64)
    for r in map_text(counted.select("held"), start, "term int, n long", column=None).groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[r["term"]] = r["n"]
    return out


def best_documents(counted: DataFrame, index: list[list[int]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best rows of ``counted`` for each item within each task: item (its place), doc_id and score.

    ``index`` lists the terms of each item.
    """
    n_items = len(index)
    of_item = np.repeat(np.arange(n_items), [len(t) for t in index])
    of_term = np.array([t for ts in index for t in ts], np.int64)
    order = np.argsort(of_term, kind="stable")
    first = np.append(0, np.cumsum(np.bincount(of_term, minlength=len(weights))))
    shared = counted.sparkSession.sparkContext.broadcast((of_item[order], first, weights))

    def run(batches):
        import pyarrow as pa

        items, start, weight = shared.value
        least = np.zeros(n_items, np.int64)  # the score that a document must reach to enter a full heap
        heap = np.empty((0, 3), np.int64)  # item, score, doc_id
        known = np.empty(0, bool)  # whether the doc_id is there
        step = max(1, SCORES // n_items)

        for batch in batches:
            for i in range(0, batch.num_rows, step):
                part = batch.slice(i, step)
                held, counts = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("held", "counts"))
                sizes = part.column("held").value_lengths().to_numpy(zero_copy_only=False)
                m = np.array([100 - B + B * n * n_docs // n_terms for n in part.column("n_terms").to_pylist()], np.int64)
                gain = weight[held] * (1_000_000_000 * counts // (1000 * counts + K1 * np.repeat(m, sizes)))
                scores = np.zeros(part.num_rows * n_items, np.int64)
                doc = np.repeat(np.arange(part.num_rows), sizes)
                lengths = start[held + 1] - start[held]
                # Postings in runs, so that very common terms of many items take bounded memory.
                run_of = np.cumsum(lengths) // SCORES
                for r in np.unique(run_of):
                    own = run_of == r
                    at = np.arange(lengths[own].sum()) + np.repeat(start[held[own]] - (np.cumsum(lengths[own]) - lengths[own]), lengths[own])
                    np.add.at(scores, np.repeat(doc[own] * n_items, lengths[own]) + items[at], np.repeat(gain[own], lengths[own]))
                scores = scores.reshape(-1, n_items)
                doc, item = np.nonzero((scores > 0) & (scores >= least))
                if not len(doc):
                    continue
                ids = part.column("doc_id")
                there = ids.is_valid().to_numpy(zero_copy_only=False)[doc]
                ids = ids.fill_null(0).to_numpy(zero_copy_only=False)[doc]
                heap = np.concatenate([heap, np.stack([item, scores[doc, item], ids], axis=1)])
                known = np.concatenate([known, there])
                best = np.lexsort((heap[:, 2], ~known, -heap[:, 1], heap[:, 0]))
                heap, known = heap[best], known[best]
                place = np.arange(len(heap)) - np.searchsorted(heap[:, 0], heap[:, 0])
                full = heap[place == k - 1]
                least[full[:, 0]] = full[:, 1]
                heap, known = heap[place < k], known[place < k]
        yield pa.record_batch(
            [pa.array(heap[:, 0].astype(np.int32)), pa.array(heap[:, 2], mask=~known), pa.array(heap[:, 1])], names=["item", "doc_id", "score"]
        )

    return counted.mapInArrow(run, "item int, doc_id long, score long")


def merged(heaps: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each item, with their rank; first in groups, so that no task gets all heaps."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = F.pmod(F.xxhash64("doc_id", "score"), F.lit(MERGE_GROUPS))
    within = F.row_number().over(Window.partitionBy("item", "group").orderBy(*order))
    heaps = heaps.withColumn("group", group).withColumn("rank", within).where(F.col("rank") <= k)
    return heaps.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k).drop("group")


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "item_id") -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each row of ``items`` (key, text) best.

    A document's score sums, over the item's distinct terms, the term's rarity times a
    count that saturates, sooner in short documents. Returns the key, rank (from 1), doc_id
    and score. Equal scores rank by ascending doc_id, missing ones last; repeated rows rank each on
    its own. Documents that share no term with an item, and items without terms, give no row.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "ranked-search")
    schema = f"{key} {dict(items.dtypes)[key]}, rank int, doc_id long, score long"
    item_terms(items, key).write.parquet(f"{root}/items")
    items = spark.read.parquet(f"{root}/items").where(F.size("terms") > 0)
    passes = -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // INDEX_PAIRS)
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).orderBy("item").collect()
        vocabulary = sorted({bytes(t) for r in part for t in r["terms"]})
        place = {t: i for i, t in enumerate(vocabulary)}
        path = f"{root}/counts-{number}"
        term_counts(docs, vocabulary).write.parquet(path)
        counted = spark.read.parquet(path)
        n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs or not part:
            continue
        df = document_frequencies(counted, len(vocabulary)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df], np.int64)
        index = [[place[bytes(t)] for t in r["terms"]] for r in part]
        best = merged(best_documents(counted.where(F.size("held") > 0), index, weights, n_docs, n_terms, k), k)
        names = spark.createDataFrame([(i, r["key"]) for i, r in enumerate(part)], f"item int, {key} {dict(items.dtypes)['key']}")
        found = found.unionByName(best.join(F.broadcast(names), "item").select(key, F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return found
