"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. A tree of nodes splits the documents:
every node picks a minwise token at random, and documents with the same token
go to the same child, so similar sets tend to stay together. Nodes that are small
enough are compared exhaustively, the others branch on. Independent trees are
repeated until hardly any pair can have been separated in all of them. A node that
is still large at the greatest depth is mostly copies of one text, and of its copies.
Branching on would part them, so the members of such nodes are joined exactly. Links
count only when confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_groups, map_text
from tallyhouse.llm.ngram_join import connected, prefixes, similar_sets
from tallyhouse.llm.text_hashes import MULTIPLIER, WordHasher, mixed, shingles
from tallyhouse.session import fresh_dir

#: Minwise tokens for each set.
TOKENS = 64
TREES = 10
#: Depths at which nodes are measured; documents of small nodes stop there. Of pairs that are 80%
#: alike, all but 4 in 100,000 share a node of the greatest depth in some tree.
DEPTHS = (1, 2)
#: Documents and shingles that one node may hold when it is compared exhaustively.
NODE_ROWS = 400
NODE_SHINGLES = 2_000_000
SEEDS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def minwise(values: np.ndarray) -> np.ndarray:
    """TOKENS minwise tokens of a set of 64-bit hashes."""
    least = np.full(TOKENS, 2**32 - 1, np.uint64)
    for i in range(0, len(values), 4096):
        np.minimum(least, ((values[i : i + 4096, None] * SEEDS) >> np.uint64(32)).min(0), out=least)
    return least.astype(np.uint32)


def paths(tokens: np.ndarray) -> np.ndarray:
    """Node keys by row, tree and depth for rows of minwise tokens.

    The token that a node branches on depends on the node alone.
    """
    path = np.broadcast_to(mixed(np.arange(TREES, dtype=np.uint64) + np.uint64(77)), (len(tokens), TREES)).copy()
    out, row = [], np.arange(len(tokens))[:, None]
    for depth in range(1, DEPTHS[-1] + 1):
        chosen = (path >> np.uint64(40)) % np.uint64(TOKENS)
        path = mixed(path * MULTIPLIER + tokens[row, chosen.astype(int)] + np.uint64(depth))
        if depth in DEPTHS:
            out.append(path)
    return np.stack(out, axis=2).view(np.int64)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, keys of its text and of its set of shingles, and minwise tokens."""

    def start():
        from xxhash import xxh3_64_intdigest

        hasher = WordHasher()

        def apply(batch):
            sizes, keys, tokens = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(hasher(text.lower().split()), width)
                sizes.append(len(found))
                keys.append(xxh3_64_intdigest(found.tobytes()))
                tokens.append(minwise(found).tobytes())
            return {
                "doc_id": batch.column("doc_id"),
                "text_key": batch.column("text_key"),
                "n_shingles": sizes,
                "set_key": np.array(keys, np.uint64).view(np.int64),
                "tokens": tokens,
            }

        return apply

    return map_text(as_bytes(docs), start, "doc_id long, text_key long, n_shingles long, set_key long, tokens binary")


def as_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, the text's UTF-8 bytes, empty for a missing one, and their hash, text_key."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def full_sets(sets: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """All shingles of each of ``sets``, 8 bytes each: set_key and shingles. Repeated rows come back as often as they are."""
    source = sets.select("set_key", F.col("first.doc_id").alias("doc_id"), F.col("first.text_key").alias("text_key"))

    def start():
        hasher = WordHasher()

        def apply(batch):
            found = [shingles(hasher(t.lower().split()), width).tobytes() for t in batch.column("text").to_pylist()]
            return {"set_key": batch.column("set_key"), "shingles": found}

        return apply

    texts = as_bytes(docs).join(source, ["doc_id", "text_key"]).select("set_key", "text")
    return map_text(texts, start, "set_key long, shingles binary")


def small_nodes(sets: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Nodes to compare, as rows of node and set_key, each within the bounds of one task.

    Also returns the set_key of every member of a node that exceeds them at the greatest depth.
    """
    spark = sets.sparkSession

    def start():
        def apply(batch):
            raw = b"".join(batch.column("tokens").to_pylist())
            nodes = paths(np.frombuffer(raw, np.uint32).reshape(-1, TOKENS))
            rows = np.repeat(np.arange(len(nodes)), TREES)
            return {
                "set_key": batch.column("set_key").take(pa.array(rows)),
                "n_shingles": batch.column("n_shingles").take(pa.array(rows)),
                "path": pa.FixedSizeListArray.from_arrays(pa.array(nodes.reshape(-1)), len(DEPTHS)).cast(pa.list_(pa.int64())),
            }

        return apply

    rows = map_text(
        sets.select("set_key", "n_shingles", "tokens"), start, "set_key long, n_shingles long, path array<long>", column="tokens"
    )
    found = []
    for level, depth in enumerate(DEPTHS):
        rows.write.parquet(f"{root}/depth-{depth}")
        rows = spark.read.schema(rows.schema).parquet(f"{root}/depth-{depth}")
        node = F.col("path")[level]
        sizes = rows.groupBy(node.alias("node")).agg(F.count("*").alias("members"), F.sum("n_shingles").alias("held"))
        placed = rows.withColumn("node", node).join(sizes.where("members > 1").hint("merge"), "node")
        small = (F.col("members") <= NODE_ROWS) & (F.col("held") <= NODE_SHINGLES)
        found.append(placed.where(small).select("node", "set_key"))
        rows = placed.where(~small).select("set_key", "n_shingles", "path")
    return reduce(DataFrame.unionByName, found), rows.select("set_key").distinct()


def least_agreement(threshold: float) -> float:
    """Share of equal tokens four standard errors below that of sets as similar as ``threshold``."""
    return threshold - 4 * (threshold * (1 - threshold) / TOKENS) ** 0.5


def likely_groups(nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Groups of sets within a node that may be similar, as rows of group and set_key.

    The share of equal tokens estimates the similarity; pairs that lie four standard
    errors below the threshold are not linked. The same group found in several trees is
    one.
    """
    least = least_agreement(threshold)

    def group(rows: dict[str, np.ndarray]) -> list[np.ndarray] | None:
        keys, first = np.unique(rows["set_key"], return_index=True)
        if len(keys) < 2:
            return None
        sizes = rows["n_shingles"][first]
        tokens = np.frombuffer(b"".join(rows["tokens"][first]), np.uint32).reshape(-1, TOKENS)

        def near(i: int) -> np.ndarray:
            ratio = np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i])
            return ratio & ((tokens == tokens[i]).mean(1) >= least)

        links, roots = forest(len(keys), near)
        if not links:
            return None
        members = [np.flatnonzero(roots == r) for r in np.unique(roots[[i for i, _ in links]])]
        names = [mixed(mixed(keys[m].view(np.uint64)).sum(keepdims=True)).view(np.int64) for m in members]
        return [np.repeat(np.concatenate(names), [len(m) for m in members]), keys[np.concatenate(members)]]

    members = nodes.join(sets.select("set_key", "n_shingles", "tokens").hint("merge"), "set_key")
    return map_groups(members, "node", group, "group long, set_key long").distinct()


def forest(n: int, near: Callable[[int], np.ndarray]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join n items into groups, and every item's group.

    ``near(i)`` marks the items linked to i. Links within a group already joined are
    left out, so there are fewer links than items.
    """
    root = np.arange(n)
    links = []
    for i in range(n):
        for j in np.flatnonzero(near(i) & (root != root[i])).tolist():
            if root[i] != root[j]:
                links.append((i, j))
                root[root == max(root[i], root[j])] = min(root[i], root[j])
    return links, root


def confirmed_links(groups: DataFrame, full: DataFrame, threshold_pct: int) -> DataFrame:
    """Links (a, b) between sets that join all similar ones of each group, checked on the full sets."""

    def confirm(rows: dict[str, np.ndarray]) -> list[np.ndarray] | None:
        keys, chosen = np.unique(rows["set_key"], return_index=True)
        held = rows["shingles"][chosen]
        sizes = np.array([len(x) // 8 for x in held])
        values = np.frombuffer(b"".join(held), np.uint64)
        owner = np.repeat(np.arange(len(keys)), sizes)
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(values[order]) > 0)) if len(values) else order
        until = np.append(starts[1:], len(values))
        word = np.empty(len(values), np.int64)
        word[order] = np.repeat(np.arange(len(starts)), until - starts)
        first = np.append(0, np.cumsum(sizes))

        def near(i: int) -> np.ndarray:
            # All holders of each of the set's shingles: their counts are the intersections.
            own = word[first[i] : first[i + 1]]
            lengths = until[own] - starts[own]
            at = np.arange(lengths.sum()) + np.repeat(starts[own] - (np.cumsum(lengths) - lengths), lengths)
            common = np.bincount(owner[order[at]], minlength=len(keys))
            return 100 * common >= threshold_pct * (sizes + sizes[i] - common)

        links = np.array(forest(len(keys), near)[0], int).reshape(-1, 2)
        return [keys[links[:, 0]], keys[links[:, 1]]]

    return map_groups(groups.join(full.hint("merge"), "set_key"), "group", confirm, "a long, b long").distinct()


def exact_links(members: DataFrame, full: DataFrame, threshold_pct: int, root: str) -> DataFrame:
    """Links (a, b) that join all similar ones of the ``members`` (set_key) of large nodes."""
    full.join(members.hint("merge"), "set_key", "left_semi").dropDuplicates(["set_key"]).write.parquet(f"{root}/members")
    full = members.sparkSession.read.schema(full.schema).parquet(f"{root}/members")
    return similar_sets(prefixes(full, threshold_pct), lambda wanted: full, threshold_pct, root)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of similar texts.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Two
    texts are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold_pct`` percent; a text with fewer words is one
    shingle, and texts without words are linked with nothing. Returns doc_id,
    n_shingles, component_id (the least doc_id of the group) and kept, true for the
    row that stands for its group. Texts with equal sets are handled as one, however
    many there are. Repeated rows stand for their group together; rows without a
    doc_id stand for it only if the whole group has none.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    described = describe_sets(docs, shingle_words)
    described.write.parquet(f"{root}/rows")
    rows = spark.read.schema(described.schema).parquet(f"{root}/rows")
    filled = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = filled.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")
    )
    sets.write.parquet(f"{root}/sets")
    sets = spark.read.schema(sets.schema).parquet(f"{root}/sets")
    nodes, large = small_nodes(sets, root)
    groups = likely_groups(nodes, sets, threshold_pct / 100)
    groups.write.parquet(f"{root}/groups")
    groups = spark.read.schema("group long, set_key long").parquet(f"{root}/groups")
    large.write.parquet(f"{root}/large-nodes")
    large = spark.read.schema(large.schema).parquet(f"{root}/large-nodes")
    # The texts are read once more, for all sets that may be similar to another.
    wanted = groups.select("set_key").unionByName(large).distinct()
    sets.select("set_key", "first").join(wanted.hint("merge"), "set_key").write.parquet(f"{root}/wanted")
    full = full_sets(spark.read.parquet(f"{root}/wanted"), docs, shingle_words)
    full.write.parquet(f"{root}/full-sets")
    full = spark.read.schema(full.schema).parquet(f"{root}/full-sets")
    links = confirmed_links(groups, full, threshold_pct)
    if not large.isEmpty():
        links = links.unionByName(exact_links(large, full, threshold_pct, f"{root}/exact"))
    found = connected(links, f"{root}/found")
    firsts = sets.select("set_key", F.col("first.doc_id").alias("first_id"))
    named = firsts.join(found.withColumnRenamed("node", "set_key").hint("merge"), "set_key")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = named.join(least.hint("merge"), "component").select("set_key", "component_id")
    alone = firsts.join(linked.hint("merge"), "set_key", "left_anti").withColumnRenamed("first_id", "component_id")
    by_set = linked.unionByName(alone)
    own = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    with_words = own.where("set_key IS NOT NULL").join(by_set.hint("merge"), "set_key", "left")
    without = own.where("set_key IS NULL").withColumn("component_id", F.col("doc_id"))
    return with_words.unionByName(without.select(with_words.columns)).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
