"""Similarity join of documents on word n-grams, by adaptive multi-match prefixes.

A document is the set of its word shingles, ordered by hash. Two sets that are
similar enough share a token within a short prefix of each. Lengthening both prefixes
by some tokens makes them share that many more, so that the most frequent tokens of a
prefix need no look-up: the sets meet at a rarer one. Every set starts with a short
prefix. What its candidates would cost is estimated from how many sets hold its tokens: a
set with any gets a longer prefix, of which more tokens must be shared, because looking up
more tokens costs less than comparing full sets. Most sets have no candidate left then.

Candidates are gathered into clusters, and their full sets are compared there. A
cluster too large for one task is compared with its most central members first. What these
leave unlinked is compared with the whole cluster, block by block, or only with the sets that
share a looked-up token: the larger a table, the more sets are chained into one
cluster by chance, and hardly any two of them are candidates.

Tables that grow with the documents are joined by sorting both (the hint "merge"), so that
none is gathered on Spark's driver to be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_groups, map_text
from tallyhouse.llm.text_hashes import TextHasher, shingle_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.session import fresh_dir

#: Tokens that each longer prefix adds, and that must be shared besides the first: percent of the set.
LEVELS = (5, 10)
#: Sets and shingles that one task compares at once.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 2_000_000
#: Links that one task joins at once.
LINKS = 1_000_000
#: Central members with which all others of a large cluster are compared.
HUBS = 32


def least_common(size: Column | int, threshold_pct: int):
    """Shingles that a set of ``size`` has in common with any similar set, at least."""
    return F.ceil(size * F.lit(threshold_pct) / 100).cast("long") if isinstance(size, Column) else -(-size * threshold_pct // 100)


def longest_prefix(size: int, threshold_pct: int) -> int:
    """Tokens that the last level looks up of a set of ``size``, at most."""
    return size - least_common(size, threshold_pct) + 1 + size * LEVELS[-1] // 100


def describe_sets(docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, a key of its set, and the tokens of its longest prefix."""

    def start():
        from xxhash import xxh3_64_intdigest

        hasher = TextHasher()

        def apply(batch):
            found = shingle_sets(hasher(batch.column("text").to_pylist()), width)
            sizes = [len(s) for s in found]
            tokens = [s[: longest_prefix(len(s), threshold_pct)].view(np.int64) for s in found]
            return {
                "doc_id": batch.column("doc_id"),
                "n_shingles": sizes,
                "set_key": np.array([xxh3_64_intdigest(s) for s in found], np.uint64).view(np.int64),
                "tokens": tokens,
            }

        return apply

    return map_text(as_bytes(docs), start, "doc_id long, n_shingles long, set_key long, tokens array<long>")


def as_bytes(docs: DataFrame) -> DataFrame:
    """doc_id and the text's UTF-8 bytes, empty for a missing one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def looked_up(sets: DataFrame, added_pct: int, threshold_pct: int) -> DataFrame:
    """Tokens by which similar sets of ``sets`` find each other: set_key, n_shingles, token, holders.

    Similar sets share 1 + ``added_pct`` percent of the smaller one's size in tokens of
    their prefixes. So each may leave out that many less one, the most frequent; a partner
    can be smaller, by as much as the threshold allows. Tokens of one set only match nothing.
    """
    size = F.col("n_shingles")
    prefix = F.least(size, size - least_common(size, threshold_pct) + 1 + F.floor(size * added_pct / 100)).cast("int")
    left_out = F.floor(least_common(size, threshold_pct) * added_pct / 100)
    rows = sets.select("set_key", F.explode(F.slice("tokens", F.lit(1), prefix)).alias("token"))
    holders = rows.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = rows.join(holders.hint("merge"), "token").join(sets.select("set_key", "n_shingles").hint("merge"), "set_key")
    of_set = Window.partitionBy("set_key")
    # Tokens that no other set holds are the rarest, so they use up places first.
    shared = shared.withColumn("places", F.count("*").over(of_set) - left_out)
    shared = shared.where("places > 0").withColumn("place", F.row_number().over(of_set.orderBy("holders", "token")))
    return shared.where("place <= places").select("set_key", "n_shingles", "token", "holders")


def candidate_lists(sets: DataFrame, threshold_pct: int, root: str) -> DataFrame:
    """Lists of sets that may be similar, as rows of set_key, n_shingles, token and holders.

    Similar sets find each other at every level, so a set without candidates at one level has none.
    """
    spark = sets.sparkSession
    for level, added in enumerate(LEVELS):
        if level:
            met = rows.groupBy("token").agg(F.count("*").alias("left")).where("left > 1")
            sets = sets.join(rows.join(met.hint("merge"), "token").select("set_key").distinct().hint("merge"), "set_key", "left_semi")
        rows = looked_up(sets, added, threshold_pct)
        rows.write.parquet(f"{root}/level-{level}")
        rows = spark.read.schema(rows.schema).parquet(f"{root}/level-{level}")
    return rows


def joined_in_tasks(links: DataFrame) -> DataFrame:
    """Links (a, b) of the same components, in stars: every node of what one task reads, and the least it is joined to."""

    def stars(held: list[np.ndarray]) -> pa.RecordBatch:
        nodes, ends = np.unique(np.concatenate(held, axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        least, before = np.arange(len(nodes)), None
        while before is None or (least != before).any():
            before = least.copy()
            lower = np.minimum(least[a], least[b])
            np.minimum.at(least, a, lower)
            np.minimum.at(least, b, lower)
            least = least[least]
        return pa.record_batch([pa.array(nodes), pa.array(nodes[least])], names=["a", "b"])

    def run(batches):
        held = []
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("a", "b")]))
            if sum(h.shape[1] for h in held) >= LINKS:
                yield stars(held)
                held = []
        if held:
            yield stars(held)

    return links.mapInArrow(run, "a long, b long")


def connected(links: DataFrame, path: str) -> DataFrame:
    """Connected components of links (a, b), as node and component; most are joined before any shuffle."""
    for name in ("given", "joined"):
        links.write.parquet(f"{path}-{name}")
        links = links.sparkSession.read.schema("a long, b long").parquet(f"{path}-{name}")
        tasks = links.count() // LINKS + 1
        links = joined_in_tasks(links.coalesce(tasks))
        if tasks == 1:  # nothing is left to join
            return links.toDF("node", "component")
    return connected_components(links)


def size_classes(threshold_pct: int) -> Column:
    """One row for each of the two size classes of a set; similar sets have one in common."""
    group = F.floor(F.log("n_shingles") / F.log(F.lit(101 / threshold_pct)))
    return F.explode(F.array(group, group + 1))


def clusters_of(lists: DataFrame, threshold_pct: int, root: str) -> DataFrame:
    """Sets connected by candidate lists: cluster, set_key, n_shingles and weight.

    The weight is the mean number of sets that hold the set's tokens: a text from which many
    others were copied has the greatest. Sets of one list whose sizes alone rule out a
    similarity are not connected by it.
    """
    weights = lists.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.avg("holders").alias("weight"))
    rows = lists.select("set_key", "token").join(weights.hint("merge"), "set_key").withColumn("class", size_classes(threshold_pct))
    # Many lists of a cluster have the same center, so links form stars, which soon settle.
    center = F.max(F.struct("weight", "set_key"))["set_key"].alias("b")
    centers = rows.groupBy("token", "class").agg(center, F.count("*").alias("members")).where("members > 1")
    links = rows.join(centers.hint("merge"), ["token", "class"]).select(F.col("set_key").alias("a"), "b").distinct()
    found = connected(links, f"{root}/candidates").select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))
    return found.join(weights.hint("merge"), "set_key")


def full_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame, width: int, root: str) -> DataFrame:
    """All shingles of the wanted sets, once each: set_key and shingles, 8 bytes each."""

    def start():
        from xxhash import xxh3_64_intdigest

        hasher = TextHasher()

        def apply(batch):
            found = [s.tobytes() for s in shingle_sets(hasher(batch.column("text").to_pylist()), width)]
            keys = np.array([xxh3_64_intdigest(f) for f in found], np.uint64)
            return {"set_key": keys.view(np.int64), "shingles": found}

        return apply

    wanted = wanted.select("set_key").distinct()
    # Written first, so that Spark knows whether the ids are few enough to spare the texts a shuffle.
    sets.join(wanted, "set_key").select(F.col("first_id").alias("doc_id")).distinct().write.parquet(f"{root}/wanted")
    ids = docs.sparkSession.read.parquet(f"{root}/wanted")
    found = map_text(as_bytes(docs).join(ids, "doc_id", "left_semi"), start, "set_key long, shingles binary")
    return found.join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])


def similar_links(groups: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Links (a, b) that join all similar sets of each group (group, set_key, asked).

    ``sets`` gives each set's n_shingles and shingles, or what differs between the set and one
    that is the same for the whole group: two sets differ in what their differences differ in.
    Only pairs with an ``asked`` set are compared. All that is joined is linked to its least set.
    """

    def compare(rows: dict[str, np.ndarray]) -> list[np.ndarray] | None:
        order = np.argsort(~rows["asked"], kind="stable")
        keys, held, sizes = (rows[c][order] for c in ("set_key", "shingles", "n_shingles"))
        lengths = np.array([len(x) // 8 for x in held])
        _, token = np.unique(np.frombuffer(b"".join(held), np.uint64), return_inverse=True)
        first = np.append(0, np.cumsum(lengths))
        holders = np.repeat(np.arange(len(keys)), lengths)[np.argsort(token, kind="stable")]
        start = np.append(0, np.cumsum(np.bincount(token)))
        component = np.arange(len(keys))
        for i in range(int(rows["asked"].sum())):
            if (component == component[i]).all():
                break
            own = token[first[i] : first[i + 1]]
            runs = start[own + 1] - start[own]
            at = np.arange(runs.sum()) + np.repeat(start[own] - (np.cumsum(runs) - runs), runs)
            differ = lengths + lengths[i] - 2 * np.bincount(holders[at], minlength=len(keys))
            both = sizes + sizes[i]
            similar = 100 * (both - differ) >= threshold_pct * (both + differ)
            component[np.isin(component, component[similar])] = component[i]
        least = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(least, component, keys)
        linked = keys != least[component]
        return [keys[linked], least[component][linked]] if linked.any() else None

    return map_groups(groups.join(sets.hint("merge"), "set_key"), "group", compare, "a long, b long")


def differences(large: DataFrame, full: DataFrame) -> DataFrame:
    """Members of large clusters with what differs between each and the cluster's most central one.

    Copies of one text differ little, so whole clusters of them take little memory.
    """
    center = large.groupBy("cluster").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("set_key"))
    center = center.join(full, "set_key").select("cluster", F.col("shingles").alias("center"))
    schema = "cluster long, set_key long, n_shingles long, weight double, shingles binary"

    def start():
        def apply(batch):
            pairs = zip(batch.column("shingles").to_pylist(), batch.column("center").to_pylist())
            found = [np.setxor1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True).tobytes() for a, b in pairs]
            return {c: batch.column(c) for c in ("cluster", "set_key", "n_shingles", "weight")} | {"shingles": found}

        return apply

    rows = large.join(full.hint("merge"), "set_key").join(center, "cluster")
    return map_text(rows.select("cluster", "set_key", "n_shingles", "weight", "shingles", "center"), start, schema, column="center")


def parts(share: float = 1.0) -> Column:
    """Number of blocks into which a group of sets with ``held`` shingles is dealt."""
    return F.ceil(F.greatest(F.count("*") / (BLOCK_SETS * share), F.sum("held") / (BLOCK_SHINGLES * share))).cast("long")


def every(n: str) -> Column:
    """One row for each block of ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def one(n: str) -> Column:
    """The block of ``n`` that a set is dealt to."""
    return F.pmod(F.xxhash64("set_key"), n)


def in_blocks(asked: DataFrame, members: DataFrame) -> DataFrame:
    """Groups (group, set_key, asked) that bring each ``asked`` set together with all ``members`` of its cluster.

    Both are rows of cluster, set_key and held; a group is small enough for one task.
    """
    total = asked.groupBy("cluster").agg(parts(0.5).alias("asked_parts"))
    total = total.join(members.groupBy("cluster").agg(parts(0.5).alias("parts")), "cluster")
    rows = asked.join(total, "cluster").select("cluster", "set_key", one("asked_parts").alias("i"), every("parts").alias("j"))
    others = members.join(total, "cluster").select("cluster", "set_key", every("asked_parts").alias("i"), one("parts").alias("j"))
    groups = rows.withColumn("asked", F.lit(True)).unionByName(others.withColumn("asked", F.lit(False)))
    return groups.groupBy(F.xxhash64("cluster", "i", "j").alias("group"), "set_key").agg(F.max("asked").alias("asked"))


def similar_in_clusters(clusters: DataFrame, lists: DataFrame, full: DataFrame, threshold_pct: int, root: str) -> DataFrame:
    """Links (a, b) that join all similar sets of each cluster, in blocks that one task can hold."""
    spark = clusters.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    sizes = clusters.withColumn("held", F.col("n_shingles")).groupBy("cluster").agg(parts().alias("parts"))
    clusters = written(clusters.join(sizes.hint("merge"), "cluster"), "sized")
    small = clusters.where("parts = 1").select(F.col("cluster").alias("group"), "set_key", F.lit(True).alias("asked"))
    sized = full.withColumn("n_shingles", (F.octet_length("shingles") / 8).cast("long"))
    links = written(similar_links(small, sized, threshold_pct), "links")
    large = clusters.where("parts > 1").drop("parts")
    if large.isEmpty():
        return links

    # First, all members of a large cluster are compared with its most central ones.
    large = written(differences(large, full), "differences")
    sets = large.select("set_key", "n_shingles", "shingles")
    members = large.select("cluster", "set_key", "n_shingles", "weight", (F.octet_length("shingles") / 8).alias("held"))
    sizes = members.groupBy("cluster").agg(parts(0.5).alias("parts"))
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("weight"), "set_key"))
    hubs = members.withColumn("place", place).where(F.col("place") <= HUBS).select("cluster", "set_key").join(sizes, "cluster")
    dealt = members.join(hubs, ["cluster", "set_key"], "left_anti").join(sizes, "cluster")
    dealt = dealt.select("cluster", "set_key", one("parts").alias("part"), F.lit(False).alias("asked"))
    dealt = dealt.unionByName(hubs.select("cluster", "set_key", every("parts").alias("part"), F.lit(True).alias("asked")))
    groups = dealt.select(F.xxhash64("cluster", "part").alias("group"), "set_key", "asked")
    central = written(similar_links(groups, sets, threshold_pct), "central-links")
    links = links.unionByName(central)

    # All that is not linked to the greatest part so far is left to compare.
    joined = connected(central, f"{root}/central").withColumnRenamed("node", "set_key")
    labelled = members.join(joined.hint("merge"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    labelled = written(labelled, "labelled")
    most = labelled.groupBy("cluster", "component").agg(F.count("*").alias("n")).groupBy("cluster")
    most = most.agg(F.max(F.struct("n", "component"))["component"].alias("most"))
    labelled = labelled.join(most, "cluster").withColumn("left", (F.col("component") != F.col("most")).cast("long"))
    if labelled.where("left = 1").isEmpty():
        return links
    listed = lists.select("set_key", "token").join(labelled.select("cluster", "set_key", "n_shingles", "left").hint("merge"), "set_key")
    listed = written(listed.withColumn("class", size_classes(threshold_pct)), "listed")
    of_list = listed.groupBy("cluster", "token", "class").agg(F.sum("left").alias("asked"), F.count("*").alias("n")).where("asked > 0 AND n > 1")
    listed_pairs = of_list.groupBy("cluster").agg(F.sum(F.col("asked") * F.col("n")).alias("listed_pairs"))
    pairs = labelled.groupBy("cluster").agg((F.sum("left") * F.count("*")).alias("pairs")).join(listed_pairs, "cluster")
    by_list = F.col("listed_pairs") < F.col("pairs")
    chosen = written(pairs.select("cluster", by_list.alias("by_list")), "chosen")

    # A cluster of copies is compared as a whole. One that chance has chained is compared list by list.
    whole = labelled.join(chosen.where("NOT by_list"), "cluster").select("cluster", "set_key", "held", "left")
    whole = similar_links(in_blocks(whole.where("left = 1").drop("left"), whole.drop("left")), sets, threshold_pct)
    rows = listed.join(chosen.where("by_list"), "cluster").join(of_list.hint("merge"), ["cluster", "token", "class"])
    rows = rows.select(F.xxhash64("cluster", "token", "class").alias("cluster"), "set_key", F.col("n_shingles").alias("held"), "left")
    rows = similar_links(in_blocks(rows.where("left = 1").drop("left"), rows.drop("left")), sized, threshold_pct)
    return links.unionByName(written(whole, "whole-links")).unionByName(written(rows, "listed-links"))


def prefixes(full: DataFrame, threshold_pct: int) -> DataFrame:
    """For sets given by all their shingles, their n_shingles and the tokens of the longest prefix."""

    def start():
        def apply(batch):
            found = [np.frombuffer(s, np.int64) for s in batch.column("shingles").to_pylist()]
            tokens = [s[: longest_prefix(len(s), threshold_pct)] for s in found]
            return {"set_key": batch.column("set_key"), "n_shingles": [len(s) for s in found], "tokens": tokens}

        return apply

    return map_text(full, start, "set_key long, n_shingles long, tokens array<long>", column="shingles")


def similar_sets(sets: DataFrame, full_of: Callable[[DataFrame], DataFrame], threshold_pct: int, root: str) -> DataFrame:
    """Links (a, b) that join all similar sets of ``sets`` (set_key, n_shingles, tokens).

    ``full_of`` gives all shingles of the sets that have candidates, once each.
    """
    lists = candidate_lists(sets, threshold_pct, root)
    clusters_of(lists, threshold_pct, root).write.parquet(f"{root}/clusters")
    clusters = sets.sparkSession.read.parquet(f"{root}/clusters")
    return similar_in_clusters(clusters, lists, full_of(clusters), threshold_pct, root)


def ngram_join(docs: DataFrame, shingle_words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """Connect the rows of ``docs`` (doc_id, text) whose texts are similar, without missing a link.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Two
    texts are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold_pct`` percent; a text with fewer words is one
    shingle, and a missing text or one without words is linked with nothing. Returns
    doc_id, n_shingles and component_id, the least doc_id that links lead to. Texts with
    equal sets are compared as one, however many there are. A row without a doc_id
    links nothing; it gets the component of an equal set, if there is one.
    """
    spark, root = docs.sparkSession, fresh_dir(docs.sparkSession, "ngram-join")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    rows = written(describe_sets(docs, shingle_words, threshold_pct), "rows")
    sets = rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
    sets = sets.agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    sets = written(sets, "sets")
    links = similar_sets(sets, lambda wanted: written(full_sets(docs, sets, wanted, shingle_words, root), "full-sets"), threshold_pct, root)
    found = connected(links, f"{root}/found")
    named = sets.select("set_key", "first_id").join(found.withColumnRenamed("node", "set_key").hint("merge"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(least.hint("merge"), "component").select("set_key", "component_id")
    own = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    with_words = own.where("set_key IS NOT NULL").join(by_set.hint("merge"), "set_key", "left").select("doc_id", "n_shingles", "component_id")
    return with_words.unionByName(own.where("set_key IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
