"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import fresh_dir


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """For every node of ``links`` (a, b), the least node that it is connected to, as ``node`` and ``component``.

    Nodes are of any ordered type; links with a NULL end are left out. Each round
    hangs all neighbours of a node onto the least of them, first the larger ones,
    then the smaller ones, until only stars are left: few rounds, however long
    the chains. No node's neighbours are gathered, so a node may have any
    number, and none are gathered on Spark's driver to be broadcast. Rounds are written to the
    session's shared folder.
    """
    spark, root = links.sparkSession, fresh_dir(links.sparkSession, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    # Links point from the larger node to the smaller one.
    ends = links.select("a", "b").where("a <> b")
    edges = written(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    for number in range(max_rounds):
        if not before[0]:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        large = written(large, f"large-{number}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"small-{number}")
        after = state(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
