"""Connected components of a link table by repeated joins, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect(links: DataFrame, folder: str) -> DataFrame:
    """Component of every node in ``links`` (a, b), as (node, root), where root is its smallest node.

    Each round links the neighbours of a node to the smallest among them, first
    the larger ones, then the smaller ones, until every node hangs on its root.
    Rounds are written under ``folder``; their number grows with the logarithm
    of the longest chain. A node with very many links is aggregated in parts.
    """
    spark = links.sparkSession
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    path, i = f"{folder}/round0", 0
    pairs.write.parquet(path)
    while True:
        pairs = spark.read.parquet(path)
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours move to the smallest neighbour.
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Of its smaller neighbours a node keeps the smallest, and the others move there too.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        i += 1
        path = f"{folder}/round{i}"
        small.filter("a > b").distinct().write.parquet(path)
        after = spark.read.parquet(path)
        # Stars only: no node is both a leaf and a root, and no leaf has two roots.
        leaves = after.groupBy("a").agg(F.count("*").alias("n"))
        if leaves.filter("n > 1").isEmpty() and after.join(leaves.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            roots = after.select("b").distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("b", "b"))
