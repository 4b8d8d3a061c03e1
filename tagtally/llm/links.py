"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.storage import keep


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component): each edge end with the smallest id it is joined to.

    ``edges`` has columns a and b (long).  Alternates the large-star and
    small-star steps: every node hangs its neighbours on the smallest of them
    until nothing changes, which takes about the logarithm of the longest chain
    in rounds.  Each round is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    one_way = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = keep(spark, one_way, "edges"), None
    while True:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        current = keep(spark, small.select("e.*").where("a <> b").distinct(), "edges")
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
        before = state
