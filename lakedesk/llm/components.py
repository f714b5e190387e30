"""Connected components of a link table, by Spark joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedesk.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Labels every node of ``links`` (long columns ``a``, ``b``) with its component's smallest node: ``node, label``.

    Alternates large-star and small-star steps: each node links its larger neighbours, then itself and
    its smaller ones, to the smallest node it knows. The number of steps grows with the logarithm of the
    graph's size, not with its diameter, and links never multiply. Each step is checkpointed to the shared
    folder, so lost executors cost one step at most. Nulls and self-links are ignored.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = links.where("a != b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = small.select("link.*").where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()
