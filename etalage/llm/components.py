"""Classes of linked ids, by repeatedly hanging neighbours on the smallest id nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.llm.storage import stored


def linked_classes(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id in links (a, b), class_id being the smallest id that links lead to.

    Each pass writes its links out. The passes end when a pass changes nothing,
    which takes about as many as the logarithm of the longest chain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(hung.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "linked_classes")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("id")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).unionByName(
                roots.select("id", F.col("id").alias("class_id")))
        before = now
