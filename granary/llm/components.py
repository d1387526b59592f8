"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Columns id and component (its smallest id) for all ids in ``links`` (columns a and b).

    Two steps alternate until nothing changes: each id's larger neighbours, then
    its smaller ones, are tied to the smallest of its neighbours. The links left
    form stars around the smallest ids. Rounds grow with the logarithm of the ids.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.union(least.where("least < a").select("a", "least")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).distinct().checkpoint()
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
