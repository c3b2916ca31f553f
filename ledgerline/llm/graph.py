"""Connected components of a graph that is given by its links, in Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_path


def connected_components(links: DataFrame, most_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Each round hangs every node's neighbours on the smallest one known to it,
    first the larger neighbours and then the smaller, which leads to stars in
    about as many rounds as the logarithm of the longest path. Rounds are
    written to the shared folder, so that a lost executor costs no earlier one.
    """
    spark, path = links.sparkSession, shared_path(links.sparkSession, "components")
    links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{path}/0")
    links, before = spark.read.parquet(f"{path}/0"), None
    for i in range(1, most_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().write.parquet(f"{path}/{i}")
        links = spark.read.parquet(f"{path}/{i}")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    else:
        raise ValueError(f"components are not settled after {most_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
