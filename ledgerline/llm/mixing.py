"""Mix sources to target weights: pick documents whose word counts fill each source's budget.

Sources share the corpus's total size by weight, none beyond a fixed number of
passes over its documents. A source whose budget exceeds its size repeats
every document; what is left is a subset-sum problem over document lengths.
Documents are counted by exact length, a proportional share of every length is
taken, and bounded-knapsack dynamic programming fills the rest. Documents of a
length are then picked in a seeded order, so that runs agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Budget, in words, that dynamic programming fills exactly; what lies above goes by proportion and largest first.
KNAPSACK_WORDS = 50_000
#: Seeded order is kept in so many bins per source and length, so that no task has to order a very common length alone.
ORDER_BINS = 1024


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """Add to (key, source, source_size) each source's weight and target.

    Weights repeat over sources in code point order, null last. Targets are
    min(most_passes * source_size, level * weight), with the one level at which
    they add up to the total: that is where resharing the excess ends.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy("full_at", "key")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * most_passes)
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everywhere))  # it rises as long as a source is full below it, and falls from there
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("key", "source_size", "weight", F.coalesce("target", F.lit(0.0)).alias("target")))


def fill_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their lengths add up to the budget or just below it."""
    total = sum(x * n for x, n in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    taken = [n * budget // total for n in counts]
    left = budget - sum(x * t for x, t in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if left <= KNAPSACK_WORDS:
            break
        more = min(counts[i] - taken[i], (left - KNAPSACK_WORDS) // max(lengths[i], 1))
        taken[i] += more
        left -= more * lengths[i]
    room = min(left, KNAPSACK_WORDS)
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1  # bit v: some choice of documents adds up to v
    for i in order:
        free = min(counts[i] - taken[i], room // lengths[i]) if lengths[i] else 0
        if not free:
            continue
        steps.append((i, free, reach))
        part = 1
        while free:
            use = min(part, free)
            reach |= (reach << (use * lengths[i])) & mask
            free -= use
            part *= 2
        if reach >> room & 1:
            break
    at = reach.bit_length() - 1
    for i, free, before in reversed(steps):
        use = next(t for t in range(free + 1) if at >= t * lengths[i] and before >> (at - t * lengths[i]) & 1)
        taken[i] += use
        at -= use * lengths[i]
    return taken


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """For one source: full passes over all documents, and how many more documents of each length."""
    group = group.sort_values("size")
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    passes = int((target + 1e-6) // size) if size else 0
    more = fill_budget(group["size"].tolist(), group["n"].tolist(), max(0, round(target - passes * size)))
    return pd.DataFrame({"key": group["key"], "size": group["size"], "passes": passes, "more": more})


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies and taken (= copies * size).

    Null texts have size 0. A null source is a source of its own, last in
    order. Documents of size 0 are never taken beyond full passes. Repeated
    rows are documents of their own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = shared_path(spark, "mixing")
    sized = read_columns(docs, doc_id=id_col, source=source_col, text=text_col).select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("order"))
    sized.write.parquet(path)
    sized = spark.read.parquet(path).withColumn("bin", F.pmod("order", F.lit(ORDER_BINS)))

    lengths = sized.groupBy("key", "source", "size").agg(F.count("*").alias("n"))
    sources = source_targets(lengths.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most_passes)
    picks = (lengths.select("key", "size", "n").join(sources, "key")
             .groupBy("key").applyInPandas(_plan, "key string, size long, passes long, more long"))
    # the bin in which a length's seeded order reaches its number of documents, and how many it takes there
    bins = Window.partitionBy("key", "size").orderBy("bin")
    cuts = (sized.groupBy("key", "size", "bin").agg(F.count("*").alias("n"))
            .withColumn("end", F.sum("n").over(bins)).join(picks.where("more > 0"), ["key", "size"])
            .where("end - n < more and more <= end")
            .select("key", "size", F.col("bin").alias("cut"), (F.col("more") - F.col("end") + F.col("n")).alias("rest")))
    plan = picks.join(cuts, ["key", "size"], "left").join(sources, "key")
    within = Window.partitionBy("key", "size", "bin").orderBy("order", "doc_id")
    extra = F.when((F.col("bin") < F.col("cut")) | ((F.col("bin") == F.col("cut")) & (F.col("place") <= F.col("rest"))), 1).otherwise(0)
    return (sized.withColumn("place", F.row_number().over(within)).join(plan, ["key", "size"])
            .withColumn("copies", F.col("passes") + extra)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents under root by source."""
    return mix_sources(read_table(spark, root, "documents"))
