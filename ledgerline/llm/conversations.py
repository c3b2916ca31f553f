"""A weighted prefix trie of conversations: how many share each beginning, and what storing it once would save.

Identical conversations are first collapsed into one weighted sequence each,
with the list of those that end there. A sequence that is the beginning of no
other one is a leaf (anti-join). Only then are the sequences' prefixes counted,
so that a conversation repeated a million times is walked through once.

A sequence of turns is known by two 64-bit hashes, each the exclusive or of the
hashes of its numbered turns. They are running aggregates in the order of turns,
so that no task holds a whole conversation, and texts are left behind at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.session import shared_path

#: Conversation ids whose list is put together in one group; the list of a sequence is made of such blocks.
ID_BLOCK = 4096
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0 (no turn) on.

    Columns: conv_id, depth, a and b (hashes of the turns so far), before_a and
    before_b (those without the last turn), chars (code points of the last
    text) and is_last.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    content = turns.select("conv_id", F.lit(1).alias("part"), "turn", F.length(said[1]).cast("long").alias("chars"),
                           *(F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in ((1, "x"), (2, "y"))))
    root = turns.select("conv_id").unionByName(ids.select("conv_id")).distinct().withColumn("part", F.lit(0))
    rows = root.unionByName(content, allowMissingColumns=True).where("conv_id is not null")
    in_order = Window.partitionBy("conv_id").orderBy("part", F.asc_nulls_first("turn"), "x", "y")
    numbered = rows.withColumn("depth", (F.row_number().over(in_order) - 1).cast("long"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, part in (("a", "x"), ("b", "y")):
        numbered = numbered.withColumn(name, F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64(F.col(part), "depth")).otherwise(F.lit(0))).over(so_far))
    return numbered.select("conv_id", "depth", "a", "b", F.lag("a").over(in_order).alias("before_a"), F.lag("b").over(in_order).alias("before_b"),
                           F.coalesce("chars", F.lit(0)).alias("chars"), F.lead("depth").over(in_order).isNull().alias("is_last"))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each (a, b), over its blocks joined with commas; rows come sorted, and only one list's state is held."""
    key, state = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == key:
                state.update(b",")
            else:
                if key is not None:
                    out.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
        yield _digests(out)
    if key is not None:
        yield _digests([(*key, state.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def collapse(numbered: DataFrame) -> DataFrame:
    """Identical conversations as one weighted sequence each: a, b, weight, first (smallest conv_id), and whether it is a leaf.

    A sequence that other ones go on from is no leaf.
    """
    whole = numbered.where("is_last").groupBy("a", "b").agg(F.count("*").alias("weight"), F.min("conv_id").alias("first"))
    passed = numbered.where("depth > 0").select(F.col("before_a").alias("a"), F.col("before_b").alias("b")).distinct()
    leaves = whole.join(passed, ["a", "b"], "left_anti").withColumn("is_leaf", F.lit(1).cast("long"))
    return leaves.unionByName(whole.join(passed, ["a", "b"], "left_semi").withColumn("is_leaf", F.lit(0).cast("long")))


def end_lists(numbered: DataFrame) -> DataFrame:
    """(a, b, block, ids) for the conversations that end at each sequence: their ids in order, joined with commas, in blocks."""
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    ids = F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda x: x.cast("string")), ",")
    return numbered.where("is_last").groupBy("a", "b", block.alias("block")).agg(ids.alias("ids"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """One row per node, that is, per distinct beginning of the conversations, the empty one included.

    conv_id (smallest member), depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves, saved_tokens (code points of texts that
    storing each node once would save, in its whole subtree) and ends_sha256 (of
    the sorted ids, joined with commas, of the conversations that end here).

    Turns are read in the order of their numbers, null first; those with the
    same number in an order of their own, which is the same for equal turns.
    Null roles and texts count as empty ones; rows without a conv_id take no
    part; a repeated row is a further turn. ids has further conversations
    (conv_id), which may be without any turn. An empty table has no nodes.
    """
    spark = turns.sparkSession
    path = shared_path(spark, "conversations")
    rows = read_columns(turns, conv_id=conv_col, turn=turn_col, role=role_col, text=text_col)
    numbered_turns(rows, rows.limit(0) if ids is None else read_columns(ids, conv_id=conv_col)).write.parquet(f"{path}/turns")
    numbered = spark.read.parquet(f"{path}/turns")
    collapse(numbered).write.parquet(f"{path}/sequences")
    sequences = spark.read.parquet(f"{path}/sequences")

    # each sequence once, by the turns of its first conversation
    walked = numbered.join(sequences.select(F.col("first").alias("conv_id"), "weight", "is_leaf"), "conv_id")
    walked.write.parquet(f"{path}/walked")
    walked = spark.read.parquet(f"{path}/walked")
    nodes = walked.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), *(F.min(c).alias(c) for c in ("depth", "before_a", "before_b", "chars")),
        F.sum("weight").alias("n_convs"), F.sum("is_leaf").alias("n_leaves"))
    nodes.write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    # what a node saves counts for all nodes above it, which its first conversation passes too: a sum over that one's later turns
    own = nodes.select("a", "b", "conv_id", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = (walked.select("a", "b", "conv_id", "depth").join(own, ["a", "b", "conv_id"], "left")
             .withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(onwards)).groupBy("a", "b").agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.where("depth > 0").groupBy(F.col("before_a").alias("a"), F.col("before_b").alias("b")).agg(F.count("*").alias("n_children"))
    blocks = end_lists(numbered).repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids")
    ends = blocks.mapInArrow(_digest_lists, "a long, b long, ends_sha256 string")
    (nodes.join(below, ["a", "b"]).join(children, ["a", "b"], "left").join(ends, ["a", "b"], "left").write.parquet(f"{path}/described"))
    described = spark.read.parquet(f"{path}/described")

    # most nodes may hang on one parent: the adaptive skew join splits them, as the parents' side has one row for each
    parents = described.where("n_children > 0").select(F.col("a").alias("before_a"), F.col("b").alias("before_b"), F.col("conv_id").alias("parent_conv_id"))
    return described.join(parents, ["before_a", "before_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))

