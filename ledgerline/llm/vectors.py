"""Exact top-k search by inner product: a Voronoi join of queries with all vectors.

Queries are grouped by their nearest pivot. A group's summary is its pivot and
radius; with these, every vector gets a bound on the score it can reach with
any query of the group, and a bound that it can't miss. The (k + 1)-th best of
the latter is what a vector must be able to reach to be sent to the group.
Groups are then solved in blocks, by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

BLOCK_QUERIES = 2048


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of a column as rows of numbers; a shorter list goes on with zeros."""
    values, ends = column.flatten().to_numpy(), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
    if len(values) == width * len(column):
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    for row, first, last in zip(out, ends[:-1], ends[1:]):
        row[:last - first] = values[first:last]
    return out


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: in floating point where all sums stay below 2^53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
    if largest < 2.0 ** 53:
        return (queries.astype(np.float64) @ data.T.astype(np.float64)).astype(np.int64)
    return queries @ data.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal ones, those of the smallest ids."""
    if len(scores) > 4 * k:
        least = -np.partition(-scores, k - 1)[k - 1]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
               scale: int = 64, pivots: int = 32) -> DataFrame:
    """The k highest inner products of each query with the rows of other ids: query_id, rank, vec_id, score.

    Components count as floor(scale * x). is_query is a condition on vec_id.
    Null vectors and those with null or non-finite components take no part; a
    shorter vector goes on with zeros. Repeated rows are candidates each, but a
    repeated query is answered once. Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    path = shared_path(spark, "vectors")
    rows = read_columns(vectors, vec_id=id_col, vector=vector_col).where("vec_id is not null and vector is not null")
    numbers = F.transform("vector", lambda x: x.cast("double"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows.where(whole).select("vec_id", F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector")).write.parquet(f"{path}/whole")
    data = spark.read.parquet(f"{path}/whole")
    queries = data.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    size = data.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("n")).first()
    width, id_type = max(size.width or 0, 1), data.schema["vec_id"].dataType.simpleString()

    order = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1_000_003))
    chosen = data.where(order <= 1_000_003 * min(1.0, 2.0 * pivots / max(size.n, 1))).select("vector").distinct().limit(pivots).toArrow()["vector"]
    centres = matrix(chosen.combine_chunks(), width).astype(np.float64) if len(chosen) else np.zeros((1, width))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), width).astype(np.float64)
            apart = np.sqrt(np.maximum((points ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * points @ centres.T, 0))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array(apart.argmin(1).astype(np.int32)),
                                              pa.array(apart.min(1, initial=np.inf))], ["vec_id", "vector", "part", "apart"])

    queries.mapInArrow(grouped, f"vec_id {id_type}, vector array<long>, part int, apart double").write.parquet(f"{path}/queries")
    asked = spark.read.parquet(f"{path}/queries")
    radius = np.full(len(centres), -1.0)
    for row in asked.groupBy("part").agg(F.max("apart").alias("radius")).collect():
        radius[row.part] = row.radius * (1 + 1e-9) + 1e-6
    parts = np.flatnonzero(radius >= 0)

    def bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every vector and group: a score that it reaches with each of the group's queries, and one that it can't pass."""
        middle, reach = points @ centres[parts].T, np.sqrt((points ** 2).sum(1))[:, None] * radius[parts]
        slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
        return middle - reach - slack, middle + reach + slack

    def surest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = -np.sort(-bounds(matrix(batch.column("vector"), width).astype(np.float64))[0], 0)[:k + 1]
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(parts, len(low)).astype(np.int32)), pa.array(low.ravel())], ["part", "low"])

    # k + 1, as a query's own row may be among them; with repeated ids there may be more, so each id counts once
    by_low = Window.partitionBy("part").orderBy(F.desc("low"))
    needed = np.full(len(centres), -np.inf)
    singles = data.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    for row in (singles.mapInArrow(surest, "part int, low double").withColumn("place", F.row_number().over(by_low))
                .where(F.col("place") <= k + 1).groupBy("part").agg(F.min("low").alias("low"), F.count("*").alias("n")).collect()):
        if row.n == k + 1:
            needed[row.part] = row.low

    def packed(part: int, ids: pa.Array, points: np.ndarray) -> pa.RecordBatch:
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), ids, pa.array([np.ascontiguousarray(points, np.int64).tobytes()])],
                                          ["part", "ids", "points"])

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column("vector"), width)
            high = bounds(points.astype(np.float64))[1]
            for i, part in enumerate(parts):
                if len(rows := np.flatnonzero(high[:, i] >= needed[part])):
                    yield packed(part, batch.column("vec_id").take(pa.array(rows)), points[rows])

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            points, own = matrix(batch.column("vector"), width), batch.column("part").to_numpy()
            for part in np.unique(own):
                rows = np.flatnonzero(own == part)
                block = held.setdefault(int(part), [])
                block.append((batch.column("vec_id").take(pa.array(rows)), points[rows]))
                if sum(len(ids) for ids, _ in block) >= BLOCK_QUERIES:
                    yield packed(part, pa.concat_arrays([ids for ids, _ in block]), np.concatenate([x for _, x in block]))
                    del held[int(part)]
        for part, block in held.items():
            yield packed(part, pa.concat_arrays([ids for ids, _ in block]), np.concatenate([x for _, x in block]))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asking, q, ids, x in zip(*(batch.column(c) for c in ("query_ids", "query_points", "ids", "points"))):
                asking, ids = asking.values.to_numpy(zero_copy_only=False), ids.values.to_numpy(zero_copy_only=False)
                q, x = (np.frombuffer(a.as_buffer(), np.int64).reshape(-1, width) for a in (q, x))
                for first in range(0, len(q), 256):
                    scores, found = products(q[first:first + 256], x), []
                    for own, row in zip(asking[first:first + 256], scores):
                        others = np.flatnonzero(ids != own)
                        top = others[best(row[others], ids[others], k)]
                        found.append((np.full(len(top), own), ids[top], row[top]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    block_type = f"part int, ids array<{id_type}>, points binary"
    blocks = asked.repartition(F.col("part"), F.pmod("vec_id", F.lit(4))).mapInArrow(in_blocks, block_type)
    meeting = blocks.select("part", F.col("ids").alias("query_ids"), F.col("points").alias("query_points")).join(data.mapInArrow(sent, block_type), "part")
    scores = meeting.mapInArrow(solved, f"query_id {id_type}, vec_id {id_type}, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners, among all embeddings under root, of every twentieth."""
    return top_scores(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
