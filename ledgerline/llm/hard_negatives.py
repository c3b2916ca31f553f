"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Both the positives and the negatives of an anchor are found with the threshold
algorithm. A task keeps its rows sorted along every dimension and reads these
lists in step, from the end that the sign of the anchor's component favours.
Rows met for the first time are scored in full. No row that is still unmet can
score more than the last values read would together; once that is below the
lowest score that could still enter any of the anchor's results, the rest is
left unread. What a task has found carries over to its next block of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import read_columns
from ledgerline.llm.vectors import best, matrix
from ledgerline.session import shared_path

#: Anchors that every task gets at once; more of them take further passes over the rows.
ANCHORS_AT_ONCE = 8192
#: Rows that a task sorts at once.
BLOCK_ROWS = 1 << 15
FIRST_READ = 32


class SortedLists:
    """A block of rows with their order along each dimension."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.points, self.ids, self.labels = points, ids, labels
        self.order = np.argsort(points, axis=0, kind="stable").T.astype(np.int32)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[Ranking]) -> None:
        """Put the allowed rows into the windows that their scores fall in."""
        n, used = len(self.points), np.flatnonzero(anchor)
        if not len(used):
            used = np.zeros(1, np.int64)  # every score is 0, so that any list will do
        rising = anchor[used] < 0  # the lowest components score highest
        unmet, start, step = allowed.copy(), 0, FIRST_READ
        while start < n:
            end = min(start + step, n)
            met = np.concatenate((self.order[used[rising], start:end].ravel(), self.order[used[~rising], n - end:n - start].ravel()))
            met = np.unique(met[unmet[met]])
            unmet[met] = False
            scores = self.points[met] @ anchor
            for window in windows:
                window.add(scores, self.ids[met])
            last = np.where(rising, self.order[used, end - 1], self.order[used, n - end])
            threshold = (self.points[last, used] * anchor[used]).sum()
            if all(threshold < window.needed for window in windows):
                break
            start, step = end, 2 * step


class Ranking:
    """The k best scores between two bounds, ties by smaller id."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0), None

    @property
    def needed(self) -> float:
        """The least score that can still enter."""
        if self.low > self.high:
            return np.inf
        return self.scores[-1] if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        new = np.flatnonzero((scores >= self.needed) & (scores <= self.high))
        if len(new):
            scores = np.concatenate((self.scores, scores[new])) if self.ids is not None else scores[new]
            ids = ids[new] if self.ids is None else np.concatenate((self.ids, ids[new]))
            chosen = best(scores, ids, self.k)
            self.scores, self.ids = scores[chosen], ids[chosen]


def exact_type(anchors: np.ndarray, points: np.ndarray) -> type:
    """Floating point, which is faster, where it holds every possible score exactly."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(points).max(initial=0)) * max(points.shape[1], 1)
    return np.float64 if largest < 2.0 ** 53 else np.int64


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, closest: int = 90, farthest: int = 30, scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the rows of its label with the highest inner
    products with it. For each, its negatives are the highest-scoring rows of
    other labels whose score is between farthest and closest per cent of the
    positive's. Components count as floor(scale * x); ties go to the smaller id.

    Rows with a null id or label, a null vector, or a null or non-finite
    component take no part; a shorter vector goes on with zeros. Repeated rows
    are candidates each, but a repeated anchor is asked once, and rows with its
    id are none of its partners. An anchor without positives gives no row.
    """
    spark = vectors.sparkSession
    path = shared_path(spark, "hard-negatives")
    rows = read_columns(vectors, vec_id=id_col, vector=vector_col, label=label_col).where("vec_id is not null and vector is not null and label is not null")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows.where(whole).select("vec_id", "label", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).write.parquet(f"{path}/rows")
    data = spark.read.parquet(f"{path}/rows")
    asked = data.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    count = asked.count()
    width = data.agg(F.max(F.size("vector"))).first()[0] or 1
    id_type = data.schema["vec_id"].dataType.simpleString()
    found_type = f"anchor_id {id_type}, positive_id {id_type}, positive_score long, id {id_type}, score long"

    def searched(anchors: pa.Table, same_label: bool, bounds: dict | None) -> DataFrame:
        """The best rows of each task for each anchor; with bounds, for each of its (positive_id, positive_score) within their window."""
        asking = matrix(anchors["vector"].combine_chunks(), width) if len(anchors) else np.zeros((0, width), np.int64)
        shared = spark.sparkContext.broadcast((anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), asking, bounds))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, labels, points, pairs = shared.value
            if pairs is None:
                windows = [[(None, None, Ranking(positives))] for _ in names]
            else:
                windows = [[(p, s, Ranking(negatives, -(-farthest * s // 100), closest * s // 100)) for p, s in pairs.get(name, ())] for name in names]
            for block in blocks(batches):
                own = matrix(block["vector"].combine_chunks(), width)
                kind = exact_type(points, own)
                lists = SortedLists(own.astype(kind), block["vec_id"].to_numpy(), block["label"].to_numpy())
                for name, label, anchor, wanted in zip(names, labels, points.astype(kind), windows):
                    allowed = ((lists.labels == label) == same_label) & (lists.ids != name)
                    if wanted and allowed.any():
                        lists.search(anchor, allowed, [w for *_, w in wanted])
            for name, wanted in zip(names, windows):
                found = [(name, p, s, i, int(x)) for p, s, w in wanted if w.ids is not None for i, x in zip(w.ids.tolist(), w.scores)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], ["anchor_id", "positive_id", "positive_score", "id", "score"])

        kinds = [anchors.schema.field("vec_id").type] * 2 + [pa.int64(), anchors.schema.field("vec_id").type, pa.int64()]
        return data.mapInArrow(search, found_type)

    def ranked(found: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    passes = max(-(-count // ANCHORS_AT_ONCE), 1)
    for i in range(passes):
        anchors = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow()
        bounds: dict = {}
        for row in ranked(searched(anchors, True, None), positives).select("anchor_id", "id", "score").collect():
            bounds.setdefault(row.anchor_id, []).append((row.id, row.score))
        ranked(searched(anchors, False, bounds), negatives).write.parquet(f"{path}/found/pass={i}")
    return spark.read.parquet(*(f"{path}/found/pass={i}" for i in range(passes))).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about BLOCK_ROWS."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)
