"""Document quality from a linear-chain conditional random field that labels every line good or bad.

A line is described by its own features (symbols, capitals, repeated words and
so on) and by those of the lines before and after it; further weights say how
often a line has the label of the one before. The forward-backward recursions
give each line's probability of being bad. Their mean, weighted by line length,
is the document's share of bad text, which a logistic curve turns into a score.

Training documents have one label each, not one for each line. A first, chainless
model learns which lines speak for a bad document; in those documents the lines
that it finds bad, or the worst one, are then bad and all others good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import INVERSE, LOWER_VALUES, WHITE, mixed, powers, prefix_sums, read_columns, text_slices, word_spans
from ledgerline.llm.language import is_held_out
from ledgerline.llm.toxicity import logistic_fit
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

#: Documents with more lines are scored like all others, but not learned from.
MOST_LINES = 2000
LINE_BREAK = np.zeros(256, bool)
LINE_BREAK[[10, 13]] = True
BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
LETTER = UPPER | (BYTES >= 97) & (BYTES <= 122) | (BYTES >= 128)
#: Marks that ordinary sentences have.
SENTENCE = np.isin(BYTES, list(b".,;:?'\"()-"))
SYMBOL = ~(LETTER | DIGIT | SENTENCE | WHITE)
OWN_FEATURES = 11


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that has a word, its length in bytes, and the documents' n + 1 offsets into these lines.

    The features are a constant, the line's own, and those of its neighbours in the document (0 where there is none).
    """
    begins, ends, words_at = word_spans(data, offsets)
    lines, line_ends, _ = word_spans(data, offsets, LINE_BREAK)
    at = np.searchsorted(begins, np.append(lines, len(data)))
    full = np.diff(at) > 0
    lines, line_ends, first = lines[full], line_ends[full], at[:-1][full]
    if not len(lines):
        return np.zeros((0, 1 + 3 * OWN_FEATURES)), np.zeros(0), np.zeros(len(offsets), np.int64)
    n_words = np.diff(np.append(first, len(begins)))

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind[data])))
        return (sums[line_ends] - sums[lines]) / letters

    def of_words(flag: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flag.astype(np.float64), first) / n_words

    letters = np.ones(len(lines))
    letters = np.maximum(share(~WHITE), 1)
    sums = prefix_sums(data, LOWER_VALUES)
    hashes = mixed((sums[ends] - sums[begins]) * powers(len(data) + 1, INVERSE)[begins])
    line_of = np.repeat(np.arange(len(lines)), n_words)
    order = np.lexsort((hashes, line_of))
    repeated = np.zeros(len(begins), bool)
    repeated[order[1:]] = (np.diff(hashes[order]) == 0) & (np.diff(line_of[order]) == 0)
    again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (line_of[1:] == line_of[:-1])))
    own = np.column_stack((
        share(LETTER), share(UPPER), share(DIGIT), share(SYMBOL), share(SENTENCE), of_words(SYMBOL[data[ends - 1]]), of_words(SYMBOL[data[begins]]),
        of_words(repeated) * np.minimum(n_words / 20, 1), of_words(again), np.log1p(n_words) / 5, np.minimum(of_words(ends - begins) / 10, 3)))
    docs_at = np.searchsorted(lines, offsets)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    filled = docs_at[:-1][np.diff(docs_at) > 0]
    before[filled] = 0
    after[np.append(filled[1:], len(lines)) - 1] = 0
    return np.column_stack((np.ones(len(lines)), own, before, after)), (line_ends - lines).astype(np.float64), docs_at


def running_products(steps: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each 2 x 2 matrix the product of its document's matrices up to it, scaled to a sum of 1.

    places has each line's number in its document. Products of neighbouring runs
    are joined, twice as long each time, for all documents at once.
    """
    out, reach = steps / steps.sum((1, 2), keepdims=True), 1
    longest = places.max(initial=0)
    while reach <= longest:
        late = np.flatnonzero(places >= reach)
        joined = out[late - reach] @ out[late]
        out[late] = joined / joined.sum((1, 2), keepdims=True)
        reach *= 2
    return out


@dataclass
class QualityModel:
    """Weights of line features for 'bad', log weights of neighbouring labels (2 x 2, good first), and the curve over the share of bad text."""

    weights: np.ndarray
    links: np.ndarray
    curve: np.ndarray
    empty: float

    def marginals(self, features: np.ndarray, docs_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chances of being good and bad, and those of the four pairs of labels with the line before (0 for a first line)."""
        lengths = np.diff(docs_at)
        places = np.arange(len(features)) - np.repeat(docs_at[:-1], lengths)
        left = np.repeat(lengths, lengths) - 1 - places
        speaks = np.clip(features @ self.weights, -30, 30)
        own = np.column_stack((np.ones(len(features)), np.exp(speaks)))
        own /= own.sum(1, keepdims=True)
        links = np.exp(self.links)
        steps = np.where((places == 0)[:, None, None], np.eye(2), links) * own[:, None, :]
        forward = running_products(steps, places).sum(1)
        # backwards, a line meets the products of the later lines' matrices, from the last one on
        later = np.where((left == 0)[:, None, None], np.eye(2), np.roll(steps, -1, 0).transpose(0, 2, 1))
        backward = running_products(later[::-1], left[::-1])[::-1].sum(1)
        both = forward * backward
        pairs = np.zeros((len(features), 2, 2))
        inner = np.flatnonzero(places > 0)
        pairs[inner] = forward[inner - 1][:, :, None] * links * (own * backward)[inner][:, None, :]
        pairs[inner] /= pairs[inner].sum((1, 2), keepdims=True)
        return both / both.sum(1, keepdims=True), pairs

    def bad_share(self, column: pa.Array) -> np.ndarray:
        """Per text the share of bad lines by length; not a number without words."""
        out = np.full(len(column), np.nan)
        for first, data, offsets in text_slices(column):
            features, lengths, at = line_features(data, offsets)
            if len(features):
                bad = np.concatenate(([0.0], np.cumsum(self.marginals(features, at)[0][:, 1] * lengths)))
                total = np.concatenate(([0.0], np.cumsum(lengths)))
                rows = np.flatnonzero(np.diff(at))
                out[first + rows] = (bad[at[rows + 1]] - bad[at[rows]]) / (total[at[rows + 1]] - total[at[rows]])
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        share = self.bad_share(column)
        return np.where(np.isnan(share), self.empty, 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * np.nan_to_num(share), -40, 40))))


def fit_chain(features: np.ndarray, docs_at: np.ndarray, bad: np.ndarray, rounds: int = 150, pull: float = 1e-3) -> QualityModel:
    """The chain's weights of highest likelihood, by gradient steps whose size follows each weight's own gradients (Adam)."""
    model = QualityModel(np.zeros(features.shape[1]), np.zeros((2, 2)), np.zeros(2), 0.0)
    label = np.column_stack((1 - bad, bad)).astype(np.float64)
    inner = np.ones(len(features), bool)
    inner[docs_at[:-1][np.diff(docs_at) > 0]] = False
    seen = label[np.flatnonzero(inner) - 1].T @ label[inner]
    mean = square = np.zeros(features.shape[1] + 4)
    for i in range(1, rounds + 1):
        one, pairs = model.marginals(features, docs_at)
        slope = np.concatenate((features.T @ (bad - one[:, 1]), (seen - pairs.sum(0)).ravel())) / len(features)
        slope -= pull * np.concatenate((model.weights, model.links.ravel()))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        step = 0.2 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
        model.weights, model.links = model.weights + step[:-4], model.links + step[-4:].reshape(2, 2)
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(quality, order, text) of about per_class documents of either class, or of all; order is a number from 0 to 999 that follows from the id.

    Of repeated ids one text counts, and one with both labels is good.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sizes = known.groupBy("quality").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    chosen = known.join(F.broadcast(sizes), "quality").where(draw < 1_000_003.0 * per_class / F.col("n"))
    return docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select(
        "quality", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1000)).alias("order"), "text")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on a bounded sample of about per_class labelled documents of either class.

    docs has doc_id and text, labels has doc_id and quality (1 good, 0 bad).
    With documents of one class only, or of none, every text gets the share of
    good ones among them (a half without any).
    """
    spark, path = docs.sparkSession, shared_path(docs.sparkSession, "quality")
    labelled_texts(docs.select("doc_id", "text"), labels, per_class).write.parquet(path)
    sample = spark.read.parquet(path)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                features, lengths, at = line_features(data, offsets)
                rows = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) <= MOST_LINES))
                parts = [np.column_stack((lengths[at[i]:at[i + 1]], features[at[i]:at[i + 1]])).tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(rows + first)) for c in ("quality", "order")] + [pa.array(parts, pa.binary())],
                                                 ["quality", "order", "lines"])

    kind = sample.schema
    found = sample.mapInArrow(described, f"quality {kind['quality'].dataType.simpleString()}, order long, lines binary").orderBy("order", "quality", "lines").toArrow()
    quality, order = found["quality"].to_numpy().astype(np.float64), found["order"].to_numpy()
    if len(set(quality)) < 2:
        rate = quality.mean() if len(quality) else 0.5
        rate = min(max(rate, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(1 + 3 * OWN_FEATURES), np.zeros((2, 2)), np.array([np.log(rate / (1 - rate)), 0.0]), rate)
    lines = [np.frombuffer(x, np.float64).reshape(-1, 2 + 3 * OWN_FEATURES) for x in found["lines"].to_pylist()]

    # the curve is fitted on documents that the chain has not learned from, unless one class has too few for that
    counted = order % 4 != 0
    if min(np.sum(~counted & (quality == q)) for q in (0, 1)) < 20:
        counted[:] = True
    model = learn_lines([x for x, c in zip(lines, counted) if c], quality[counted])
    held = ~counted if not counted.all() else counted
    rows = [x for x, h in zip(lines, held) if h]
    at = np.concatenate(([0], np.cumsum([len(x) for x in rows])))
    flat = np.concatenate(rows)
    bad = model.marginals(flat[:, 1:], at)[0][:, 1] * flat[:, 0]
    share = np.add.reduceat(bad, at[:-1]) / np.add.reduceat(flat[:, 0], at[:-1])
    classes = np.where(quality[held] == 1, 1 / np.sum(quality[held] == 1), 1 / np.sum(quality[held] == 0))  # both weigh the same
    model.curve = logistic_fit(share[:, None], quality[held], classes)
    return model


def learn_lines(lines: list[np.ndarray], quality: np.ndarray) -> QualityModel:
    """The chain, from documents' lines (length and features) and labels."""
    at = np.concatenate(([0], np.cumsum([len(x) for x in lines])))
    flat = np.concatenate(lines)
    counts, features = np.diff(at), flat[:, 1:]
    from_bad = np.repeat(quality == 0, counts)
    balance = np.where(from_bad, 1 / from_bad.sum(), 1 / (~from_bad).sum())
    alone = logistic_fit(features[:, 1:], from_bad.astype(np.float64), balance)
    speaks = features @ alone
    worst = np.repeat(np.maximum.reduceat(speaks, at[:-1]), counts)
    return fit_chain(features, at, (from_bad & ((speaks > 0) | (speaks == worst))).astype(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of docs: doc_id, score (0 to 1, higher is better) and predicted (1 from the threshold on).

    Null texts and those without a word have nothing to read and score 0. Equal
    texts score alike, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    rows = read_columns(docs, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document under root, learned from the labels of two thirds of them."""
    docs, held_out = read_table(spark, root, "documents"), is_held_out(folds=3, fold=1)
    labels = read_table(spark, root, "labels", ["doc_id", "quality"]).where(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).withColumn("held_out", held_out)
