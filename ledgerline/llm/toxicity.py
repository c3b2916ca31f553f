"""Toxicity scores from two Kneser-Ney character models, one of toxic and one of ordinary text.

Each word's log-likelihood ratio compares the two models, letter by letter.
Both back off to the same shared counts of shorter strings, so that a rare
expression says little, while inflected or misspelt forms of a known one still
count. No string is left out of these shared counts. Ratios are averaged over the document and over its most toxic passage,
and a logistic curve, fitted on documents that the models have not counted,
turns these two into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import INVERSE, LOWER_VALUES, NO_LETTER, mixed, powers, prefix_sums, ranges, read_columns, text_slices, word_spans
from ledgerline.llm.language import is_held_out
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

#: Longest string that is counted, in bytes with the mark of a word's beginning.
ORDER = 6
PASSAGE_WORDS = 1
#: So much of each count goes to the shorter string: one seen no more often says nothing of its own.
DISCOUNT = 2
#: The shared counts weigh as much as so many letters seen after a context, so that a rare context says little.
SHARED_WEIGHT = 5
MARK = 32


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one after another in lower case (A-Z), each between marks, and where each begins, with the end of all."""
    lengths = ends - starts
    at = np.concatenate(([0], np.cumsum(lengths + 2)))
    text = np.full(at[-1], MARK, np.uint8)
    text[ranges(at[:-1] + 1, lengths)] = data[ranges(starts, lengths)]
    text[(text >= 65) & (text <= 90)] += 32
    return text, at


def string_hashes(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every place but a word's opening mark: hashes of the string that ends there and of its context, and of both without their first byte."""
    ends = ranges(at[:-1] + 1, np.diff(at) - 1)
    first = np.maximum(ends - ORDER + 1, np.repeat(at[:-1], np.diff(at) - 1))
    sums, scale = prefix_sums(text), powers(len(text) + 2, INVERSE)

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * scale[start])

    return hashed(first, ends + 1), hashed(first, ends), hashed(first + 1, ends + 1), hashed(first + 1, ends)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of known strings and of contexts before an unknown letter (hashes sorted), and the logistic curve's weights."""

    strings: np.ndarray
    string_ratios: np.ndarray
    contexts: np.ndarray
    context_ratios: np.ndarray
    curve: np.ndarray

    def word_ratios(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ratio of each word; equal words are worked out once."""
        sums = prefix_sums(data)
        content = (sums[ends] - sums[starts]) * powers(len(data) + 1, INVERSE)[starts]
        _, firsts, back = np.unique(content, return_index=True, return_inverse=True)
        text, at = spelled(data, starts[firsts], ends[firsts])
        strings, contexts, _, _ = string_hashes(text, at)
        place, known = look_up(self.strings, strings)
        ratio = np.where(known, self.string_ratios[place], 0.0)
        unknown = np.flatnonzero(~known)
        place, known = look_up(self.contexts, contexts[unknown])
        ratio[unknown] = np.where(known, self.context_ratios[place], 0.0)
        return np.add.reduceat(ratio, at[:-1] - np.arange(len(firsts)))[back]

    def features(self, column: pa.Array) -> np.ndarray:
        """Per text: mean ratio of its most toxic passage, and of the whole; 0 without words."""
        out = np.zeros((len(column), 2))
        for first, data, offsets in text_slices(column):
            begins, ends, at = word_spans(data, offsets, NO_LETTER)
            if not len(begins):
                continue
            sums = np.concatenate(([0.0], np.cumsum(self.word_ratios(data, begins, ends))))
            counts = np.diff(at)
            starts = at[:-1][counts > 0]
            begin = np.maximum(np.arange(len(begins)) - PASSAGE_WORDS + 1, np.repeat(at[:-1], counts))
            passage = np.maximum.reduceat(sums[1:] - sums[begin], starts)
            rows = first + np.flatnonzero(counts)
            out[rows, 0] = passage / np.minimum(counts[counts > 0], PASSAGE_WORDS)
            out[rows, 1] = (sums[at[1:]] - sums[at[:-1]])[counts > 0] / counts[counts > 0]
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.curve[1:] + self.curve[0], -40, 40)))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value among the sorted keys, and whether it is there; needs at least one key."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled document: toxic, counted (by the models, not kept for the curve) and text.

    A document with conflicting labels is toxic; of equal ids one text is taken.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    return (docs.join(known, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
            .select("toxic", (order % 4 != 0).alias("counted"), "text"))


def _words_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(after, word): every word, and 48 bits of a hash of the one before it (0 at the beginning) with toxic as the last bit; equal rows of a slice once."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for first, data, offsets in text_slices(batch.column("text")):
            starts, ends, at = word_spans(data, offsets, NO_LETTER)
            sums = prefix_sums(data, LOWER_VALUES)
            words = mixed((sums[ends] - sums[starts]) * powers(len(data) + 1, INVERSE)[starts])
            after = np.concatenate((np.zeros(1, np.uint64), words[:-1] >> np.uint64(16) << np.uint64(1)))[:len(words)]
            after[at[:-1][np.diff(at) > 0]] = 0
            after += np.repeat(toxic[first:first + len(at) - 1] == 1, np.diff(at))
            _, once = np.unique(mixed(words + mixed(after)), return_index=True)
            text, places = spelled(data, starts[once], ends[once])
            spelling = pa.Array.from_buffers(pa.large_binary(), len(once), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([pa.array(after[once].view(np.int64)), spelling.cast(pa.binary())], ["after", "word"])


def _strings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            words = batch.column("word").cast(pa.large_binary())
            at = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
            text = np.frombuffer(words.buffers()[2], np.uint8)[at[0]:at[-1]]
            hashes = string_hashes(text, at - at[0])
            counts = [np.repeat(batch.column(c).to_numpy(), np.diff(at) - 1) for c in ("n0", "n1")]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (*hashes, *counts)], ["string", "context", "short", "short_context", "n0", "n1"])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents: three quarters are counted by the models, the others fit the curve.

    docs has doc_id and text, labels has doc_id and toxic (0 or 1). Without
    documents of both classes every text gets the share of toxic labels. The
    model grows with the vocabulary, not with the number of documents.
    """
    spark = docs.sparkSession
    path = shared_path(spark, "toxicity")
    labelled_documents(docs.select("doc_id", "text"), labels).write.parquet(path)
    known = spark.read.parquet(path)
    # a word counts once for every different one before it, so that a copied passage counts once; few pairs repeat within a task, so that
    # they are dealt out before equal ones are dropped, which takes less memory than looking for them twice
    words = (known.where("counted").select("toxic", "text").mapInArrow(_words_after, "after long, word binary").repartition("after", "word").distinct()
             .groupBy("word").agg(*(F.count_if(F.col("after").bitwiseAND(1) == i).alias(f"n{i}") for i in (0, 1))))
    kind = ", ".join(f"{c} long" for c in ("string", "context", "short", "short_context", "n0", "n1"))
    found = words.mapInArrow(_strings_of, kind).groupBy("string").agg(*(F.min(c).alias(c) for c in ("context", "short", "short_context")),
                                                                      F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    # shared by both classes: in how many longer strings the shorter one occurs, among those that begin like it
    times = [F.count("*").over(Window.partitionBy(c)) for c in ("short", "short_context")]
    most = F.max(F.greatest("n0", "n1")).over(Window.partitionBy("context"))
    # where no string outlasts the discount, both classes give the shared chances, which needs no entry
    found = found.withColumn("shared", times[0] / times[1]).withColumn("most", most).where(F.col("most") > DISCOUNT)
    found = found.select("string", "context", "shared", "n0", "n1").toArrow()
    model = compare_classes(found["string"].to_numpy().view(np.uint64), found["context"].to_numpy().view(np.uint64), found["shared"].to_numpy(),
                            np.stack([found["n0"].to_numpy(), found["n1"].to_numpy()]))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), *map(pa.array, model.features(batch.column("text")).T.copy())],
                                             ["toxic", "passage", "whole"])

    path = shared_path(spark, "toxicity-curve")
    known.where("not counted").select("toxic", "text").mapInArrow(described, "toxic int, passage double, whole double").write.parquet(path)
    held = spark.read.parquet(path)
    if held.select("toxic").distinct().count() == 2:
        model.curve = fit_curve(held, ["passage", "whole"], "toxic")
    else:
        rate = known.agg(F.avg("toxic")).first()[0] or 0.0
        rate = min(max(rate, 1e-6), 1 - 1e-6)
        model.curve = np.array([np.log(rate / (1 - rate)), 0, 0])
    return model


def compare_classes(strings: np.ndarray, contexts: np.ndarray, shared: np.ndarray, counts: np.ndarray) -> ToxicityModel:
    """Ratios of the two classes' chances for each string's last letter; counts has a row for each class, shared the chance that both back off to."""
    if not len(strings):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.uint64), np.zeros(1), np.zeros(3))
    known, place = np.unique(contexts, return_inverse=True)
    chances, backoff = [], []
    for n in counts:
        taken = np.minimum(n, DISCOUNT)
        total = np.bincount(place, n) + SHARED_WEIGHT
        left = (np.bincount(place, taken) + SHARED_WEIGHT) / total
        chances.append((n - taken) / total[place] + left[place] * shared)
        backoff.append(left)
    order = np.argsort(strings)
    return ToxicityModel(strings[order], np.log(chances[1] / chances[0])[order], known, np.log(backoff[1] / backoff[0]), np.zeros(3))


def logistic_fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Intercept and slopes of a weighted logistic regression, by Newton's method with a slight pull to 0."""
    x = np.column_stack((np.ones(len(features)), features))
    curve, weights = np.zeros(x.shape[1]), weights / weights.mean()
    pull = np.diag([1e-6] + [0.01] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + pull, x.T @ (weights * (labels - p)) - pull @ curve)
        curve += np.clip(step, -5, 5)
    return curve


def fit_curve(rows: DataFrame, features: list[str], label: str, rounds: int = 30) -> np.ndarray:
    """As logistic_fit, with equal weights and over any number of rows: in each round Spark sums over all of them."""
    x = [F.lit(1.0), *map(F.col, features)]
    n, curve = len(x), np.zeros(len(x))
    pull = np.diag([1e-6] + [0.01] * (n - 1))
    for _ in range(rounds):
        z = sum((F.lit(float(c)) * v for c, v in zip(curve, x)), F.lit(0.0))
        chance = 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), z))))
        at = rows.select(*(v.alias(f"x{i}") for i, v in enumerate(x)), (F.col(label) - chance).alias("left"), (chance * (1 - chance)).alias("spread"))
        sums = at.agg(*(F.sum(F.col("left") * F.col(f"x{i}")) for i in range(n)),
                      *(F.sum(F.col("spread") * F.col(f"x{i}") * F.col(f"x{j}")) for i in range(n) for j in range(n))).first()
        step = np.linalg.solve(np.reshape(sums[n:], (n, n)) + pull, np.array(sums[:n]) - pull @ curve)
        curve += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return curve


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (1 from the threshold on). Null texts are scored like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))], ["doc_id", "score"])

    rows = read_columns(docs, doc_id=id_col, text=text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns; only texts go to Python, and only scores come back."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.where(F.arrow_udf(scored, "double")(docs[text_col]) < threshold)


def fit_on_labels(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """Learn from the labels under root, but for those of a third of the documents."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).where(~is_held_out(folds=3, fold=1))
    return fit_toxicity(docs.select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under root."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, fit_on_labels(spark, docs, root)).withColumn("held_out", is_held_out(folds=3, fold=1))
