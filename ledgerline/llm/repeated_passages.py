"""Exact substring deduplication: cut out what an earlier document has already said.

Every byte goes that is covered by a string of a given length which also starts
in a document with a smaller id. Strings are found with suffix arrays. To share
out the work, each string belongs to the bucket of its smallest substring hash
(its minimizer). Neighbouring strings mostly have the same one, so that a text
falls into short overlapping pieces; equal strings always meet in one bucket.
Pieces whose minimizer occurs in one document only are left out beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import INVERSE, gram_hashes, mixed, powers, prefix_sums, ranges, read_columns, text_buffer, text_slices
from ledgerline.llm.keyfilter import chosen_batches, key_spot, mark_keys, marked_rows
from ledgerline.llm.suffixes import permuted_common_prefixes, suffix_array
from ledgerline.session import shared_path
from ledgerline.sources.tables import read_table

GRAM = 16
#: The filter of repeated minimizers has so many bits at any size of input.
FILTER_BITS = 27
SLICE_BYTES = 1 << 19
#: Text whose pieces are sent together, so that a bucket gets few large rows and not one from every slice.
SEND_BYTES = 1 << 23
#: Different pieces sorted in one suffix array, in bytes.
ARRAY_BYTES = 1 << 19
#: Text for which a bucket is planned, and number of buckets that a task works on one after another.
BUCKET_BYTES = 1 << 20
TASK_BUCKETS = 32


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of width values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one minimizer: start, number of strings, document and minimizer."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64)
    least = smallest_in_windows(gram_hashes(prefix_sums(data), GRAM), length - GRAM + 1)
    new = np.concatenate(([True], least[1:] != least[:-1]))
    edges = np.concatenate((offsets[:-1], offsets[1:] - length + 1))
    new[edges[(edges >= 0) & (edges < len(new))]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(new)))
    docs = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[docs + 1]
    starts = starts[inside]
    return starts, counts[inside], docs[inside], mixed(least[starts])


def packed(bucket: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Rows by bucket, as bytes."""
    order = np.argsort(bucket, kind="stable")
    kinds, starts = np.unique(bucket[order], return_index=True)
    return kinds.astype(np.int32), [part.tobytes() for part in np.split(rows[order], starts[1:])][:len(kinds)]


def repeated_minimizers(rows: DataFrame, length: int, total_bytes: int) -> Broadcast:
    """A bit for (a part of the hash of) every minimizer that several documents have."""
    bits = min(max(int(total_bytes / 20_000_000).bit_length(), 3), 16)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                _, _, docs, minimizer = pieces(data, offsets, length)
                order = np.lexsort((docs, minimizer))
                docs, minimizer = docs[order], minimizer[order]
                new = np.concatenate(([True], (np.diff(minimizer) != 0) | (np.diff(docs) != 0)))[:len(docs)]
                minimizer = minimizer[new]
                # two documents are as good as many
                minimizer = minimizer[np.concatenate(([True, True], minimizer[2:] != minimizer[:-2]))[:len(minimizer)]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in packed((minimizer >> np.uint64(64 - bits)).astype(np.int64), minimizer)], ["bucket", "found"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for bucket, found in zip(batch.column("bucket").to_pylist(), batch.column("found")):
                held.setdefault(bucket, []).append(np.frombuffer(found.as_buffer(), np.uint64))
        for bucket in list(held):
            found = np.sort(np.concatenate(held.pop(bucket)))
            own = np.zeros(1 << (FILTER_BITS - bits), bool)
            own[((found[1:][found[1:] == found[:-1]] >> np.uint64(64 - FILTER_BITS)) & np.uint64(len(own) - 1)).astype(np.int64)] = True
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([np.packbits(own).tobytes()])], ["bucket", "found"])

    kind = "bucket int, found binary"
    parts = rows.select("text").mapInArrow(gather, kind).repartition(1 << bits, "bucket").mapInArrow(count, kind).toArrow()
    whole = np.zeros((1 << bits, (1 << (FILTER_BITS - bits)) // 8), np.uint8)
    for bucket, found in zip(parts["bucket"].to_pylist(), parts["found"]):
        whole[bucket] = np.frombuffer(found.as_buffer(), np.uint8)
    return rows.sparkSession.sparkContext.broadcast(whole.ravel())


def first_documents(texts: np.ndarray, lengths: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For every string of every piece, in order: the smallest document that has it in any piece.

    texts holds the pieces one after another, owners the smallest document of each.
    """
    ends = np.cumsum(lengths + 1)
    places = ranges(ends - lengths - 1, lengths)
    joined = np.ones(ends[-1] + 1, np.uint8)  # 1 stands between pieces, 0 at the end; bytes below 254 go up by two
    joined[places] = np.minimum(texts, 253) + 2
    joined[-1] = 0
    order = suffix_array(joined, length)
    common = permuted_common_prefixes(joined, order, length)
    starts = ranges(ends - lengths - 1, lengths - length + 1)
    is_start = np.zeros(len(joined), bool)
    is_start[starts] = True
    owner = np.zeros(len(joined), np.int64)
    owner[starts] = np.repeat(owners, lengths - length + 1)
    order = order[is_start[order]]  # strings that begin alike stand together, so that none of another kind lies between
    group = np.flatnonzero(np.concatenate(([True], common[order[1:]] < length)))
    least = np.minimum.reduceat(owner[order], group)
    owner[order] = np.repeat(least, np.diff(np.append(group, len(order))))
    return owner[starts]


#: A piece: where it begins in its document, and where its text stands among those sent along.
HEAD = np.dtype([("minimizer", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("start", "<i4"), ("bytes", "<i4"), ("at", "<i4")])


def contents(sums: np.ndarray, begin: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """A hash of each piece's text, from the prefix sums of all."""
    return mixed((sums[begin + n_bytes] - sums[begin]) * powers(len(sums), INVERSE)[begin]) + n_bytes.astype(np.uint64)


def by_bucket(data: np.ndarray, heads: np.ndarray, content: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """A row for each bucket with its pieces' heads and texts; a text that many documents share is in it once."""
    bucket = (heads["minimizer"] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((content, bucket))
    heads, bucket, content = heads[order], bucket[order], content[order]
    new = np.concatenate(([True], (np.diff(bucket) != 0) | (np.diff(content) != 0)))
    starts, n_bytes = heads["at"].astype(np.int64), heads["bytes"].astype(np.int64)
    place = np.cumsum(np.where(new, n_bytes, 0)) - n_bytes
    kinds, begin = np.unique(bucket, return_index=True)
    end = np.append(begin[1:], len(bucket))
    heads["at"] = place - np.repeat(place[begin], end - begin)
    for some in np.array_split(np.arange(len(kinds)), 8):
        parts = [slice(a, b) for a, b in zip(begin[some], end[some])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds[some].astype(np.int32)), pa.array([heads[x].tobytes() for x in parts], pa.binary()),
             pa.array([data[ranges(starts[x][new[x]], n_bytes[x][new[x]])].tobytes() for x in parts], pa.binary())], ["bucket", "heads", "texts"])


def removed_ranges(rows: DataFrame, length: int, total_bytes: int) -> DataFrame:
    """(row, starts, ends): byte ranges that earlier documents have, perhaps overlapping, from rows (doc, row, text)."""
    repeated = repeated_minimizers(rows, length, total_bytes)
    buckets = total_bytes // BUCKET_BYTES + rows.sparkSession.sparkContext.defaultParallelism

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, keys = batch.column("doc").to_numpy(), batch.column("row").to_numpy()
            for first, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                starts, counts, docs, minimizer = pieces(data, offsets, length)
                spot = (minimizer >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                known = repeated.value[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8) & 1 == 1
                if not known.any():
                    continue
                starts, counts, docs, minimizer = (x[known] for x in (starts, counts, docs, minimizer))
                heads = np.zeros(len(starts), HEAD)
                for name, value in (("minimizer", minimizer), ("doc", ids[first + docs]), ("row", keys[first + docs]),
                                    ("start", starts - offsets[docs]), ("bytes", counts + length - 1), ("at", size + starts)):
                    heads[name] = value
                held.append((data.copy(), heads, contents(prefix_sums(data), starts, counts + length - 1)))
                size += len(data)
                if size >= SEND_BYTES:
                    yield from by_bucket(*map(np.concatenate, zip(*held)), buckets)
                    held, size = [], 0
        if held:
            yield from by_bucket(*map(np.concatenate, zip(*held)), buckets)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One bucket after another, as rows come in their order."""
        heads, texts, current = [], [], None
        for batch in batches:
            for bucket, head, text in zip(batch.column("bucket").to_pylist(), batch.column("heads"), batch.column("texts")):
                if bucket != current and heads:
                    yield from search_bucket(heads, texts)
                    heads, texts = [], []
                current = bucket
                heads.append(np.frombuffer(head.as_buffer(), HEAD).copy())
                texts.append(np.frombuffer(text.as_buffer(), np.uint8).copy())
        if heads:
            yield from search_bucket(heads, texts)

    def search_bucket(heads: list[np.ndarray], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(x) for x in texts])
        shift = np.repeat(np.cumsum(sizes) - sizes, [len(x) for x in heads])
        heads, text = np.concatenate(heads), np.concatenate(texts)
        texts.clear()
        begin = shift + heads["at"]
        # equal pieces count once, with their smallest document
        content = contents(prefix_sums(text), begin, heads["bytes"])
        order = np.lexsort((heads["doc"], content, heads["minimizer"]))
        heads, begin, content = heads[order], begin[order], content[order]
        new_minimizer = np.concatenate(([True], np.diff(heads["minimizer"]) != 0))
        minimizer = np.cumsum(new_minimizer) - 1
        new = new_minimizer | np.concatenate(([True], np.diff(content) != 0))
        edge = np.flatnonzero(new_minimizer)
        several = np.minimum.reduceat(heads["doc"], edge) < np.maximum.reduceat(heads["doc"], edge)
        keep = several[minimizer]
        heads, begin, new, new_minimizer = heads[keep], begin[keep], new[keep], new_minimizer[keep]
        distinct = np.flatnonzero(new)
        sizes = heads["bytes"][distinct].astype(np.int64)
        done, total = 0, np.cumsum(sizes)
        borders = np.append(np.flatnonzero(new_minimizer[distinct]), len(distinct))  # a minimizer's pieces stay together
        while done < len(distinct):
            limit = np.searchsorted(total, (total[done - 1] if done else 0) + ARRAY_BYTES, "right")
            upto = int(borders[max(np.searchsorted(borders, limit, "right") - 1, np.searchsorted(borders, done, "right"))])
            own = slice(done, upto)
            first = first_documents(text[ranges(begin[distinct[own]], sizes[own])], sizes[own], heads["doc"][distinct[own]], length)
            a, b = distinct[done], distinct[upto] if upto < len(distinct) else len(heads)
            yield from _ranges_found(heads[a:b], np.cumsum(new[a:b]) - 1, first, sizes[own] - length + 1, length)
            done = upto

    kind = "bucket int, heads binary, texts binary"
    tasks = buckets // TASK_BUCKETS + rows.sparkSession.sparkContext.defaultParallelism
    return (rows.mapInArrow(cut, kind).repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(search, "row long, starts array<int>, ends array<int>"))


def _ranges_found(heads: np.ndarray, piece: np.ndarray, first: np.ndarray, strings: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of each document's strings that a smaller document has, from the first document of each string of each piece."""
    begin = np.cumsum(strings) - strings
    for a in range(0, len(heads), 200_000):
        part, own = heads[a:a + 200_000], piece[a:a + 200_000]
        n = strings[own]
        gone = first[ranges(begin[own], n)] < np.repeat(part["doc"], n)
        edge = np.zeros(len(gone) + 1, bool)
        edge[np.cumsum(n) - n] = True
        opens = np.flatnonzero(gone & np.concatenate(([True], ~gone[:-1] | edge[1:-1])))
        closes = np.flatnonzero(gone & np.concatenate((~gone[1:] | edge[1:-1], [True])))
        owner = np.searchsorted(np.cumsum(n), opens, "right")
        shift = part["start"][owner] - (np.cumsum(n) - n)[owner]
        starts, ends, row = opens + shift, closes + shift + length, part["row"][owner]
        order = np.lexsort((starts, row))
        starts, ends, row = (x[order] for x in (starts, ends, row))
        new = np.flatnonzero(np.concatenate(([True], np.diff(row) != 0)))[:len(row)]
        bounds = pa.array(np.append(new, len(row)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(row[new]), *(pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (starts, ends))],
                                         ["row", "starts", "ends"])


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with overlapping and touching ones joined."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > ends[:-1]))
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and kept (bytes) if asked for.

    Texts are UTF-8 bytes, null as empty. Strings are judged on the input and
    never go across documents. Ids are whole numbers; a null id comes after all
    others. Documents with the same id don't cut each other.
    """
    spark, path = docs.sparkSession, shared_path(docs.sparkSession, "repeated")
    rows = read_columns(docs, doc_id=id_col, text=text_col)
    row = F.xxhash64("doc_id", "text")
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    known = rows.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), row.alias("row"), "text")
    removed_ranges(known, length, total).write.parquet(path)
    found = spark.read.parquet(path).groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))

    id_type = rows.schema["doc_id"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            counts, spans, digests, kept = [], [], [], []
            for i, (starts, ends) in enumerate(zip(batch.column("starts"), batch.column("ends"))):
                text = data[offsets[i]:offsets[i + 1]]
                if starts.is_valid and len(starts):
                    starts, ends = merged(starts.values.to_numpy(), ends.values.to_numpy())
                    gone = np.zeros(len(text), bool)
                    gone[ranges(starts, ends - starts)] = True
                    text = text[~gone]
                    spans.append(len(starts))
                else:
                    spans.append(0)
                counts.append(offsets[i + 1] - offsets[i] - len(text))
                digests.append(hashlib.sha256(text.tobytes()).hexdigest())
                kept.append(text.tobytes() if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counts, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    keyed, marks = rows.withColumn("row", row), mark_keys(spark.read.parquet(path).select("row"))
    cut = marked_rows(keyed, "row", marks).join(found, "row", "left").select("doc_id", "text", "starts", "ends")
    whole = keyed.select("doc_id", "text", *(F.lit(None).cast("array<int>").alias(c) for c in ("starts", "ends")), key_spot("row").alias("spot"))
    kind = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    # one Python step a task, as each takes memory of its own
    out = cut.mapInArrow(keep, kind).unionByName(whole.mapInArrow(lambda batches: keep(chosen_batches(batches, marks, marked=False)), kind))
    return out if with_text else out.drop("kept")


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document under root without passages of earlier ones."""
    return remove_repeated_passages(read_table(spark, root, "documents"))
