"""Benchmark decontamination: find benchmark items inside documents, also where a few characters were changed.

If an item occurs in a text with at most e edits, the two share a minimum number
of character q-grams, all near one diagonal (q-gram lemma). Shared q-grams are
counted in overlapping bands of diagonals, and only where a band has enough of
them is the region aligned with the item, within the band. Short items have too
few q-grams for that, and are looked for as they are, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.arrowtext import BYTE_VALUES, LOWER_VALUES, gram_hashes, prefix_sums, read_columns, text_slices
from ledgerline.sources.tables import read_table

GRAM = 12
#: Edits allowed, as a share of the item's length.
EDIT_SHARE = 0.05
#: Shorter items, in bytes, match only without edits and as whole words.
SHORTEST_EDITED = 30
#: Items are looked for in blocks of so many bytes, so that an index of them fits every task.
BLOCK_BYTES = 8 << 20
#: Fewest diagonals in a band; items that may stray further have wider bands.
BAND = 64
#: Shared q-grams counted at once, which bounds the memory for texts that repeat parts of many items.
COUNTED_AT_ONCE = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def edits_at_most(item: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of the text beginning between first and last, and where that part ends.

    Only alignments within the band count: those that stray from its diagonals
    by no more than the edits allowed.
    """
    slack = int(EDIT_SHARE * len(item))
    lanes = np.arange(first - slack, last + slack + 1)
    steps = np.arange(len(lanes))
    padded = np.full(len(lanes) + len(item), 256, np.int16)
    inside = np.arange(lanes[0], lanes[0] + len(padded))
    valid = (inside >= 0) & (inside < len(text))
    padded[valid] = text[inside[valid]]
    edits = np.zeros(len(lanes), np.int32)
    for i, byte in enumerate(item):
        change = edits + (padded[i:i + len(lanes)] != byte)
        drop = np.append(edits[1:] + 1, 1 << 20)
        edits = np.minimum.accumulate(np.minimum(change, drop) - steps) + steps
    end = int(edits.argmin())
    return int(edits[end]), int(np.clip(lanes[end] + len(item), 0, len(text)))


class ItemIndex:
    """q-grams of a block of items, for look-up by hash."""

    def __init__(self, ids: pa.Array, texts: list[bytes]):
        self.ids, self.texts = ids, [LOWER[np.frombuffer(text, np.uint8)] for text in texts]
        hashes, items, places = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        self.short: dict[int, dict[int, list[int]]] = {}  # by length and hash
        for i, text in enumerate(self.texts):
            if len(text) < SHORTEST_EDITED:
                whole = int(gram_hashes(prefix_sums(text, BYTE_VALUES), len(text))[0])
                self.short.setdefault(len(text), {}).setdefault(whole, []).append(i)
                continue
            grams = gram_hashes(prefix_sums(text, BYTE_VALUES), GRAM)
            hashes.append(grams)
            items.append(np.full(len(grams), i))
            places.append(np.arange(len(grams)))
        hashes, items, places = map(np.concatenate, (hashes, items, places))
        order = np.argsort(hashes, kind="stable")
        self.keys, self.first, self.counts = np.unique(hashes[order], return_index=True, return_counts=True)
        self.items, self.places = items[order], places[order]
        self.bits = max(20, int(np.ceil(np.log2(len(self.keys) * 64 + 1))))
        self.known = np.zeros(1 << self.bits, bool)
        self.known[self.keys >> np.uint64(64 - self.bits)] = True
        lengths = np.array([len(text) for text in self.texts])
        self.needed = lengths + 1 - GRAM * ((EDIT_SHARE * lengths).astype(int) + 1)
        self.slack = (EDIT_SHARE * lengths).astype(int)
        self.width = np.maximum(BAND, 2 * self.slack + 1)  # so that a match lies in two bands at most

    def short_matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """As matches, for the short items: the first place in each document where an item stands as whole words."""
        if not self.short:
            return
        lower, sums = LOWER[data], prefix_sums(data, LOWER_VALUES)
        inside = np.concatenate(([False], IN_WORD[data], [False]))
        for length, items in self.short.items():
            if length > len(data):
                continue
            grams = gram_hashes(sums, length)
            at = np.flatnonzero(np.isin(grams, np.fromiter(items, np.uint64)))
            doc = np.searchsorted(offsets, at, "right") - 1
            begins = (at == offsets[doc]) | ~inside[at] | ~inside[at + 1]
            ends = (at + length == offsets[doc + 1]) | ~inside[at + length] | ~inside[at + length + 1]
            fits = begins & ends & (at + length <= offsets[doc + 1])
            at, doc = at[fits], doc[fits]
            pairs = np.stack((doc.astype(np.uint64), grams[at]), axis=1)
            for i in np.unique(pairs, axis=0, return_index=True)[1]:
                for item in items[int(grams[at[i]])]:
                    if np.array_equal(lower[at[i]:at[i] + length], self.texts[item]):
                        yield int(doc[i]), item, 0, int(at[i] - offsets[doc[i]] + length)

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int, int]]:
        """(document, item, band) wherever a band has enough shared q-grams."""
        grams = gram_hashes(prefix_sums(data, LOWER_VALUES), GRAM)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - self.bits)])
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        real = self.keys[key] == grams[at]
        at, key = at[real], key[real]
        if not len(at):
            return set()
        n = self.counts[key]
        steps = np.cumsum(n) // COUNTED_AT_ONCE
        bands, counts = zip(*(self.shared_grams(at[part], key[part], offsets) for part in
                              np.split(np.arange(len(at)), np.flatnonzero(np.diff(steps)) + 1)))
        bands, back = np.unique(np.concatenate(bands), axis=0, return_inverse=True)
        total = np.bincount(back.ravel(), np.concatenate(counts))
        return {tuple(map(int, band)) for band in bands[total >= self.needed[bands[:, 1]]]}

    def shared_grams(self, at: np.ndarray, key: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document, item, band) of the known q-grams at these places, and how many each has."""
        n = self.counts[key]
        entry = np.repeat(self.first[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, item = np.repeat(at, n), self.items[entry]
        doc = np.searchsorted(offsets, at, "right") - 1
        band, beyond = np.divmod(at - offsets[doc] - self.places[entry], self.width[item])
        shared = beyond <= 2 * self.slack[item]  # bands overlap, so that no match is split between two
        doc, item, band = (np.concatenate((x, y[shared])) for x, y in ((doc, doc), (item, item), (band, band - 1)))
        order = np.lexsort((band, item, doc))
        found = np.stack((doc, item, band), axis=1)[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(found, axis=0) != 0).any(axis=1))))
        return found[new], np.diff(np.append(new, len(found)))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, edits, end) of each item's closest occurrence in each document; of equals the first."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for doc, item, band in sorted(self.regions(data, offsets)):
            text, wanted = data[offsets[doc]:offsets[doc + 1]], self.texts[item]
            width = int(self.width[item])
            first, last = band * width, (band + 1) * width + 2 * self.slack[item]
            if found.get((doc, item), (1, 0))[0] == 0:
                continue
            near = LOWER[text[max(first, 0):last + len(wanted)]]
            exact = near.tobytes().find(wanted.tobytes())
            match = (0, max(first, 0) + exact + len(wanted)) if exact >= 0 else None
            if match is None:
                start = max(first - self.slack[item], 0)
                edits, end = edits_at_most(wanted, LOWER[text[start:last + len(wanted) + 2 * self.slack[item]]], first - start, last - start)
                match = (edits, start + end) if edits <= self.slack[item] else None
            if match:
                found[doc, item] = min(found.get((doc, item), match), match)
        for (doc, item), (edits, end) in found.items():
            yield doc, item, edits, end
        yield from self.short_matches(data, offsets)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """Each document that holds a benchmark item: doc_id, item_id, edits and end_byte of the closest occurrence.

    A-Z count as lower case. A repeated document or item has a row for each.
    An item under SHORTEST_EDITED bytes matches without edits only, as whole words.
    Null and empty texts match nothing, as do empty tables. Items are handled in
    blocks of bounded size: a larger benchmark takes more passes, not more memory.
    """
    rows = read_columns(docs, doc_id=id_col, text=text_col)
    doc_type, item_type = rows.schema["doc_id"].dataType.simpleString(), benchmark.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, edits int, end_byte long"
    out = docs.sparkSession.createDataFrame([], schema)
    for shared in item_indexes(benchmark, item_id_col, item_text_col):
        def search(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, data, offsets in text_slices(batch.column("text")):
                    if found := list(shared.value.matches(data, offsets)):
                        doc, item, edits, end = map(np.array, zip(*found))
                        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc + first)), shared.value.ids.take(pa.array(item)),
                                                          pa.array(edits, pa.int32()), pa.array(end, pa.int64())], ["doc_id", "item_id", "edits", "end_byte"])

        out = out.unionByName(rows.mapInArrow(search, schema))
    return out


def item_indexes(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[Broadcast]:
    """Indexes of all items but empty ones, each of a bounded block of them."""
    items = read_columns(benchmark, item_id=id_col, item=text_col).where(F.octet_length("item") > 0)
    total = items.agg(F.coalesce(F.sum(F.octet_length("item")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    for i in range(blocks if total else 0):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).orderBy("item_id", "item").toArrow().combine_chunks()
        if len(block):
            index = ItemIndex(block["item_id"].combine_chunks(), [x.encode() for x in block["item"].to_pylist()])
            yield benchmark.sparkSession.sparkContext.broadcast(index)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    place = docs.columns.index(text_col)
    for shared in item_indexes(benchmark, item_id_col, item_text_col):
        def kept(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, data, offsets in text_slices(batch.column(place)):
                    clean[[first + match[0] for match in shared.value.matches(data, offsets)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items under root that occur in its documents."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
