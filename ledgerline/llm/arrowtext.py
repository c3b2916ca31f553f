"""Texts of an Arrow column as one byte buffer, and hashes of their words and substrings, many documents at once in numpy.

Strings are hashed as polynomials over the ring of 64-bit integers. Sums of
all prefixes are kept, so that the hash of any substring takes two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A random 64-bit value for every byte, and the same with A-Z valued as a-z.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
#: Every ASCII character but letters: what separates words where punctuation doesn't matter.
NO_LETTER = np.arange(256) < 128
NO_LETTER[[*range(65, 91), *range(97, 123)]] = False
_powers: dict[str, np.ndarray] = {}


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def document_slices(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents with at most so many bytes each, or one document that is longer."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column in slices of whole documents: index of the first one, bytes, and offsets into these."""
    data, offsets = text_buffer(column)
    for first, last in document_slices(offsets, most_bytes):
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]


def powers(n: int, of: np.uint64 = BASE) -> np.ndarray:
    """The first n powers, kept for the next call; longer ones are worked out when a longer text comes."""
    known = _powers.get(str(of))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 20) + 1, of, np.uint64)
        steps[0] = 1
        known = _powers[str(of)] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """For every i from 0 to n, the polynomial over the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data)), out=sums[1:])
    return sums


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits; one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the substring of that length at every position where one fits."""
    n = max(len(sums) - length, 0)
    return mixed((sums[length:] - sums[:n]) * powers(n, INVERSE)) if n else np.zeros(0, np.uint64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers from each start on, so many as its length."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run without separators (ASCII white space if not told otherwise), and n + 1 offsets of the documents into these words."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~between[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and the documents' n + 1 offsets into them."""
    starts, ends, words = word_spans(data, offsets, between)
    sums = prefix_sums(data, LOWER_VALUES)
    return mixed((sums[ends] - sums[starts]) * powers(len(data) + 1, INVERSE)[starts]), words


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int = 5) -> Iterator[np.ndarray]:
    """Per document the sorted distinct hashes of its word shingles; a shorter text is one shingle, one without words none."""
    words, at = word_hashes(data, offsets)
    n = max(len(words) - length + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(length):
        runs += words[i:i + n] * powers(length + 1)[i + 1]
    runs = mixed(runs)
    for first, last in zip(at[:-1], at[1:]):
        if last - first >= length:
            yield np.unique(runs[first:last - length + 1])
        elif last > first:
            own = words[first:last] * powers(length + 1)[1:last - first + 1]
            yield mixed(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)


def read_columns(docs, **columns: str):
    """Only the named columns, under fixed names, so that other columns can't clash with those an operator adds."""
    return docs.select(*(docs[old].alias(new) for new, old in columns.items()))
