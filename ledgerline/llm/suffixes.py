"""Suffix arrays by induced sorting, in numpy: whole buckets of suffixes are induced at once, not one by one."""

from __future__ import annotations

import numpy as np

from ledgerline.llm.arrowtext import mixed, powers


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that follows it; the last one counts as such."""
    change = np.flatnonzero(text[:-1] != text[1:])
    rises = np.append(text[change] < text[change + 1], True)
    return np.repeat(rises, np.diff(np.concatenate(([-1], change, [len(text) - 1]))))


def _induce(text: np.ndarray, sorted_ones: np.ndarray, symbols: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Order all suffixes from the order of the leftmost-smaller ones: per first symbol, the larger-than-next and the others, these backwards."""
    def deal(queues: list[list[np.ndarray]], places: np.ndarray) -> None:
        first = text[places]
        order = np.argsort(first, kind="stable")
        kinds, starts = np.unique(first[order], return_index=True)
        for kind, part in zip(kinds, np.split(places[order], starts[1:])):
            queues[kind].append(part)

    def grown(queue: list[np.ndarray], symbol: int) -> np.ndarray:
        """The queue with what it brings about itself: runs of one symbol."""
        new = np.concatenate(queue) if queue else sorted_ones[:0]
        out = [new]
        while len(new):
            new = new[new > 0] - 1
            new = new[text[new] == symbol]
            out.append(new)
        return np.concatenate(out)

    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    leftmost: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    deal(leftmost, sorted_ones)
    for symbol in range(symbols):
        larger[symbol] = [grown(larger[symbol], symbol)]
        before = np.concatenate(larger[symbol] + leftmost[symbol])
        before = before[before > 0] - 1
        deal(larger, before[text[before] > symbol])
    for symbol in reversed(range(symbols)):
        smaller[symbol] = [grown(smaller[symbol], symbol)]
        before = np.concatenate((smaller[symbol][0], larger[symbol][0][::-1]))
        before = before[before > 0] - 1
        deal(smaller, before[text[before] < symbol])
    return [x[0] for x in larger], [x[0] for x in smaller]


def _order_of_names(names: np.ndarray, span: int, most_span: int) -> np.ndarray:
    """Order of the suffixes of a string of names: if they aren't all different, that of the string of name pairs, and so on."""
    order = np.argsort(names)
    if span >= most_span or (np.diff(names[order]) != 0).all():
        return order
    pairs = names * (int(names.max()) + 2)
    pairs[:-span] += names[span:] + 1
    order = np.argsort(pairs)
    ranks = np.empty(len(names), np.int64)
    ranks[order] = np.concatenate(([0], np.cumsum(np.diff(pairs[order]) != 0)))
    return _order_of_names(ranks, 2 * span, most_span)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of at least their first depth symbols.

    text holds small non-negative numbers; its last one must be 0 and the only 0.
    """
    symbols = int(text.max()) + 1
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if not len(leftmost):
        return np.arange(len(text), dtype=np.int32)[::-1]
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    _, backwards = _induce(text, leftmost, symbols)
    by_substring = np.concatenate([x[::-1] for x in backwards] + [leftmost[-1:][text[leftmost[-1:]] == 0]])
    by_substring = by_substring[is_leftmost[by_substring]]
    if leftmost[-1] == len(text) - 1:  # nothing brings about the last suffix; it is the smallest
        by_substring = np.concatenate((leftmost[-1:], by_substring[by_substring != leftmost[-1]]))
    # name the substrings from one leftmost-smaller place to the next, equal ones alike
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mixed(text.astype(np.uint64) + np.uint64(1)) * powers(len(text)), out=sums[1:])
    number = np.zeros(len(text), np.int32)
    number[leftmost] = np.arange(len(leftmost))
    place = number[by_substring]
    end = np.minimum(np.append(leftmost[1:], len(text) - 1)[place] + 1, len(text))
    content = (sums[end] - sums[by_substring]) * powers(len(text), np.uint64(pow(int(powers(2)[1]), -1, 1 << 64)))[by_substring]
    length = end - by_substring
    names = np.empty(len(leftmost), np.int64)
    names[place] = np.concatenate(([0], np.cumsum((np.diff(content) != 0) | (np.diff(length) != 0))))
    larger, backwards = _induce(text, leftmost[_order_of_names(names, 1, depth // 2 + 1)], symbols)
    last = np.array([len(text) - 1], np.int32)
    return np.concatenate([last] + [part for x, y in zip(larger, backwards) for part in (x, y[::-1])])


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix, in text order, how much it has in common with the one before it in the suffix array; no more than depth counts."""
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate((text.astype(np.uint8), np.zeros(8, np.uint8)))
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words |= padded[i:i + len(text)].astype(np.uint64) << np.uint64(8 * i)
    common = np.zeros(len(text), np.int32)
    at = np.flatnonzero(before >= 0)
    for done in range(0, depth, 8):
        at = at[(at + done < len(text)) & (before[at] + done < len(text))]
        apart = words[at + done] ^ words[before[at] + done]
        lowest = apart & (~apart + np.uint64(1))
        common[at] = np.minimum(done + np.where(apart == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8), depth)
        at = at[apart == 0]
    return common
