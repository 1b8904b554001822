"""Suffix array construction and batched search over sequences of word ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shoptrail.llm.kernels.arrays import lengths_to_offsets, expand_ranges, is_run_start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, sorting only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    order = np.arange(size)
    ranks = symbols.astype(np.int64)
    radix = max(size, int(ranks.max(initial=0)) + 1)
    tied, step = np.arange(size), 1
    while len(tied):
        starts = order[tied]
        keys = ranks[starts] * radix + ranks[np.minimum(starts + step, size - 1)]
        key_order = np.argsort(keys)
        starts = starts[key_order]
        is_group_start = is_run_start(keys[key_order])
        order[tied] = starts
        ranks[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        step = 2 * step
    return order


class Matches(NamedTuple):
    """Exact matches: the corpus spans given by `starts` and `lengths` also occur in the test `items`."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _lower_bound(
    symbols: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
):
    """Binary search each `low:high` range of `order` for the first suffix whose leading symbol is at least the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[order[mid]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
        active = active[low[active] < high[active]]
    return low


def _pack_prefixes(symbols: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Pack the first `width` symbols of each suffix into one integer, preserving sort order."""
    padded = np.append(np.maximum(symbols, -1) + 1, np.zeros(width, np.int64))
    packed = np.zeros(len(symbols), np.int64)
    for step in range(width):
        packed <<= bits
        packed |= padded[step : step + len(symbols)]
    return packed


class _SuffixRangeSearch:
    """Batched search that narrows a suffix array range for each test suffix, one symbol at a time."""

    def __init__(self, corpus: np.ndarray, tests: np.ndarray):
        self.corpus = corpus
        self.tests = tests
        self.order = suffix_array(corpus)
        self.suffixes = np.empty((5, 0), np.int64)
        self.depth = 0

    def __bool__(self) -> bool:
        return bool(self.suffixes.size)

    def may_match(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the test suffixes that could match `lengths` symbols, using one binary search per prefix.

        A prefix holds as many symbols as fit in one integer. Every such prefix within a match must occur in
        the corpus, which prunes nearly all suffixes of a large benchmark.
        """
        bits = (
            int(max(self.corpus.max(initial=0), self.tests.max(initial=0))) + 1
        ).bit_length()
        width = min(63 // bits, int(lengths.max(initial=1)))
        corpus_prefixes = _pack_prefixes(self.corpus, width, bits)[self.order]
        test_prefixes = _pack_prefixes(self.tests, width, bits)
        cumulative_misses = lengths_to_offsets(
            np.append(corpus_prefixes, -1)[
                np.searchsorted(corpus_prefixes, test_prefixes)
            ]
            != test_prefixes
        )
        return (
            cumulative_misses[starts + np.maximum(lengths - width + 1, 0)]
            == cumulative_misses[starts]
        )

    def begin(self, starts: np.ndarray, stops: np.ndarray, items: np.ndarray) -> None:
        """Initialise the search range of each given test suffix to the whole suffix array."""
        self.suffixes = np.stack(
            [
                starts,
                stops,
                items,
                np.zeros_like(starts),
                np.full_like(starts, len(self.corpus)),
            ]
        )

    def advance(self) -> tuple[np.ndarray, np.ndarray]:
        """Match one more symbol. Return the items and remaining distinct ranges, encoded as `item * len(corpus) + rank`."""
        starts, stops, items, low, high = self.suffixes
        targets = self.tests[starts + self.depth]
        shifted_corpus = self.corpus[self.depth :]
        low[:] = _lower_bound(shifted_corpus, self.order, low, high, targets)
        high[:] = _lower_bound(shifted_corpus, self.order, low, high, targets + 1)
        self.depth += 1
        self.suffixes = self.suffixes[:, (low < high) & (starts + self.depth < stops)]
        ranges = (items * len(self.corpus) + np.stack([low, high]))[:, low < high]
        ranges = ranges[:, np.unique(ranges[0], return_index=True)[1]]
        return ranges[0] // len(self.corpus), ranges


def longest_matches(
    corpus: np.ndarray, tests: np.ndarray, item_offsets: np.ndarray, window: int
) -> Matches:
    """Find every corpus span that matches at least `window` symbols of a test item, or all of a shorter item.

    Matches are maximal and sorted by start position. A match contained in another match of the same
    item is dropped. Test symbols that are absent from the corpus are encoded as negative values.
    """
    item_lengths = np.diff(item_offsets)
    min_lengths = np.minimum(item_lengths, window)
    suffix_counts = np.where(item_lengths > 0, item_lengths - min_lengths + 1, 0)
    items = np.repeat(np.arange(len(item_lengths)), suffix_counts)
    search = _SuffixRangeSearch(corpus, tests)
    starts = expand_ranges(item_offsets[:-1], suffix_counts)
    is_candidate = search.may_match(starts, min_lengths[items])
    search.begin(
        starts[is_candidate], item_offsets[items[is_candidate] + 1], items[is_candidate]
    )

    occurrences = [np.empty(0, np.int64)]
    while search and search.depth < window:
        items, ranges = search.advance()
        low, high = ranges[:, min_lengths[items] == search.depth]
        occurrences.append(expand_ranges(low, high - low))
    occurrences = np.sort(np.concatenate(occurrences))

    # Each deeper range extends the occurrences inside it by one; a difference array records only its endpoints.
    length_deltas = np.zeros(len(occurrences) + 1, np.int64)
    while search:
        low, high = np.searchsorted(occurrences, search.advance()[1])
        length_deltas[low] += 1
        length_deltas[high] -= 1

    items = occurrences // len(corpus)
    starts = search.order[occurrences % len(corpus)]
    lengths = min_lengths[items] + np.cumsum(length_deltas[:-1])
    item_order = np.lexsort((starts, items))
    maximal = item_order[
        is_run_start(items[item_order], (starts + lengths)[item_order])
    ]
    maximal = maximal[np.argsort(starts[maximal], kind="stable")]
    return Matches(items[maximal], starts[maximal], lengths[maximal])
