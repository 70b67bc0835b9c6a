"""A word-level suffix array over one shard of texts, built and searched within a task."""

from bisect import bisect_left, bisect_right

import numpy as np

from swipewatch.llm.batches import EncodedWords


class SuffixArray:
    """A sorted index of all suffixes of a shard's texts.

    Attributes:
        unknown: Out-of-vocabulary symbol for words missing from the shard. It occurs in no text.
        symbols: Concatenated word codes of all texts. Each text ends in a unique sentinel, so matches cannot span texts.
        offsets: Start offset of each text in `symbols`.
        order: Start offset of each suffix, in lexicographic order.
        rank: Inverse permutation of `order`.
    """

    def __init__(self, words: EncodedWords):
        self.unknown = len(words.vocabulary)
        n_texts = len(words.offsets) - 1
        self.symbols = np.insert(
            words.codes, words.offsets[1:], self.unknown + 1 + np.arange(n_texts)
        )
        self.offsets = words.offsets + np.arange(n_texts + 1)
        self.order, self.rank = _sort_suffixes(self.symbols)
        self._comparable = self.symbols.astype(">u4").tobytes()

    def find(
        self, queries: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each i, return the range of `order` whose suffixes start with `queries[i : i + lengths[i]]`.

        All ranges are narrowed together, with two vectorised binary searches per word.
        """
        low = np.zeros(len(queries), np.int64)
        high = np.full(len(queries), len(self.order))
        active = np.arange(len(queries))
        for depth in range(lengths.max(initial=0)):
            active = active[(lengths[active] > depth) & (low[active] < high[active])]
            targets = queries[active + depth]
            low[active] = self._first_at_least(
                low[active], high[active], depth, targets
            )
            high[active] = self._first_at_least(
                low[active], high[active], depth, targets + 1
            )
        return low, high

    def longest_prefix(
        self, query: np.ndarray, suffixes: np.ndarray
    ) -> tuple[int, int]:
        """Return the length and earliest offset of the longest prefix match for `query` among the sorted `suffixes`."""

        def bisect_suffixes(bisect_fn, prefix: bytes) -> int:
            return bisect_fn(
                suffixes,
                prefix,
                key=lambda start: self._comparable[4 * start : 4 * start + len(prefix)],
            )

        def common_prefix_length(start: int) -> int:
            candidate = self.symbols[start : start + len(query)]
            return int(np.append(candidate != query[: len(candidate)], True).argmax())

        query_bytes = query.astype(">u4").tobytes()
        insertion_point = bisect_suffixes(bisect_left, query_bytes)
        length = max(
            map(
                common_prefix_length,
                suffixes[max(insertion_point - 1, 0) : insertion_point + 1],
            )
        )
        match_bytes = query_bytes[: 4 * length]
        return length, int(
            suffixes[
                bisect_suffixes(bisect_left, match_bytes) : bisect_suffixes(
                    bisect_right, match_bytes
                )
            ].min()
        )

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    order = np.empty(len(symbols), np.int64)
    rank = np.empty(len(symbols), np.int64)
    positions = suffixes = np.arange(len(symbols))
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    depth = 2
    while len(positions):
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth = 2 * depth
    return order, rank
