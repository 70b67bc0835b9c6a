"""Detect and remove training documents that overlap a benchmark, using suffix arrays of the training text.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The search itself needs no shuffle.
The benchmark is broadcast in blocks of bounded size, with one pass over the documents per block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    inline,
    sort_array,
)

from swipewatch.llm.batches import sizes_to_offsets, split_words, to_struct_array
from swipewatch.llm.columns import with_doc_key, make_text_udf, sanitised_text
from swipewatch.llm.suffix_array import SuffixArray
from swipewatch.operators.ranking import first_per_key

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 2 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.string(),
        "item_start": pa.int32(),
        "start": pa.int32(),
        "length": pa.int32(),
    }
)
_FINDINGS_SCHEMA = "n_words long, hits array<int>, matches array<struct<item_id string, item_start int, start int, length int>>"


class _BlockSearcher:
    """Searches document shards for the items in one benchmark block."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self._ids = [item_id for item_id, _ in items]
        self._words = split_words(
            pa.array([text for _, text in items], pa.large_string()), _SEPARATORS
        )
        item_lengths = np.diff(self._words.offsets)
        self._item_of = np.repeat(np.arange(len(items)), item_lengths)
        suffix_lengths = self._words.offsets[1:][self._item_of] - np.arange(
            len(self._item_of)
        )
        self._lengths = np.minimum(suffix_lengths, window)
        self._is_window = (
            self._lengths == np.minimum(item_lengths, window)[self._item_of]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, _SEPARATORS)
        shard = SuffixArray(words)
        shard_codes = pc.index_in(self._words.vocabulary, words.vocabulary).fill_null(
            shard.unknown
        )
        queries = shard_codes.to_numpy()[self._words.codes]
        hits = [[]] * len(texts)
        matches = [[]] * len(texts)
        for text_idx, starts, lengths, windows in self._occurrences(shard, queries):
            suffixes = shard.order[np.unique(shard.rank[starts])]
            text_offset = int(shard.offsets[text_idx])
            hits[text_idx] = np.unique(_concat_ranges(starts, lengths)) - text_offset
            item_groups = _split_by(self._item_of[windows], windows)
            matches[text_idx] = [
                self._longest(shard, queries, group, suffixes, text_offset)
                for group in item_groups
            ]
        return to_struct_array(
            n_words=np.diff(words.offsets),
            hits=pa.array(hits, pa.list_(pa.int32())),
            matches=pa.array(matches, pa.list_(_MATCH_TYPE)),
        )

    def _occurrences(self, shard: SuffixArray, queries: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, match starts, match lengths, window indices) for each text containing a window."""
        low, high = shard.find(queries, self._lengths)
        matched = np.flatnonzero(self._is_window & (low < high))
        # Identical windows share a suffix array range. Deduplicating them keeps occurrences linear in shard size.
        dedup_keys = low[matched] << 32 | self._lengths[matched]
        groups = _split_by(dedup_keys, matched)
        unique = np.array([group[0] for group in groups], np.int64)
        counts = high[unique] - low[unique]
        starts = shard.order[_concat_ranges(low[unique], counts)]
        group_ids = np.repeat(np.arange(len(unique)), counts)
        text_indices = np.searchsorted(shard.offsets, starts, "right") - 1
        for indices in _split_by(text_indices, np.arange(len(starts))):
            windows = np.sort(
                np.concatenate(
                    [groups[group_id] for group_id in np.unique(group_ids[indices])]
                )
            )
            yield text_indices[indices[0]], starts[indices], self._lengths[
                unique[group_ids[indices]]
            ], windows

    def _longest(
        self,
        shard: SuffixArray,
        queries: np.ndarray,
        windows: np.ndarray,
        suffixes: np.ndarray,
        text_offset: int,
    ) -> tuple:
        """Return the longest exact match of one item in one text, given the item's windows found in that text."""
        # A match cannot extend past its run of consecutive windows, so few suffixes need a full search.
        run_ends = windows[np.append(np.diff(windows) > 1, True)]
        max_lengths = (
            run_ends[np.searchsorted(run_ends, windows)]
            - windows
            + self._lengths[windows]
        )
        best, best_start = (0, 0), 0
        for idx in np.argsort(-max_lengths, kind="stable"):
            query_start = int(windows[idx])
            max_length = int(max_lengths[idx])
            if (max_length, -query_start) < best:
                break
            length, start = shard.longest_prefix(
                queries[query_start : query_start + max_length], suffixes
            )
            if (length, -query_start) > best:
                best, best_start = (length, -query_start), start
        item_idx = self._item_of[windows[0]]
        return (
            self._ids[item_idx],
            -best[1] - int(self._words.offsets[item_idx]),
            best_start - text_offset,
            best[0],
        )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _split_by(keys: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """Group `values` by key and return the groups sorted by key."""
    order = np.argsort(keys, kind="stable")
    return (
        np.split(values[order], np.flatnonzero(np.diff(keys[order])) + 1)
        if len(keys)
        else []
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the passages in each document that match the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window` consecutive words of an item; a shorter item is one window, and an item with no words has none.

    Returns one row per row of `docs`, regardless of id; a null text has no words. Benchmark rows are
    deduplicated, and a null `item_id` is reported as the empty string. Texts and items are never
    truncated, and an empty benchmark matches nothing.
    Other columns are ignored, and an empty `docs` returns no rows.

    Returns:
        `doc_id`; `n_words`; `hits`, the positions of the words covered by any matching window; and
        `matches`, the longest exact match of each item with a matching window: `item_id` as a string,
        `item_start`, `start` and `length`, measured in words with zero-based offsets. Ties are broken by
        the earliest position in the item, then in the document.
    """
    return _search_documents(docs, benchmark, window, block_bytes).select(
        "row.doc_id", "n_words", "hits", "matches"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` reports no hits, preserving all columns."""
    return (
        _search_documents(docs, benchmark, window, block_bytes)
        .where(F.size("hits") == 0)
        .select("row.*")
    )


def longest_matches(findings: DataFrame) -> DataFrame:
    """Return each matched item's longest match in the corpus and its `doc_id`, given `find_contamination` output."""
    matches = findings.select("doc_id", inline("matches"))
    return first_per_key(
        matches, ["item_id"], [desc("length"), "doc_id", "item_start", "start"]
    )


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")

    def search_block(items: list[tuple[str, str]]) -> DataFrame:
        search = make_text_udf(
            docs.sparkSession,
            partial(_BlockSearcher, items, window),
            _FINDINGS_SCHEMA,
            SHARD_BYTES,
        )
        return (
            with_doc_key(docs)
            .select("key", "row", search("text").alias("found"))
            .select("key", "row", "found.*")
        )

    def collect_arrays(col_name: str) -> Column:
        return flatten(collect_set(col_name)).alias(f"more_{col_name}")

    def merge(col_name: str) -> Column:
        return sort_array(coalesce(array_union(col_name, f"more_{col_name}"), col_name))

    first_df, *other_dfs = map(
        search_block, _iter_benchmark_blocks(benchmark, block_bytes)
    )
    if not other_dfs:
        return first_df.withColumn("matches", sort_array("matches"))
    contaminated = reduce(DataFrame.union, other_dfs).where(F.size("hits") > 0)
    other_findings = contaminated.groupBy("key").agg(
        collect_arrays("hits"), collect_arrays("matches")
    )
    return first_df.join(other_findings, "key", "left").withColumns(
        {"hits": merge("hits"), "matches": merge("matches")}
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield at least one block of deduplicated items; only a single-item block may exceed `block_bytes`."""
    items = benchmark.select(
        sanitised_text(col("item_id").cast("string")), sanitised_text()
    ).distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(item_id.encode()) + len(text.encode())
        if block and size + item_bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_bytes
    yield block
