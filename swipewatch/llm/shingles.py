"""Task-local word shingling: b-bit MinHash signatures and exact Jaccard comparison of a few shingle sets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from swipewatch.llm.batches import (
    ASCII_SPACE,
    EncodedWords,
    lists,
    sizes_to_offsets,
    split_words,
    to_struct_array,
)
from swipewatch.llm.hamming import CHUNK_BYTES, CHUNKS, SIGNATURE_BYTES

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"
SKETCH_BYTES = 1 << 20

# One odd multiplier per MinHash function, and the golden ratio constant for bit mixing.
_MULTIPLIERS = np.array(
    [[xxhash.xxh32_intdigest(bytes([n])) | 1] for n in range(SIGNATURE_BYTES)],
    np.uint32,
)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def _shingle_columns(
    words: EncodedWords, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word codes per shingle position and each shingle's text index. Short texts are padded to one shingle."""
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_idx = np.repeat(np.arange(len(word_counts)), shingle_counts)
    starts = (words.offsets - sizes_to_offsets(shingle_counts))[text_idx] + np.arange(
        len(text_idx)
    )
    ends = words.offsets[1:][text_idx]
    pad_code = len(words.vocabulary)
    positions = (starts + offset for offset in range(width))
    return [
        np.where(pos < ends, words.codes.take(pos, mode="clip"), pad_code)
        for pos in positions
    ], text_idx


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Compute the size, digest and MinHash signature (8 bits per value) of each text's shingle set."""
    words = split_words(texts, ASCII_SPACE)
    columns, text_idx = _shingle_columns(words, width)
    vocabulary = [*words.vocabulary.to_numpy(zero_copy_only=False), b""]
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = np.zeros(len(text_idx), np.uint64)
    for codes in columns:
        hashes = (hashes ^ word_hashes[codes]) * _MIXER
        hashes ^= hashes >> 32

    set_sizes, digests = [], []
    minhashes = np.full((len(texts), SIGNATURE_BYTES), 2**32 - 1, np.uint32)
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    for minhash, (start, end) in zip(minhashes, pairwise(bounds), strict=True):
        unique_hashes = _deduplicate_sorted(hashes[start:end])
        set_sizes.append(len(unique_hashes))
        digests.append(xxhash.xxh3_128_digest(unique_hashes))
        for batch_start in range(0, len(unique_hashes), _SHINGLE_BATCH_SIZE):
            permuted = _MULTIPLIERS * unique_hashes[
                batch_start : batch_start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            np.minimum(minhash, permuted.min(axis=1), out=minhash)
    signature_bytes = (
        (minhashes * _MIXER >> 56).astype(np.int64).reshape(-1, CHUNK_BYTES)
    )
    chunks = (signature_bytes << 8 * np.arange(CHUNK_BYTES)).sum(axis=1)
    return to_struct_array(
        n_shingles=set_sizes,
        digest=digests,
        signature=lists(chunks, CHUNKS * np.arange(len(texts) + 1)),
    )


def verify_candidate_pairs(
    tile: pa.Table, width: int, threshold_percent: int
) -> pa.Table:
    """Match a tile's host rows against all its rows by exact Jaccard similarity, and return a spanning forest's edges.

    The tile has columns `node`, `text` and `is_host`. Shingles are compared by their words, not by hashes.
    """
    words = split_words(tile["text"].combine_chunks(), ASCII_SPACE)
    columns, text_idx = _shingle_columns(words, width)
    shingles = columns[0].astype(np.int64)
    for codes in columns[1:]:
        shingles = np.unique(shingles << 32 | codes, return_inverse=True)[1]
    shingles, text_idx = np.divmod(
        _deduplicate_sorted(shingles * len(tile) + text_idx), len(tile)
    )
    set_sizes = np.bincount(text_idx, minlength=len(tile))

    host_indices = np.flatnonzero(tile["is_host"].to_numpy())
    intersection_sizes = np.zeros((len(host_indices), len(tile)), np.int64)
    for incidence in _iter_incidence_matrices(shingles, text_idx, len(tile)):
        intersection_sizes += (incidence[host_indices] @ incidence.T).astype(np.int64)
    is_similar = 100 * intersection_sizes >= threshold_percent * (
        set_sizes[host_indices, None] + set_sizes - intersection_sizes
    )

    nodes = tile["node"].to_numpy()
    components = np.arange(len(tile))
    for host_idx, match_mask in zip(host_indices, is_similar, strict=True):
        should_merge = np.zeros(len(tile), bool)
        should_merge[components[match_mask]] = True
        components[should_merge[components]] = components[host_idx]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, components, nodes)
    is_non_root = min_nodes[components] != nodes
    return pa.table(
        {"one": min_nodes[components][is_non_root], "other": nodes[is_non_root]}
    )


def _iter_incidence_matrices(
    shingles: np.ndarray, text_idx: np.ndarray, texts: int
) -> Iterator[np.ndarray]:
    """Yield the text-by-shingle incidence matrix in column batches, for the sorted shingles shared by multiple texts."""
    is_shared = np.bincount(shingles)[shingles] > 1
    columns = np.unique(shingles[is_shared], return_inverse=True)[1]
    text_idx = text_idx[is_shared]
    n_columns = columns.max(initial=-1) + 1
    for batch_start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
        )
        incidence = np.zeros(
            (texts, min(_SHINGLE_BATCH_SIZE, n_columns - batch_start)), np.float32
        )
        incidence[text_idx[start:end], columns[start:end] - batch_start] = 1
        yield incidence
