"""Executor-side helpers for processing Arrow batches of text without creating a Python object per word.

Texts are split into words at the byte level and dictionary-encoded. Expensive operations then run once per
distinct word, and the results are mapped back with vectorised array operations.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
ASCII_SPACE = b" \t\n\v\f\r"

_MAX_CACHED_CHUNKS = 256
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        vocabulary: The distinct words, as bytes.
        codes: The vocabulary index of each word, in text order.
        offsets: The start offset of each text in `codes`, followed by the final end offset.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets; the inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, up to `max_bytes` each; an oversized text gets its own slice."""
    offsets, start = unpack_binary(texts)[1], 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        start = end


def find_word_bounds(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: bytes,
    split_points: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of words delimited by `separators`. No word crosses `offsets` or `split_points`."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = np.frombuffer(
        data.tobytes().translate(bytes(code not in separators for code in range(256))),
        bool,
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    if split_points is not None:
        is_boundary[split_points] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def encode_words(
    data: np.ndarray | bytes, bounds: np.ndarray, offsets: np.ndarray
) -> EncodedWords:
    """Dictionary-encode the words between consecutive `bounds` of `data`."""
    encoded = pack_binary(data, bounds).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array, separators: bytes) -> EncodedWords:
    """Split texts into words on the ASCII `separators` and lowercase A-Z."""
    data, offsets = unpack_binary(texts)
    starts, ends = find_word_bounds(data, offsets, separators)
    word_bytes = data.tobytes().translate(bytes(range(256)).lower(), separators)
    return encode_words(
        word_bytes, sizes_to_offsets(ends - starts), np.searchsorted(starts, offsets)
    )


def cut_before_spaces(texts: pa.Array, max_bytes: int | None = None) -> EncodedWords:
    """Split texts losslessly before each space or newline that follows a non-whitespace character.

    Standard BPE split patterns never match across or look past these boundaries, so the segments can be
    tokenised independently. If `max_bytes` is set, longer segments are also split at character boundaries.
    """
    data, offsets = unpack_binary(texts)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes = data[spaces - 1]
    is_split = prev_bytes > ord(" ")
    non_ascii = np.flatnonzero(prev_bytes >= 0x80)
    is_split[non_ascii] = ~np.isin(
        data[spaces[non_ascii] - 2].astype(np.int32) << 8 | prev_bytes[non_ascii],
        _UNICODE_SPACE_SUFFIXES,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[is_split]] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    if max_bytes and len(oversized := np.flatnonzero(np.diff(bounds) > max_bytes)):
        extra_bounds = np.concatenate(
            [np.arange(bounds[i], bounds[i + 1], max_bytes) for i in oversized]
        )
        while (is_continuation_byte := data[extra_bounds] & 0xC0 == 0x80).any():
            extra_bounds -= is_continuation_byte
        bounds = np.union1d(bounds, extra_bounds)
    return encode_words(data, bounds, np.searchsorted(bounds, offsets))


def whole_texts(texts: pa.Array) -> EncodedWords:
    """Dictionary-encode each text as a single word."""
    return encode_words(*unpack_binary(texts), np.arange(len(texts) + 1))


class WordCache:
    """Caches a function's numeric results per word, using up to roughly `max_bytes` of memory.

    `compute` takes a list of words and returns, for each, any number of `dtype` values packed as bytes. Words
    and results are stored in Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[bytes]],
        dtype: type,
        max_bytes: int = 64 << 20,
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"word": pa.binary(), "numbers": pa.binary()}
        ).empty_table()

    def __call__(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all words in order, and each text's offset into them."""
        if self._known.nbytes > self._max_bytes:
            # Keep the oldest entries, as frequent words appear early. Copy them: a slice would pin the evicted memory.
            oldest_entries = self._known[: len(self._known) // 4]
            self._known = oldest_entries.take(np.arange(len(oldest_entries)))
        vocabulary = words.vocabulary.cast(pa.binary())
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        computed = pa.array(
            list(self._compute(new_words.to_numpy(zero_copy_only=False).tolist())),
            pa.binary(),
        )
        results = pa.concat_arrays(
            [*self._known["numbers"].filter(vocab_indices.is_valid()).chunks, computed]
        )
        if len(new_words):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "numbers": computed})]
            )
        if self._known["word"].num_chunks > _MAX_CACHED_CHUNKS:
            self._known = self._known.combine_chunks()

        result_indices = np.empty(len(vocabulary), np.int32)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(vocabulary)
        )
        data, offsets = unpack_binary(
            results.take(result_indices).cast(pa.large_binary()).take(words.codes)
        )
        return data.view(self._dtype), offsets[words.offsets] // self._dtype.itemsize


def sum_per_text(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum the rows of `values` between consecutive offsets; empty ranges sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums
