"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only SQL expressions.

Each k-gram of words gets a rolling hash. The minimum of every `window` consecutive hashes is selected
with its position, taking the rightmost on ties. Two texts that share `k + window - 1` consecutive words
therefore share a selected hash within that passage. Each row is processed independently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from swipewatch.functions.arrays import bind
from swipewatch.llm.columns import sanitised_text

# Thai, Lao, kana and ideographs are written without spaces, so each character counts as a word.
_UNSPACED = r"\x{0E01}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]]+|[{_UNSPACED}]"


def fingerprint(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return the selected k-grams of a text in order, as structs of word `position` and `hash`.

    Words are lowercased sequences of letters and digits. A text with fewer than `k` words is one k-gram, and one
    with fewer than `window` k-grams is one window. A text that is null or has no words has an empty fingerprint.
    """
    if not 1 <= k <= 64 or window < 1:
        raise ValueError("k must be from 1 to 64, and window at least 1")
    words = regexp_extract_all(lower(sanitised_text(text)), lit(_WORD), 0)
    kgram_hashes = _drop_incomplete_windows(
        bind(
            transform(words, lambda word: xxhash64(word)),
            lambda word_hashes: _rolling_hashes(word_hashes, k),
        ),
        k,
    )

    def winnow(hashes: Column) -> Column:
        positions = array_distinct(
            _drop_incomplete_windows(_window_min_positions(hashes, window), window)
        )
        return transform(
            positions,
            lambda pos: struct(pos.alias("position"), get(hashes, pos).alias("hash")),
        )

    return bind(kgram_hashes, winnow)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""

    def jaccard(sets: Column) -> Column:
        total_size = F.size(sets["one"]) + F.size(sets["other"])
        intersection_size = F.size(array_intersect(sets["one"], sets["other"]))
        return bind(
            intersection_size,
            lambda size: coalesce(try_divide(size, total_size - size), lit(1.0)),
        )

    hash_sets = struct(
        array_distinct(left["hash"]).alias("one"),
        array_distinct(right["hash"]).alias("other"),
    )
    return bind(hash_sets, jaccard)


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as comma-separated `position:hash` pairs, with hexadecimal hashes."""
    formatted = transform(
        entries, lambda entry: concat(entry["position"], lit(":"), F.hex(entry["hash"]))
    )
    return array_join(formatted, ",")


def compute_fingerprints(docs: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Return each row's `doc_id` and the `fingerprint` of its full text.

    Rows are independent: null and duplicate ids pass through, and a null or empty text has an empty fingerprint.
    Other columns are ignored, and empty input produces no rows.
    """
    return docs.select(
        "doc_id", fingerprint(col("text"), k, window).alias("fingerprint")
    )


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Return the cyclic polynomial hash (Cohen, 1997) of the k-gram starting at each word, zero-padding the end.

    The values match a sequential word-by-word rolling hash. SQL cannot carry state along an array, so all
    positions are computed at once, and each pass either extends the k-grams by one word or doubles their length.
    """
    if k == 1:
        return word_hashes
    prefix_len, suffix_len = (k - 1, 1) if k % 2 else (k // 2, k // 2)

    def combine_hashes(prefix: Column, suffix: Column) -> Column:
        rotated = shiftleft(prefix, suffix_len).bitwiseOR(
            shiftrightunsigned(prefix, 64 - suffix_len)
        )
        return rotated.bitwiseXOR(coalesce(suffix, lit(0)))

    return bind(
        _rolling_hashes(word_hashes, prefix_len),
        lambda prefixes: _zip_with_offset(
            prefixes, word_hashes if k % 2 else prefixes, prefix_len, combine_hashes
        ),
    )


def _window_min_positions(hashes: Column, window: int) -> Column:
    """Return the index of the rightmost minimum of the `window` hashes starting at each position."""
    if window == 1:
        return transform(hashes, lambda _, position: position)
    half = (window + 1) // 2

    def argmin(left: Column, right: Column) -> Column:
        return when(get(hashes, right) <= get(hashes, left), right).otherwise(left)

    return bind(
        _window_min_positions(hashes, half),
        lambda positions: _zip_with_offset(positions, positions, window - half, argmin),
    )


def _zip_with_offset(
    left: Column,
    right: Column,
    offset: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    return zip_with(left, F.slice(right, offset + 1, F.size(right)), combine)


def _drop_incomplete_windows(windows: Column, length: int) -> Column:
    """Drop sliding windows that extend past the end of the array, always keeping the first."""
    return bind(
        windows,
        lambda values: F.slice(
            values, 1, greatest(F.size(values) - (length - 1), lit(1))
        ),
    )
