"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Texts are split into units, and each unit is normalised and hashed. For each digest, the first
occurrence is kept and the rest are removed. Only digests and offsets are grouped, and hot digests
are split across several tasks.

A short line may recur by chance, whereas boilerplate recurs in many documents. Each short unit's exact
corpus-wide document frequency is therefore computed, and shorter units need a higher frequency to be removed.

Line matching misses passages pasted into the middle of a line. Each text is therefore also split into
wrapped lines: short word windows whose boundaries are content-defined and independent of layout.
These windows align on the same words in every copy of a passage.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from swipewatch.llm.batches import (
    ASCII_SPACE,
    WordCache,
    encode_words,
    lists,
    sizes_to_offsets,
    to_struct_array,
    unpack_binary,
    find_word_bounds,
)
from swipewatch.llm.columns import (
    broadcast_if_small,
    with_doc_key,
    make_text_udf,
    sanitised_text,
)
from swipewatch.operators.hot_keys import KeySplit, opening, get_segment_rows
from swipewatch.sources.folders import materialize

_MAX_COPIES_PER_TASK = 4096
_UNIT_PATTERNS = {
    "line": rb"[^\r\n]+",
    "paragraph": rb"[^\r\n]+(?:\r?\n[ \t]*+[^\r\n]+)*",
}
_UNITS_SCHEMA = "array<struct<high long, low long, start int, end int, min_docs int>>"
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kept_doc_id": pa.int64(),
        "kept_start": pa.int32(),
    }
)
_REMOVAL_SCHEMA = "text string, removed array<struct<start int, end int, kept_doc_id long, kept_start int>>"
_NOT_ALPHANUMERIC = regex.compile(r"[^\p{L}\p{M}\p{N}]+")
_LINE_ENDS = re.compile(r"[\r\n]+")


def _hash_word(word: bytes) -> bytes:
    """Return an 8-byte hash of the normalised word, or zeros if it has no letter or digit."""
    normalised = _NOT_ALPHANUMERIC.sub(
        "", unicodedata.normalize("NFKC", word.decode()).casefold()
    )
    return xxhash.xxh3_64_digest(normalised.encode()) if normalised else bytes(8)


class _UnitHasher:
    """Splits each text in an Arrow array into units with 128-bit digests and code point offsets.

    A unit's `min_docs` is the minimum document frequency at which its duplicates are removed.
    """

    def __init__(self, pattern: bytes, min_words: int, wrap_words: int | None):
        self._pattern = re.compile(pattern)
        self._min_words = min_words
        self._wrap_words = wrap_words
        self._cache = WordCache(partial(map, _hash_word), np.uint64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(texts)
        content = data.tobytes()
        # These are the UTF-8 lead bytes of kana and ideographs, which are written without spaces, so each is a word.
        starts, ends = find_word_bounds(
            data, offsets, ASCII_SPACE, np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
        )
        words = encode_words(
            content.translate(None, ASCII_SPACE),
            sizes_to_offsets(ends - starts),
            np.zeros(1, np.int64),
        )
        hashes = self._cache(words)[0]
        starts = starts[hashes != 0]
        ends = ends[hashes != 0]
        hashes = hashes[hashes != 0]

        unit_spans = [
            unit.span()
            for bounds in pairwise(offsets.tolist())
            for unit in self._pattern.finditer(content, *bounds)
        ]
        spans = np.array(unit_spans, np.int64).reshape(-1, 2)
        spans = spans[np.diff(np.searchsorted(starts, spans)).ravel() > 0]
        if self._wrap_words:
            wrap_points = _find_wrap_points(
                hashes, np.searchsorted(starts, offsets), self._wrap_words
            )
            spans = np.concatenate(
                [
                    spans,
                    np.column_stack(
                        [starts[wrap_points], ends[wrap_points + self._wrap_words - 1]]
                    ),
                ]
            )
        # A line and a wrapped line covering the same word range count as one unit, not as duplicates.
        word_ranges = np.searchsorted(starts, spans)
        unique_idx = np.unique(
            word_ranges[:, 0] << 32 | word_ranges[:, 1], return_index=True
        )[1]
        spans = spans[unique_idx]
        hash_bytes = hashes.tobytes()
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(hash_bytes[low:high])
                for low, high in (8 * word_ranges[unique_idx]).tolist()
            ]
        )
        digests = np.frombuffer(digests, np.int64).reshape(-1, 2)
        word_counts = np.diff(word_ranges[unique_idx]).ravel()
        min_docs = np.where(
            word_counts == self._wrap_words, 1, np.ceil(self._min_words / word_counts)
        ).astype(np.int32)

        # Short units are never merged into runs, because their removal depends on other documents.
        should_emit = min_docs > 1
        long_idx = np.flatnonzero(min_docs == 1)
        run_start_idx, run_ends = _find_runs(
            spans[long_idx], digests[long_idx], offsets
        )
        should_emit[long_idx[run_start_idx]], spans[long_idx[run_start_idx], 1] = (
            True,
            run_ends,
        )
        spans, (high, low), min_docs = (
            spans[should_emit],
            digests[should_emit].T,
            min_docs[should_emit],
        )

        text_idx = np.searchsorted(offsets, spans[:, 0], "right") - 1
        byte_offsets = np.column_stack([offsets[text_idx], spans])
        text_start, start, end = (
            (
                byte_offsets
                - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), byte_offsets)
            )
            .astype(np.int32)
            .T
        )
        units = to_struct_array(
            high=high,
            low=low,
            start=start - text_start,
            end=end - text_start,
            min_docs=min_docs,
        )
        return lists(units, np.searchsorted(text_idx, np.arange(len(offsets))))


def _find_runs(
    spans: np.ndarray, digests: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the first unit and the end offset of each run.

    Overlapping duplicates within a text are always removed, so they form one run. Any other unit is its own run.
    """
    dedup_keys = np.column_stack(
        [digests, np.searchsorted(offsets, spans[:, 0], "right")]
    )
    order = np.argsort(digests[:, 0], kind="stable")
    is_duplicate, continues_run = np.zeros((2, len(spans)), bool)
    is_duplicate[order[1:]] = (dedup_keys[order[1:]] == dedup_keys[order[:-1]]).all(
        axis=1
    )
    continues_run[1:] = (
        is_duplicate[1:] & is_duplicate[:-1] & (spans[1:, 0] < spans[:-1, 1])
    )
    run_start_idx = np.flatnonzero(~continues_run)
    return run_start_idx, np.maximum.reduceat(spans[:, 1], run_start_idx)


def _find_wrap_points(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the word indices where wrapped lines start, selected by winnowing.

    Selects each text's first and last window, plus the lowest-hash window among every `width` consecutive ones.
    """
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    positions = np.arange(max(len(prefix_sums) - width, 0), dtype=np.uint64)
    rolling_min = (prefix_sums[width:] - prefix_sums[:-width]) >> 32 << 32 | positions
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    word_counts = np.diff(offsets)
    in_bounds = (
        np.arange(len(rolling_min)) + 2 * width - 1
        <= np.repeat(offsets[1:], word_counts)[: len(rolling_min)]
    )
    is_wrap_point = np.zeros(len(hashes), bool)
    is_wrap_point[rolling_min[in_bounds].astype(np.uint32)] = True
    is_wrap_point[offsets[:-1][word_counts >= width]] = is_wrap_point[
        offsets[1:][word_counts >= width] - width
    ] = True
    return np.flatnonzero(is_wrap_point)


def _remove_spans(text: str, duplicates: list[dict]) -> tuple[str, list[dict]]:
    """Merge the sorted duplicates into disjoint spans, and return the remaining text and the removed spans."""
    spans: list[dict] = []
    for duplicate in duplicates:
        if spans and not text[spans[-1]["end"] : duplicate["start"]].strip():
            spans[-1]["end"] = max(spans[-1]["end"], duplicate["end"])
        else:
            spans.append(duplicate)
    for span in spans:
        at_line_start = span["start"] == 0 or text[span["start"] - 1] in "\r\n"
        if at_line_start and (line_ends := _LINE_ENDS.match(text, span["end"])):
            span["end"] = line_ends.end()
        elif text.startswith(" ", span["end"]):
            span["end"] += 1
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return (
        "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ),
        spans,
    )


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, duplicates in batches:
        rows = zip(texts, duplicates, strict=True)
        results = [
            _remove_spans(text.as_py(), spans.as_py()) if spans.is_valid else (None, [])
            for text, spans in rows
        ]
        yield pa.array(
            results, pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})
        )


def _find_frequent_digests(short_units: DataFrame) -> DataFrame:
    """Materialize and return the digests of units that occur in at least `min_docs` documents."""
    digest_docs = short_units.select(
        "high", "low", "min_docs", "doc_id", "text_hash"
    ).distinct()
    doc_frequencies = digest_docs.groupBy("high", "low", "min_docs").count()
    return materialize(
        doc_frequencies.where(col("count") >= col("min_docs")).select("high", "low"),
        "widespread",
    )


def remove_repeats(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_words: int = 20,
    wrap_words: int | None = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate units within and across documents, keeping the first occurrence of each.

    Units are compared by their words after NFKC normalisation and case folding, ignoring punctuation and
    whitespace. A unit with no letter or digit is treated as blank and is never a duplicate by itself.
    Occurrences are ordered by `rank`, then `doc_id` (nulls first in both), then a hash of the text, then
    offset. Rows with the same id and text count as one document and get the same result. Text with nothing
    to remove, including null or empty text, is returned unchanged. Long texts are never truncated.
    Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Input documents. They are scanned twice, so they should be materialized.
        unit: Whether to compare lines or paragraphs separated by blank lines.
        min_words: Threshold on a unit's word count times its document frequency, to exclude chance matches.
            At 20, a 20-word line is always deduplicated, a 10-word line if it occurs in two documents,
            and a single word if it occurs in 20. At 1, all duplicates are removed.
        wrap_words: Number of words per wrapped line, or None to disable wrapping. Every duplicate passage of
            at least `2 * wrap_words` words is detected, with fewer than `wrap_words` words left at either end.
        rank: Priority expression over `docs`; the occurrence with the lowest value is kept.

    Returns:
        For each row: `doc_id`, the remaining `text`, the span count `n_removed`, `removed_chars`, and the
        `removed` spans. A span's `start` and `end` (exclusive) are code point offsets into the original text.
        Its `kept_doc_id` and `kept_start` locate the retained occurrence of the span's first unit.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    keyed_docs = with_doc_key(
        docs.select("doc_id", "text", *([] if rank is None else [rank.alias("rank")]))
    )
    make_hasher = partial(_UnitHasher, _UNIT_PATTERNS[unit], min_words, wrap_words)
    unit_columns = inline_outer(
        make_text_udf(docs.sparkSession, make_hasher, _UNITS_SCHEMA)("text")
    )
    ranked_docs = keyed_docs.select(
        *([] if rank is None else ["row.rank"]), "key.*", "text"
    )
    order_columns = [*ranked_docs.columns[:-1], "start"]
    units = materialize(
        ranked_docs.select(*order_columns[:-1], unit_columns).where(
            col("start").isNotNull()
        ),
        "units",
    )

    location = struct("doc_id", "text_hash", "start")
    by_digest = KeySplit.plan(
        units,
        ["high", "low"],
        order_columns,
        min(get_segment_rows(units), _MAX_COPIES_PER_TASK),
    )
    short_units = units.where("min_docs > 1")
    boilerplate = by_digest.join(
        short_units, broadcast_if_small(_find_frequent_digests(short_units))
    )
    occurrences = by_digest.running(
        units.where("min_docs = 1").unionByName(boilerplate), kept=opening(location)
    )
    first_occurrence = col("kept.doc_id").alias("kept_doc_id"), col("kept.start").alias(
        "kept_start"
    )
    duplicates = (
        occurrences.where(col("kept") != location)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(
            sort_array(collect_set(struct("start", "end", *first_occurrence))).alias(
                "repeats"
            )
        )
    )

    removal_result = arrow_udf(_remove_spans_in_batches, _REMOVAL_SCHEMA)(
        when(col("repeats").isNotNull(), sanitised_text("row.text")), "repeats"
    )
    removed_spans = col("cut.removed")
    removed_chars = aggregate(
        removed_spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return (
        keyed_docs.drop("text")
        .join(duplicates, "key", "left")
        .select("row", removal_result.alias("cut"))
        .select(
            "row.doc_id",
            coalesce("cut.text", "row.text").alias("text"),
            size(removed_spans).cast("long").alias("n_removed"),
            removed_chars.alias("removed_chars"),
            removed_spans,
        )
    )
