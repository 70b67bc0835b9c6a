"""Exact BPE token counts without generating token ids.

Each pre-token starts as a linked list of symbols. The lowest-ranked adjacent pair is popped from a heap and
merged until no mergeable pair remains. The count is the number of initial symbols minus the number of merges.
"""

import json
import re
import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from swipewatch.llm.batches import WordCache, sum_per_text
from swipewatch.llm.columns import make_text_udf, sanitised_text
from swipewatch.llm.tables import read_tokenizer
from swipewatch.llm.tokenizer_json import select_splitter

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_merges(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Count the BPE merges in `symbols`, applied lowest rank first and leftmost on ties. Mutates `symbols` in place."""
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(symbols))
        if pair in ranks
    ]
    heapify(heap)
    # A single sentinel terminates both ends of the linked list, since it is also at index -1.
    symbols.append(None)
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], None
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[left]] = left
        n_merges += 1
        for first, second in ((prev_idx[left], left), (left, next_idx[left])):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heappush(heap, (rank, first))
    return n_merges


class _TokenCounter:
    """Counts tokens per text in an Arrow array. Uses `tokenizers` only for normalisation and pre-tokenisation."""

    def __init__(self, config: dict):
        model = config["model"]
        pairs = (
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol) in (1, 1 + len(self._word_end))
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normaliser = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._cut = select_splitter(config)
        self._cache = WordCache(
            lambda words: (struct.pack("i", self._count(w.decode())) for w in words),
            np.int32,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(sum_per_text(*self._cache(self._cut(texts)), np.int64))

    def _count(self, text: str) -> int:
        parts = self._added.split(text)
        n_tokens = len(parts) - 1
        for part in parts:
            normalised = (
                part
                if self._normaliser is None
                else self._normaliser.normalize_str(part)
            )
            for word, _ in self._splitter.pre_tokenize_str(normalised):
                symbols = [
                    symbol
                    for symbol in (*word[:-1], word[-1] + self._word_end)
                    if symbol in self._alphabet
                ]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


def count_tokens(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Return each row's `doc_id` with the UTF-8 size (`n_bytes`) and token count (`n_tokens`) of its full text.

    BOS and EOS tokens are not added; a special token appearing in the text counts as one token. Rows are
    processed independently: null and duplicate ids pass through, and null or empty text counts as zero.
    Other columns are ignored, and empty input returns no rows.

    Args:
        docs: Input documents.
        tokenizer: JSON file of a plain BPE tokenizer. Other tokenizers are rejected to avoid incorrect counts.
    """
    config_json = read_tokenizer(tokenizer)
    _check_supported(json.loads(config_json), tokenizer)
    count_udf = make_text_udf(
        docs.sparkSession, lambda: _TokenCounter(json.loads(config_json)), "long"
    )
    text = sanitised_text()
    return docs.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )


def _check_supported(config: dict, name: str) -> None:
    if config["model"]["type"] != "BPE" or not config["pre_tokenizer"]:
        raise ValueError(f"{name} is not a BPE tokenizer with a pre-tokenizer")
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"{name} uses options that cannot be counted: {', '.join(unsupported)}"
        )
