"""Inspect a `tokenizers` JSON config to determine where text can be split safely."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from swipewatch.llm.batches import EncodedWords, cut_before_spaces, whole_texts

# Split pattern used by public vocabularies that have an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_INTO_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_BY_WORD_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def select_splitter(config: dict) -> Callable[[pa.Array], EncodedWords]:
    """Return `cut_before_spaces` if it is known to preserve the tokenizer's output, otherwise `whole_texts`."""
    first, *rest = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
    splits_words = (
        first == _SPLIT_INTO_WORDS
        or _only_maps_bytes(first)
        and first.get("use_regex", True)
    )
    is_safe = (
        splits_words
        and all(map(_only_maps_bytes, rest))
        and all(
            step in _WORD_BY_WORD_NORMALISERS
            for step in _steps(config["normalizer"], "normalizers")
        )
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
    return cut_before_spaces if is_safe else whole_texts


def token_sizes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless the tokens always reproduce the input exactly."""
    model = config["model"]
    added_tokens = config["added_tokens"]
    has_affix = model.get("end_of_word_suffix") or model.get(
        "continuing_subword_prefix"
    )
    if (
        model["type"] != "BPE"
        or has_affix
        or config["normalizer"]
        or any(token["lstrip"] for token in added_tokens)
    ):
        return None
    if (
        not _only_maps_bytes(config["pre_tokenizer"] or {})
        or sum(len(token) == 1 for token in model["vocab"]) != 256
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _only_maps_bytes(step: dict) -> bool:
    return step.get("type") == "ByteLevel" and not step["add_prefix_space"]
