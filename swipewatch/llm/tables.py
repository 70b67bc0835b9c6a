"""Readers for the corpus tables and the vocabulary files of public tokenizers."""

import base64
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`. It is expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tokenizer(file: str) -> str:
    """Return the contents of a tokenizer file. A bare filename is resolved against `$TOKENIZER_DIR`."""
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    return path.read_text(encoding="utf-8")


def read_ranked_tokens(file: str) -> list[bytes]:
    """Read a `.tiktoken` file's tokens in rank order. Ranks must be contiguous from 0, and every byte needs a token."""
    lines = (line.split() for line in read_tokenizer(file).splitlines() if line)
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    tokens = [token for _, token in ranked_tokens]
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(f"the ranks in {file} do not run from 0 without gaps")
    if len({token for token in tokens if len(token) == 1}) != 256:
        raise ValueError(f"{file} lacks a token for some byte")
    return tokens
