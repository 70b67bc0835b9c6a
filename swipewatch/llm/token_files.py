"""Store token ids as Parquet list columns that support selective reads during training.

A token directory contains two tables. `tokens` has one row per document; its files, sorted by name,
are shards in ascending `doc_id` order. Row groups and pages are small and indexed, so a filter on `doc_id`
reads few pages, and a query that does not select `ids` reads no token data. `shards` has one row per shard,
with its global token offset. It is written last, so a directory without it is incomplete.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from tokenizers import Tokenizer

from swipewatch.llm.batches import (
    WordCache,
    cut_before_spaces,
    lists,
    sizes_to_offsets,
    pack_binary,
    slices,
)
from swipewatch.llm.columns import cache_per_worker, sanitised_text
from swipewatch.llm.tables import read_tokenizer
from swipewatch.llm.tokenizer_json import select_splitter, token_sizes
from swipewatch.operators.hot_keys import SEGMENT, KeySplit

TOKENS_SCHEMA = "shard int, doc_id long, offset long, n_tokens long, ids array<int>"
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"

_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings for token files.

    Attributes:
        encoding: Parquet encoding of the token ids. Document ids and offsets are always delta-encoded.
        shard_docs: Target documents per shard. Exceeded when needed to cap the shard count at about 32,768.
        row_group_bytes: Size of a row group, the unit of read parallelism.
        page_bytes: Size of a page, the smallest unit that a selective read fetches.
        page_docs: Maximum documents per page. Keeps `doc_id` pages as fine-grained as `ids` pages.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_docs: int = 4096
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_docs: int = 64

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer, which always writes page indexes."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_docs,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_docs,
        }


class _ShardEncoder:
    """Encodes the sorted documents of one shard and computes their token offsets."""

    def __init__(self, tokenizer_json: str, end_id: int):
        config = json.loads(tokenizer_json)
        self._cut = select_splitter(config)
        self._end_id = end_id
        self._sizes = token_sizes(config) if self._cut is cut_before_spaces else None
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words, np.int32)

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for texts in slices(batch["text"]):
                ids, offsets = self._cache(self._cut(texts))
                ids = np.insert(ids, offsets[1:], self._end_id)
                offsets = offsets + np.arange(len(offsets))
                key_cols = {
                    name: batch[name][: len(texts)] for name in ("shard", "doc_id")
                }
                token_cols = {
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": lists(ids, offsets),
                }
                yield pa.record_batch(key_cols | token_cols)
                batch, tokens_written = batch[len(texts) :], tokens_written + len(ids)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's ids. Words the tokenizer would split anyway are joined, as one text encodes twice as fast."""
        for can_join, group in groupby(words, self._can_join):
            while chunk := list(islice(group, _WORDS_PER_CALL if can_join else 1)):
                (encoding,) = self._tokenizer.encode_batch_fast(
                    [b"".join(chunk).decode()], add_special_tokens=False
                )
                ids = np.array(encoding.ids, np.int32)
                if not can_join:
                    yield ids.tobytes()
                    continue
                word_offsets = np.searchsorted(
                    sizes_to_offsets(self._sizes[ids]),
                    sizes_to_offsets(list(map(len, chunk))),
                )
                yield from pack_binary(ids, ids.itemsize * word_offsets).to_numpy(
                    zero_copy_only=False
                )

    def _can_join(self, word: bytes) -> bool:
        return (
            self._sizes is not None
            and word[0] in b" \n"
            and not word.decode()[-1].isspace()
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each full text, append `end_id`, and write a token directory at `path`, which must not contain one.

    Texts are shuffled once and encoded once. Every row is written: a null or empty text encodes to just
    `end_id`, null document ids sort first, and rows with the same id are ordered by text. Other columns are
    ignored, and empty input produces a directory that reads back as empty.

    Args:
        docs: Materialized documents; their ids are scanned two more times to plan the shards.
        path: Output directory, accessible from all executors.
        tokenizer: A `tokenizers` JSON file. Texts are encoded without adding special tokens.
        end_id: End-of-document token id.
        layout: Parquet encoding and size settings.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer)
    get_encoder = cache_per_worker(spark, lambda: _ShardEncoder(tokenizer_json, end_id))
    texts = docs.select(col("doc_id").cast("long"), sanitised_text().alias("text"))
    split = KeySplit.plan(texts, [], ["doc_id"], layout.shard_docs)
    shards = (
        split.numbered(texts)
        .withColumnRenamed(SEGMENT, "shard")
        .repartitionById(split.segments, "shard")
    )
    tokens = shards.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: get_encoder()(batches), TOKENS_SCHEMA
    )
    tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    shard_stats = (
        spark.read.schema(TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_stats.withColumn("start", start_offset).write.parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the `shards` table of a token directory with `SHARDS_SCHEMA`."""
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`."""
    # Safe to broadcast: one row per shard, and the writer's `KeySplit` caps the shard count.
    shard_offsets = broadcast(read_shards(spark, path).select("shard", "start"))
    tokens = (
        spark.read.schema(TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .join(shard_offsets, "shard")
    )
    return tokens.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
