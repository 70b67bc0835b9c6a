"""Predefined corpus jobs, each taking a SparkSession and a directory of input tables."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from swipewatch.llm import byte_bpe, language
from swipewatch.llm.batches import sizes_to_offsets
from swipewatch.llm.chat import build_prefix_trees
from swipewatch.llm.decontamination import find_contamination
from swipewatch.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from swipewatch.llm.pii import find_pii
from swipewatch.llm.repeats import remove_repeats
from swipewatch.llm.tables import read_corpus
from swipewatch.llm.token_counts import count_tokens
from swipewatch.llm.token_files import read_tokens, write_tokens
from swipewatch.llm.winnowing import compute_fingerprints
from swipewatch.sources.folders import output_path


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus from each text, and report their positions."""
    return remove_repeats(read_corpus(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each text's byte-level BPE token ids and their decoded bytes, for auditing a vocabulary."""
    return byte_bpe.round_trip(read_corpus(spark, data_dir)).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        _sha256_of_list(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winnowing fingerprints; texts with twelve consecutive words in common share at least one."""
    return compute_fingerprints(read_corpus(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    findings = find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids = array_distinct("matches.item_id")
    return findings.select(
        "doc_id",
        "n_words",
        _count("hits").alias("n_hit"),
        _count(item_ids).alias("n_items"),
        _sha256_of_list(item_ids).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0))
        .cast("long")
        .alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with word-bigram Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    path = output_path(spark, output, "token_files")
    write_tokens(read_corpus(spark, data_dir), path)
    checksum = arrow_udf(_crc32_of_ids, "long")("ids")
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of the email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    base_kinds = ("email", "ip", "card", "phone")
    return find_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _sha256_of_list(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
        _count("spans").alias("n_spans"),
    )


def token_budget(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of `limit` tokens."""
    return count_tokens(read_corpus(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def chat_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training sequences from conversations, deduplicating shared prefixes of turns."""
    return build_prefix_trees(read_corpus(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of the corpus marked `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _count(values: Column | str) -> Column:
    return size(values).cast("long")


def _sha256_of_list(values: Column) -> Column:
    return sha2(array_join(values, ","), 256)


def _crc32_of_ids(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
    bounds = pairwise(sizes_to_offsets(id_lists.value_lengths()).tolist())
    return pa.array([zlib.crc32(ids[start:end]) for start, end in bounds], pa.int64())
