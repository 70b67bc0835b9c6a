"""Five-stage pipeline that turns raw documents into training tokens; part of `swipewatch.llm`.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including any extra ones. Null ids and labels
pass through, text is never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from swipewatch.llm import byte_bpe, language
from swipewatch.llm.decontamination import decontaminate
from swipewatch.llm.near_duplicates import drop_near_duplicates
from swipewatch.llm.pii import redact_pii
from swipewatch.llm.tables import read_corpus
from swipewatch.sources.folders import scratch_path
from swipewatch.sources.outputs import BatchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot confidently identify.

    Null texts and texts without letters are always dropped. If there are no labels, nothing else is dropped.
    """
    return language.filter_by_language(docs, language.train(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, linked by 80% overlap of five-word shingles.

    Exact duplicate rows are deduplicated too. Texts without words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update `n_chars` for redacted texts. No rows are dropped."""
    return redact_pii(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its `doc_id`, token `ids`, `n_tokens`, and the SHA-256 of the decoded bytes.

    Null or empty text produces no token ids.
    """
    return byte_bpe.round_trip(docs).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table, with each stage reading the previous stage's persisted output.

    Results are written under `output`, or to a scratch directory. Rerunning with the same `output`
    resumes after the last fully written stage, so use a new `output` for new documents.
    """
    output_root = output or scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_table = BatchTable(spark, f"{output_root}/{name}")
        if not stage_table.batches():
            stage_table.write(stage(spark, docs, sf_dir), 0)
        docs = spark.read.parquet(stage_table.batch_folder(0).path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder of the tables documents and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="the folder of every stage's result"
    )
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("swipewatch corpus pipeline").getOrCreate(),
        args.tables,
        args.output,
    )
