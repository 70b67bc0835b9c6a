"""Helpers for building small corpora. All texts, addresses and numbers in the corpus tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.llm.tables import SCHEMAS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row start end rank ids hits matches found spans known verdict score node bucket digest weight shard offset"
    " kept repeats stays fingerprint n_tokens n_words path turns _segment _rank held_out component_id a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "It's 12,345.6 o'clock;  they'll   SEE\r\n\r\n  it\u00a0 \u2003 soon \x1c \x85 ! ",
    "Cafe\u0301 café İstanbul ΟΔΟΣ ﬁn \u0301x ß è a",
    "日本語の文章。\u3000 \U0001f600\U0001f680 \ufeff\x00\ufffd ▁a <unk> \U000323b0z",
    "before<|endoftext|>after  <|startoftext|>  <|ENDOFTEXT|>",
    "12345 !!! ???",
    "a" * 20_000,
    "ab " * 100_000,
]


def random_text(seed, num_words, width=None):
    """Generate `num_words` random words, with `width` words per line if given."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + (width or num_words)])
        for start in range(0, num_words, width or num_words)
    )


def edge_case_rows():
    """Return (doc_id, text) rows with edge-case texts, a duplicate row, an id with two texts, and two null ids."""
    duplicate_id_rows = [
        (50, random_text(1, 30)),
        (50, random_text(1, 30)),
        (51, random_text(2, 30)),
        (51, random_text(3, 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (None, random_text(4, 30)),
        (None, None),
    ]


def table(name, rows):
    """Build an Arrow table with the declared schema from tuples, filling omitted columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table_with_conflicting_columns(name, rows):
    """Like `table`, with all `CONFLICTING_COLUMNS` added."""
    result = table(name, rows)
    for column in CONFLICTING_COLUMNS:
        result = result.append_column(
            column, pa.array([column] * len(result), pa.string())
        )
    return result


def make_df(spark, rows, name="documents"):
    """Return the result of `table_with_conflicting_columns` as a DataFrame."""
    return spark.createDataFrame(table_with_conflicting_columns(name, rows)).coalesce(2)


def write_tables(path, **rows_by_table):
    """Write every corpus table as Parquet and return the folder path. Tables not given are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table_with_conflicting_columns(name, rows_by_table.get(name, [])),
            Path(path) / f"{name}.parquet",
        )
    return str(path)


def read_rows(tables_dir, name="documents", columns=("doc_id", "text")):
    """Read the given columns of a table in `tables_dir` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{tables_dir}/{name}.parquet")
        .select(columns)
        .to_pylist()
    ]
