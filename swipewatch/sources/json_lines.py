"""Folders of JSON Lines files, read as plain text so that malformed lines are not lost."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    translate,
    url_decode,
    xxhash64,
)

from swipewatch.operators.hot_keys import KeySplit, running_count
from swipewatch.sources.folders import Folder, materialize


class HiddenFileError(ValueError):
    """Raised when a folder contains data in hidden paths that Spark's readers would skip."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under `path` as `file_name` (relative path), `line_no` (1-based) and `line_text`.

    Lines end with LF or CRLF. Large files are read and numbered in parallel. Files in different
    subfolders with the same name and content are treated as duplicates, and only the one whose
    path sorts first is returned.

    Raises:
        HiddenFileError: A non-empty file or subfolder has a name that starts with `_` or `.`.
    """
    folder = Folder(spark, path)
    _check_no_hidden_files(folder)
    text = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(path)
    escaped_name = regexp_replace(
        "_metadata.file_path", f"^[^:]+:(//[^/]*)?(/[^/]+){{0,{folder.depth()}}}/", ""
    )
    lines = materialize(
        text.select(
            url_decode(replace(escaped_name, lit("+"), lit("%2B"))).alias("file_name"),
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
            "value",
        ),
        "lines",
    )
    split = KeySplit.plan(lines, ["file_name"], ["file_block_start", "read_order"])
    numbered = split.running(lines, line_no=running_count())

    checksum = array(
        *(bit_xor(xxhash64(lit(seed), "line_no", "value")) for seed in range(2))
    ).alias("content")
    grouped = (
        numbered.groupBy("file_name")
        .agg(checksum)
        .groupBy(substring_index("file_name", "/", -1), "content")
    )
    unique_files = grouped.agg(F.min("file_name").alias("file_name")).select(
        "file_name"
    )
    raw = col("value").cast("binary")
    line = raw.substr(
        lit(1), length(raw) - col("value").endswith("\r").cast("int")
    ).cast("string")
    return split.join(numbered, unique_files).select(
        "file_name", "line_no", line.alias("line_text")
    )


def _check_no_hidden_files(folder: Folder) -> None:
    for depth in count():
        if hidden := [
            entry.path for entry in folder.glob("*/" * depth + "[_.]*") if entry.size()
        ]:
            raise HiddenFileError(
                f"Spark would skip {', '.join(hidden[:3])}; rename or move such files"
            )
        if not any(folder.glob("*/" * (depth + 1) + "*")):
            return


def to_single_line(json_text: Column | str) -> Column:
    """Replace line breaks in JSON text with spaces. This is safe because JSON allows them only as whitespace."""
    return translate(json_text, "\r\n", "  ").alias("value")
