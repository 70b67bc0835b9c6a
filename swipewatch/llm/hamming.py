"""A multi-index Hamming self-join of byte signatures (Norouzi, Punjani and Fleet, 2012).

A signature is `CHUNKS` longs of `CHUNK_BYTES` bytes each, and the distance between two signatures is the
number of bytes in which they differ. At a distance below twice the number of chunks, the pigeonhole
principle guarantees a chunk with at most one mismatch. Each chunk is therefore indexed once per byte
position, with that byte masked out, so that such signatures share a join key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    get,
    lit,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from swipewatch.operators.hot_keys import KeySplit

CHUNKS = 18
CHUNK_BYTES = 7
SIGNATURE_BYTES = CHUNKS * CHUNK_BYTES
GUARANTEED_DISTANCE = 2 * CHUNKS - 1

_MAX_SCREENED_BUCKET = 64
_LOW_BITS = int("7F" * CHUNK_BYTES, 16)
_HIGH_BITS = int("80" * CHUNK_BYTES, 16)


def distance(left: Column, right: Column) -> Column:
    """Return the bytewise Hamming distance between two signatures."""

    def add_nonzero_bytes(acc: Column, bits: Column) -> Column:
        return acc + bit_count(
            (bits.bitwiseAND(_LOW_BITS) + _LOW_BITS)
            .bitwiseOR(bits)
            .bitwiseAND(_HIGH_BITS)
        )

    return aggregate(
        zip_with(left, right, lambda a, b: a.bitwiseXOR(b)), lit(0), add_nonzero_bytes
    )


def find_candidate_buckets(
    signatures: DataFrame, max_distance: int = GUARANTEED_DISTANCE
) -> DataFrame:
    """Return join candidates as (`bucket`, `node`) rows, so a group of n nodes needs n rows instead of n squared.

    Any two nodes within both `GUARANTEED_DISTANCE` and `max_distance` share a bucket. So do more distant
    pairs, up to `max_distance`, that have a chunk with at most one mismatch. In small buckets, members
    with no neighbour within `max_distance` are dropped; large buckets are returned unfiltered.

    Args:
        signatures: Materialized DataFrame with a unique long `node` and its `signature`.
        max_distance: Maximum Hamming distance for a pair to count as a candidate.
    """
    probes = signatures.withColumn(
        "byte", explode(sequence(lit(0), lit(SIGNATURE_BYTES - 1)))
    )
    byte = col("byte")
    mask = call_function("shiftleft", lit(0xFF).cast("long"), 8 * (byte % CHUNK_BYTES))
    masked = get("signature", (byte / CHUNK_BYTES).cast("int")).bitwiseAND(
        bitwise_not(mask)
    )
    keys = probes.select(
        shiftleft(byte.cast("long"), 8 * CHUNK_BYTES).bitwiseOR(masked).alias("bucket"),
        "node",
    )

    split = KeySplit.plan(keys, ["bucket"], ["node"])
    bucket_size = count("*").over(Window.partitionBy(*split.lane))
    if split.has_cuts:
        bucket_size = when(split.is_hot, _MAX_SCREENED_BUCKET + 1).otherwise(
            bucket_size
        )
    collisions = (
        split.numbered(keys)
        .select("bucket", "node", bucket_size.alias("size"))
        .where(col("size") > 1)
    )

    # Salt large buckets by node so that no collected list exceeds the small-bucket limit.
    salt = when(col("size") > _MAX_SCREENED_BUCKET, col("node")).alias("alone")
    grouped = collisions.join(signatures, "node").groupBy("bucket", salt)
    members = col("members")

    def are_neighbours(left: Column, right: Column) -> Column:
        return (left.node != right.node) & (
            distance(left.signature, right.signature) <= max_distance
        )

    matched_members = F.filter(
        members, lambda left: exists(members, lambda right: are_neighbours(left, right))
    )
    is_small = col("alone").isNull()
    filtered = grouped.agg(
        collect_list(struct("node", "signature")).alias("members")
    ).withColumn(
        "nodes",
        when(is_small, sort_array(matched_members["node"])).otherwise(members["node"]),
    )
    # Similar signatures collide on many keys. Using a hash of the members as the id deduplicates those buckets.
    bucket_id = when(is_small, xxhash64("nodes")).otherwise(col("bucket"))
    buckets = filtered.select(bucket_id.alias("bucket"), "nodes").distinct()
    return buckets.select("bucket", explode_outer("nodes").alias("node")).where(
        col("node").isNotNull()
    )
