"""Near-duplicate document detection using b-bit MinHash signatures and a multi-index Hamming join.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. The Hamming join groups nodes with similar signatures into candidate buckets.
3. Every member of a bucket is compared with its first member. This connects a cluster of near-duplicates
   of any size in linear time.
4. Members still outside their bucket's largest component are compared with the whole bucket, so that no
   edge is missed. Only this step is quadratic, in documents that resemble many others without matching them.

Comparisons are exact and run on tiles of bounded size. Each tile returns a spanning forest instead of all pairs.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import comb

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from swipewatch.llm.columns import broadcast_if_small, with_doc_key, make_text_udf
from swipewatch.llm.hamming import SIGNATURE_BYTES, find_candidate_buckets
from swipewatch.llm.shingles import (
    SKETCH_SCHEMA,
    SKETCH_BYTES,
    verify_candidate_pairs,
    sketch,
)
from swipewatch.operators.graph import connected_components
from swipewatch.operators.hot_keys import KeySplit
from swipewatch.operators.ranking import first_per_key
from swipewatch.sources.folders import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    The join is guaranteed to find a pair whose signatures differ in at most 35 of their 126 values, and
    finds most others. The overall false negative rate is 2e-7 at exactly 80 percent similarity and 1e-10
    at 85 percent. Thresholds below 80 would need a finer index and are rejected.

    Attributes:
        shingle_words: Number of words per shingle. Words are split on ASCII whitespace, with A-Z lowercased.
            A text with fewer words is a single shingle.
        percent: Minimum Jaccard similarity of the two shingle sets, as a percentage.
        tile_docs: Approximate maximum number of documents on one side of a tile; each 4 KB of text counts
            as one document. Does not affect which buckets are resolved.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_docs: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 80 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 80 to 100"
            )

    @property
    def max_distance(self) -> int:
        """The signature distance that a near-duplicate pair exceeds with probability below 1e-9."""
        n, p = SIGNATURE_BYTES, 1 - self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(k for k, probability in enumerate(cdf) if probability > 1 - 1e-9)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Null texts and texts without words match nothing. Each row is matched on its own text, regardless of
    id, and duplicate rows get the same result. Texts are never truncated. Other columns are ignored, and
    an empty input returns no rows. `docs` should be materialized because it is read twice.

    Returns:
        `doc_id`; `n_shingles`; `component_id`, the smallest id in the component, null only if all its ids
        are null; and `kept`, whether the row's id equals its `component_id`.
    """
    component_id = coalesce("keeper.doc_id", "key.doc_id")
    is_kept = component_id.eqNullSafe(col("key.doc_id")).alias("kept")
    return _assign_components(docs, config).select(
        "key.doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `find_near_duplicates` component, preserving all columns."""
    duplicates = _assign_components(docs, config).where(col("rows") > 1)
    is_canonical = (col("key") == col("keeper")).alias("stays")
    keep_flags = materialize(
        duplicates.select("key", is_canonical).distinct(), "verdicts"
    )
    flagged_docs = (
        with_doc_key(docs)
        .select("key", "row")
        .join(broadcast_if_small(keep_flags), "key", "left")
    )
    canonical_docs = first_per_key(
        flagged_docs.where("stays"), ["key"], [xxhash64(to_json("row"))]
    )
    return (
        flagged_docs.where(col("stays").isNull()).union(canonical_docs).select("row.*")
    )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its component's canonical key (`keeper`) and size (`rows`).

    Rows without words have no component.
    """
    keyed_docs = with_doc_key(docs)
    sketch_fn = partial(sketch, width=config.shingle_words)
    sketch_udf = make_text_udf(
        docs.sparkSession, lambda: sketch_fn, SKETCH_SCHEMA, SKETCH_BYTES
    )
    weight = ceil(octet_length("text") / 4096).alias("weight")
    sketches = keyed_docs.select(
        "key", weight, sketch_udf("text").alias("sketch")
    ).select("key", "weight", "sketch.*")
    sketches = materialize(sketches, "sketches")

    shingle_sets = (
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", "signature")
        .agg(
            _min_doc_key().alias("key"),
            count("*").alias("rows"),
            F.max("weight").alias("weight"),
        )
    )
    nodes = materialize(
        shingle_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members = materialize(
        find_candidate_buckets(nodes.select("node", "signature"), config.max_distance),
        "members",
    )

    candidates = materialize(
        nodes.join(members, "node", "left_semi").select("node", "key", "weight"),
        "candidates",
    )
    texts = keyed_docs.join(broadcast_if_small(candidates), "key").select(
        "node", "weight", "text"
    )
    leaders = _ComponentResolver(
        members,
        materialize(first_per_key(texts, ["node"], ["weight"]), "texts"),
        config,
    ).leaders()

    labelled_nodes = materialize(
        _with_leader(nodes, leaders).select("digest", "key", "rows", "leader"), "led"
    )
    components = labelled_nodes.groupBy("leader").agg(
        _min_doc_key().alias("keeper"), F.sum("rows").alias("rows")
    )
    by_digest = _salted_left_join(
        labelled_nodes.select("digest", "leader"),
        components,
        "leader",
        "digest",
        config,
    )
    doc_digests = sketches.select("key", "key.doc_id", "n_shingles", "digest")
    return _salted_left_join(doc_digests, by_digest, "digest", "doc_id", config)


def _salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt: str, config: SimilarityConfig
) -> DataFrame:
    """Left join to a lookup with one row per key, salting hot keys to cap their rows per task at the tile size."""
    return KeySplit.plan(df, [key], [salt], config.tile_docs).join(
        df, lookup_df, "left"
    )


def _with_leader(df: DataFrame, leaders: DataFrame) -> DataFrame:
    return df.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )


def _min_doc_key() -> Column:
    return min_by("key", struct(col("key.doc_id").isNull(), "key"))


class _ComponentResolver:
    """Finds connected components among materialized bucket `members`, given each node's `text` and `weight`."""

    def __init__(self, members: DataFrame, texts: DataFrame, config: SimilarityConfig):
        self._members = members
        self._texts = texts
        self._likeness = config
        self._by_bucket = KeySplit.plan(members, ["bucket"], ["node"])

    def leaders(self) -> DataFrame:
        """Return each connected `node` with a `leader` label that uniquely identifies its component."""
        first_members = self._members.groupBy("bucket").agg(F.min("node").alias("node"))
        edges = self._compare(first_members.withColumn("block", col("node")))
        leaders = connected_components(edges)

        labelled = _with_leader(self._members, leaders)
        component_sizes = labelled.groupBy("bucket", "leader").count()
        largest_components = component_sizes.groupBy("bucket").agg(
            F.max(struct("count", "leader")).alias("main")
        )
        # Unmatched nodes near the same component share a block, since their candidates largely overlap.
        unmatched_nodes = (
            self._by_bucket.join(labelled, largest_components)
            .where(col("leader") != col("main.leader"))
            .groupBy("node")
            .agg(
                F.max("main")["leader"].alias("block"),
                collect_list("bucket").alias("buckets"),
            )
        )
        block_id = xxhash64("block", "part").alias("block")
        anchors = self._dealt(unmatched_nodes).select(
            explode("buckets").alias("bucket"), "node", block_id
        )
        return connected_components(
            leaders.union(self._compare(materialize(anchors, "hosts")))
        )

    def _compare(self, anchors: DataFrame) -> DataFrame:
        """Compare each `block` of anchor nodes with all members of their buckets and return the verified edges."""
        blocks = anchors.groupBy("bucket").agg(collect_set("block").alias("blocks"))
        by_node = self._by_bucket.join(self._members, blocks).groupBy("node")
        by_node = by_node.agg(
            array_distinct(flatten(collect_set("blocks"))).alias("blocks")
        )
        candidates = self._dealt(
            by_node.select("node", explode("blocks").alias("block"))
        ).select("block", "part", "node")
        anchors_by_block = anchors.groupBy("block").agg(
            collect_set("node").alias("nodes")
        )
        anchors_by_tile = (
            candidates.select("block", "part")
            .distinct()
            .join(anchors_by_block, "block")
        )
        anchor_rows = anchors_by_tile.select(
            "block", "part", explode("nodes"), lit(True)
        )
        tile_rows = candidates.withColumn("is_host", lit(False)).union(anchor_rows)
        shingle_words = self._likeness.shingle_words
        threshold = self._likeness.percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            return verify_candidate_pairs(tile, shingle_words, threshold)

        tiles = tile_rows.join(self._texts.select("node", "text"), "node").groupBy(
            "block", "part"
        )
        return tiles.applyInArrow(verify_tile, "one long, other long")

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Add a `part` column that hash-partitions each `block` by `node`, sizing each part as one side of a tile."""
        weighted = materialize(
            df.join(self._texts.select("node", "weight"), "node"), "weighed"
        )
        part_counts = weighted.groupBy("block").agg(
            ceil(F.sum("weight") / self._likeness.tile_docs).alias("parts")
        )
        with_part_counts = _salted_left_join(
            weighted, part_counts, "block", "node", self._likeness
        )
        return with_part_counts.withColumn("part", pmod(xxhash64("node"), "parts"))
