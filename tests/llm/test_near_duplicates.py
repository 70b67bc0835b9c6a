import random
from collections import defaultdict
from itertools import combinations

import pytest

from swipewatch.llm import jobs
from swipewatch.llm.hamming import (
    CHUNK_BYTES,
    GUARANTEED_DISTANCE,
    SIGNATURE_BYTES,
    find_candidate_buckets,
)
from swipewatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from swipewatch.operators.hot_keys import SEGMENT_ROWS_SETTING
from tests.llm.support import edge_case_rows, make_df, random_text, read_rows
from tests.support.data import assert_same_rows, collect_rows


def expected_groups(rows, width):
    """Return the expected group assignments using exact Jaccard similarity over all pairs of shingle sets."""
    tokenised = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, min(len(words), 1)))
        }
        for words in tokenised
    ]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 0.79 < len(right) / len(left) < 1.26 and groups[i] != groups[j]:
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                groups = [
                    groups[i] if group == groups[j] else group for group in groups
                ]
    ids_by_group = defaultdict(list)
    for group, (doc_id, _) in zip(groups, rows, strict=True):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids_by_group[group], default=None) for group in groups]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def mutate_text(text, n_changes, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"x{rng.randrange(3)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, corpus):
    assert_same_rows(
        jobs.near_duplicate_groups(spark, corpus), expected_groups(read_rows(corpus), 2)
    )


def test_tiling_preserves_edges_in_dense_cluster_near_threshold(spark, setting):
    setting(SEGMENT_ROWS_SETTING, 60)
    rng = random.Random(1)
    base_text = random_text(1, 120)
    chain_words = random_text(2, 400).split()
    texts = [mutate_text(base_text, rng.randint(2, 9), rng) for _ in range(250)] + [
        random_text(3, 50)
    ] * 150
    texts += [" ".join(chain_words[pos : pos + 91]) for pos in range(0, 300, 10)]
    texts += [" ".join(random_text(4, 200).split()[pos : pos + 91]) for pos in (0, 11)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = expected_groups(rows, 2)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert_same_rows(
        find_near_duplicates(make_df(spark, rows), SimilarityConfig(2, tile_docs=16)),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = random_text(9, 200)
    docs_df = make_df(
        spark, [*edge_case_rows(), (70, f"{text} more"), (71, text), (None, text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, {row for row in collect_rows(docs_df) if row[1] != text}
    )


def test_hamming_join_finds_every_pair_within_the_guaranteed_distance(spark):
    rng, rows = random.Random(4), []
    chunk_starts = range(0, SIGNATURE_BYTES, CHUNK_BYTES)
    for pair in range(150):
        original = bytearray(rng.randbytes(SIGNATURE_BYTES))
        mutated = original.copy()
        # Worst case: two mismatched bytes in every chunk except one.
        error_positions = [
            start + pos
            for start in chunk_starts
            for pos in rng.sample(range(CHUNK_BYTES), 2)
        ]
        for pos in (
            rng.sample(error_positions, GUARANTEED_DISTANCE)
            if pair < 100
            else range(CHUNK_BYTES, SIGNATURE_BYTES)
        ):
            mutated[pos] ^= rng.randint(1, 255)
        for node, signature in ((2 * pair, original), (2 * pair + 1, mutated)):
            rows.append(
                (
                    node,
                    [
                        int.from_bytes(signature[start : start + CHUNK_BYTES])
                        for start in chunk_starts
                    ],
                )
            )
    buckets = defaultdict(list)
    for bucket, node in collect_rows(
        find_candidate_buckets(
            spark.createDataFrame(rows, "node long, signature array<long>")
        )
    ):
        buckets[bucket].append(node)
    assert sorted(map(sorted, buckets.values())) == [
        [2 * pair, 2 * pair + 1] for pair in range(100)
    ]


def test_rejects_threshold_unsupported_by_index():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=50)
