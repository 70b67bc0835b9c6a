import random
import re
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest

from swipewatch.llm import jobs
from swipewatch.llm.batches import split_words
from swipewatch.llm.decontamination import (
    find_contamination,
    decontaminate,
    longest_matches,
)
from swipewatch.llm.suffix_array import SuffixArray
from tests.llm.support import edge_case_rows, make_df, random_text, read_rows
from tests.support.data import assert_same_rows, collect_rows


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_overlaps(rows, items, ngram_size):
    """Yield each document's ID, words, matched positions and benchmark item IDs by brute-force n-gram lookup."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for pos in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngram_index[tuple(tokens[pos : pos + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens, hits, item_ids = words(text), set(), set()
        for pos, size in (
            (pos, size) for size in sizes for pos in range(len(tokens) - size + 1)
        ):
            if (ngram := tuple(tokens[pos : pos + size])) in ngram_index:
                hits.update(range(pos, pos + size))
                item_ids |= ngram_index[ngram]
        yield doc_id, tokens, sorted(hits), sorted(item_ids)


def test_overlap_report_matches_brute_force(spark, corpus):
    items = read_rows(corpus, "benchmark", ("item_id", "text"))
    expected = [
        (
            doc_id,
            len(tokens),
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, tokens, hits, ids in expected_overlaps(read_rows(corpus), items, 10)
    ]
    assert_same_rows(
        jobs.benchmark_overlap(spark, corpus).drop("longest_match"), expected
    )


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_longest_matches_agree_with_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("abC", k=rng.randint(0, 40)))) for n in range(120)]
    items = [
        (n, "-".join(rng.choices("aBcccd", k=rng.randint(2, 25)))) for n in range(15)
    ]

    def find_longest(item_id, tokens):
        item_tokens = words(items[int(item_id)][1])
        pairs = ((i, j) for i in range(len(item_tokens)) for j in range(len(tokens)))
        neg_length, i, j = min(
            (-len(commonprefix([item_tokens[i:], tokens[j:]])), i, j) for i, j in pairs
        )
        return item_id, i, j, -neg_length

    expected = [
        (n, len(tokens), hits, [find_longest(i, tokens) for i in ids])
        for n, tokens, hits, ids in expected_overlaps(rows, items, 5)
    ]
    contamination_df = find_contamination(
        make_df(spark, rows), make_df(spark, items, "benchmark"), 5, block_bytes
    )
    assert_same_rows(contamination_df.collect(), expected)
    longest_by_item = {}
    for doc_id, _, _, matches in expected:
        for match in matches:
            longest_by_item[match[0]] = min(
                longest_by_item.get(match[0], (0,)), (-match[3], doc_id, *match)
            )
    assert_same_rows(
        longest_matches(contamination_df), [row[1:] for row in longest_by_item.values()]
    )


def test_very_long_benchmark_item_is_matched_in_full(spark):
    item = random_text(1, 60_000)
    result = find_contamination(
        make_df(spark, [(1, f"x y {item} z")]), make_df(spark, [(7, item)], "benchmark")
    ).first()
    assert len(result.hits) == 60_000 and [
        tuple(match) for match in result.matches
    ] == [("7", 0, 2, 60_000)]


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs_df = make_df(spark, edge_case_rows())
    clean_df = decontaminate(
        docs_df,
        make_df(
            spark,
            [(1, random_text(2, 10).title()), (2, random_text(4, 9) + " other")],
            "benchmark",
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df, [row for row in collect_rows(docs_df) if row[1] != random_text(2, 30)]
    )
    assert_same_rows(
        decontaminate(docs_df, make_df(spark, [], "benchmark")), collect_rows(docs_df)
    )


def test_suffixes_are_sorted():
    suffix_array = SuffixArray(
        split_words(
            pa.array(["a b a b a b a", "", "a a a a a a a a a", "a b a b a b a", "c"]),
            b" ",
        )
    )
    symbols = suffix_array.symbols.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
