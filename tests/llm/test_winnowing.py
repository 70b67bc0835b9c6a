import random

import pytest
import xxhash
from pyspark.sql.functions import col, size

from swipewatch.llm.tables import read_corpus
from swipewatch.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    compute_fingerprints,
    jaccard_similarity,
)
from tests.llm.support import make_df, random_text, read_rows
from tests.support.data import assert_same_rows


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def winnow(text, k, window):
    """Compute rolling k-gram hashes sequentially and select the rightmost minimum in each window."""
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42) for word in text.split()
    ]
    rolling_hash = 0
    kgram_hashes = []
    word_hashes += [0] * (k - len(word_hashes) if word_hashes else 0)
    for pos, word_hash in enumerate(word_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ word_hash
            ^ (rotate_left(word_hashes[pos - k], k) if pos >= k else 0)
        )
        if pos >= k - 1:
            kgram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    starts = range(max(len(kgram_hashes) - window + 1, min(len(kgram_hashes), 1)))
    min_positions = {
        min(
            range(pos, min(pos + window, len(kgram_hashes))),
            key=lambda i: (kgram_hashes[i], -i),
        )
        for pos in starts
    }
    return [(pos, kgram_hashes[pos]) for pos in sorted(min_positions)]


@pytest.mark.parametrize(("k", "window"), [(5, 8), (1, 1), (2, 3), (7, 5)])
def test_fingerprints_match_sequential_winnowing(spark, k, window):
    rng = random.Random(k)
    rows = [(n, " ".join(rng.choices("abc"[: 1 + n % 3], k=n))) for n in range(60)] + [
        (99, random_text(1, 3000))
    ]
    actual = [
        tuple(row)
        for row in compute_fingerprints(make_df(spark, rows), k, window).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, winnow(text, k, window)) for doc_id, text in rows]
    )


def test_shared_twelve_word_passage_yields_common_hash_at_aligned_position(spark):
    rows = [
        (
            n,
            f"{random_text(100 + n, n + 1)}, {random_text(n // 2, 12)}. {random_text(200 + n, 20)}",
        )
        for n in range(80)
    ]
    fingerprints = {
        row.doc_id: row.fingerprint
        for row in compute_fingerprints(make_df(spark, rows)).collect()
    }
    for n in range(0, 80, 2):
        assert {(pos + 1, value) for pos, value in fingerprints[n]} & set(
            map(tuple, fingerprints[n + 1])
        )


def test_fingerprint_jaccard_similarity_and_equality(spark):
    text = random_text(1, 400)
    cjk_text = "".join(chr(0x4E00 + n) for n in range(400))
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (None, "?!"),
        (text, ""),
        (text, random_text(2, 400)),
    ]
    pairs += [
        (text, f"{random_text(1, 300)} {random_text(2, 100)}"),
        (cjk_text, cjk_text[:240]),
    ]
    left = fingerprint(col("a"))
    right = fingerprint(col("b"))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    comparison_df = pairs_df.select(
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    scores, equality_flags = zip(*comparison_df.collect(), strict=True)
    assert scores[:4] == (1, 1, 0, 0) and all(
        0.45 < score < 0.75 for score in scores[4:]
    )
    assert equality_flags == (True, True, False, False, False, False)


def test_every_row_is_fingerprinted_without_python_udf_or_shuffle(spark, corpus):
    result_df = compute_fingerprints(read_corpus(spark, corpus))
    expected = [
        (doc_id, any(map(str.isalnum, text or "")))
        for doc_id, text in read_rows(corpus)
    ]
    assert_same_rows(result_df.select("doc_id", size("fingerprint") > 0), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
