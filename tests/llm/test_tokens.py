import json
import random
import struct
import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipewatch.llm import byte_bpe, jobs
from swipewatch.llm.batches import WordCache, cut_before_spaces, slices
from swipewatch.llm.tables import MULTILINGUAL_RANKS, read_ranked_tokens, read_tokenizer
from swipewatch.llm.token_counts import count_merges, count_tokens
from swipewatch.llm.token_files import (
    TokenFileLayout,
    read_shards,
    read_tokens,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_df,
    random_text,
    read_rows,
)
from tests.support.data import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r'sdtAz09.!é\u00a0\u0085\u2028\u3000\u0301\x1f世",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def fuzzed_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)]


@pytest.fixture(scope="module")
def by_ranks():
    ranks = {
        token: rank for rank, token in enumerate(read_ranked_tokens(MULTILINGUAL_RANKS))
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.BpeCodec(
        byte_bpe.serialise_model(read_ranked_tokens(MULTILINGUAL_RANKS))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_codec_matches_tiktoken_and_round_trips(codec, by_ranks, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [by_ranks.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_codec_matches_tiktoken_on_vocabulary_and_fuzzed_texts(codec, by_ranks):
    texts = [
        token.decode(errors="ignore")
        for token in read_ranked_tokens(MULTILINGUAL_RANKS)
    ] + fuzzed_texts()
    assert codec.encode(pa.array(texts)).to_pylist() == [
        by_ranks.encode_ordinary(text) for text in texts
    ]


def test_round_trip_digests(spark, corpus, by_ranks):
    def build_expected_row(doc_id, text):
        ids = by_ranks.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    assert_same_rows(
        jobs.bpe_round_trip(spark, corpus),
        [build_expected_row(i, text or "") for i, text in read_rows(corpus)],
    )


def test_decode_runs_as_standalone_step(spark):
    rows = edge_case_rows()
    encoded_df = byte_bpe.encode(make_df(spark, rows)).union(
        spark.sql("values (98, null), (99, array(null, 64))")
    )
    expected = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(byte_bpe.decode(encoded_df), [*expected, (98, b""), (99, b"a")])


def test_token_budget_matches_huggingface(spark, corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    counts = [
        (i, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for i, text in read_rows(corpus)
    ]
    assert_same_rows(
        jobs.token_budget(spark, corpus), [(*row, row[2] > 2048) for row in counts]
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "prefix space"]
)
def test_token_counts_match_huggingface_on_edge_case_texts(spark, tmp_path, name):
    if name == "prefix space":
        config = json.loads(read_tokenizer("byte_bpe_50k.json"))
        name = str(tmp_path / "spaced.json")
        config["pre_tokenizer"]["add_prefix_space"] = True
        Path(name).write_text(json.dumps(config))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    rows = list(enumerate(fuzzed_texts() + EDGE_CASE_TEXTS[1:-1]))
    counts_df = count_tokens(make_df(spark, rows), name).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df, [(doc_id, len(tokenizer.encode(text))) for doc_id, text in rows]
    )


def test_bpe_merges_by_lowest_rank_then_leftmost_position():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_count_tokens_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(read_tokenizer("byte_bpe_50k.json"))
    config["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="ignore_merges"):
        count_tokens(make_df(spark, []), str(tmp_path / "other.json"))


def test_token_files_read_back_in_id_order(spark, corpus):
    tokenizer = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    start = 0
    expected = []
    for doc_id, text in sorted(
        read_rows(corpus),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(jobs.token_file_index(spark, corpus), expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_match_huggingface_on_fuzzed_texts(spark, tmp_path, name):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    rows = list(enumerate(fuzzed_texts()))
    write_tokens(make_df(spark, rows), str(tmp_path), name, end_id=7)
    expected = [(doc_id, [*tokenizer.encode(text).ids, 7]) for doc_id, text in rows]
    assert_same_rows(
        read_tokens(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_file_parquet_layout(spark, tmp_path, encoding, stored_as):
    rows = [(7 * n % 600 - 50, random_text(n, 150)) for n in range(600)]
    layout = TokenFileLayout(
        encoding,
        shard_docs=150,
        row_group_bytes=32 << 10,
        page_bytes=4 << 10,
        page_docs=8,
    )
    write_tokens(make_df(spark, rows), str(tmp_path), layout=layout)

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert len(files) > 2 and max(file.num_row_groups for file in files) > 1
    assert [
        i for file in files for i in file.read(["doc_id"])[0].to_pylist()
    ] == sorted(i for i, _ in rows)
    ids_metadata = files[0].metadata.row_group(0).column(4)
    assert (
        stored_as in ids_metadata.encodings
        and ids_metadata.has_offset_index
        and ids_metadata.has_column_index
    )

    tokens_df = read_tokens(spark, str(tmp_path))
    doc_spans = sorted(collect_rows(tokens_df.select("doc_id", "start", "n_tokens")))
    assert [start for _, start, _ in doc_spans] == [
        0,
        *(start + size for _, start, size in doc_spans[:-1]),
    ]
    assert sum(
        row.n_docs for row in read_shards(spark, str(tmp_path)).collect()
    ) == len(rows)
    plan = (
        tokens_df.where("doc_id = 7")
        .select("start")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,7)" in plan and "ids" not in plan


def test_full_word_cache_retains_only_earliest_entries():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or words, "uint8", max_bytes=50
    )
    for text in ("a b", "a b", "c d e f", "a b"):
        assert cache(cut_before_spaces(pa.array([text])))[0].tobytes() == text.encode()
    assert cache_misses == [b"a", b" b", b"c", b" d", b" e", b" f", b" b"]


def test_slices_do_not_split_texts():
    texts = pa.array(["aa", "", "bb", "c" * 9, "d"])
    assert [batch.to_pylist() for batch in slices(texts, 4)] == [
        ["aa", "", "bb"],
        ["c" * 9],
        ["d"],
    ]


def test_word_cache_memory_stays_bounded_across_batches():
    max_bytes = 1 << 20
    baseline_bytes = pa.total_allocated_bytes()
    memory_usage = []
    cache = WordCache(lambda words: words, "uint8", max_bytes=max_bytes)
    for batch in range(700):
        cache(
            cut_before_spaces(
                pa.array([" ".join(f"{batch:07}{n:08}" for n in range(100))])
            )
        )
        memory_usage.append(pa.total_allocated_bytes() - baseline_bytes)
    assert max(memory_usage) < 1.25 * max_bytes
