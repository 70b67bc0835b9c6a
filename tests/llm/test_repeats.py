import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from swipewatch.llm import columns, jobs
from swipewatch.llm.repeats import remove_repeats
from tests.llm.support import make_df, random_text, read_rows, write_tables
from tests.support.data import assert_same_rows


def run_remove_repeats(spark, rows, **options):
    return {
        row.doc_id: row
        for row in remove_repeats(make_df(spark, rows), **options).collect()
    }


def test_line_deduplication_matches_sequential_reference_with_hot_key_splitting(
    spark, tiny_segments
):
    rng = random.Random(2)
    lines = [random_text(n, 3) for n in range(40)]
    rows = [
        (n, "".join(f"{rng.choice([lines[0], rng.choice(lines)])}\n" for _ in range(5)))
        for n in range(60)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        retained_lines = [
            line
            for line in text.splitlines(keepends=True)
            if line not in seen and not seen.add(line)
        ]
        expected.append((doc_id, "".join(retained_lines)))
    result_df = remove_repeats(make_df(spark, rows[::-1]), min_words=1, wrap_words=None)
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_job_removes_short_boilerplate_and_keeps_incidental_repeats(spark, tmp_path):
    # The menu and licence lines are synthetic.
    bodies = [f"{random_text(n, 30)}\n{'yes' if n < 3 else n}\n" for n in range(20)]
    rows = [(n, f"Menu\n{body}All rights reserved.") for n, body in enumerate(bodies)]
    result_df = jobs.repeated_passages(spark, write_tables(tmp_path, documents=rows))
    assert_same_rows(
        result_df.select("doc_id", "text"), [rows[0], *enumerate(bodies[1:], 1)]
    )


@pytest.mark.parametrize("broadcast_keys", [0, columns.MAX_BROADCAST_KEYS])
def test_short_lines_are_deduplicated_by_exact_document_frequency(
    spark, tiny_segments, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(3)
    lines = [f"{random_text(n, 1 + n % 22)}\n" for n in range(110)]
    docs = [
        rng.choices(lines, [1 / (1 + n) for n in range(110)], k=8) for _ in range(60)
    ]
    doc_frequencies = Counter(line for doc_lines in docs for line in set(doc_lines))
    seen = set()
    expected = []
    rare_lines = {
        line
        for line, count in doc_frequencies.items()
        if len(line.split()) * count < 20
    }
    for doc_id, doc_lines in enumerate(docs):
        retained_lines = [
            line
            for line in doc_lines
            if line in rare_lines or (line not in seen and not seen.add(line))
        ]
        expected.append((doc_id, "".join(retained_lines)))
    result_df = remove_repeats(
        make_df(spark, list(enumerate(map("".join, docs)))[::-1]), wrap_words=None
    )
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_document_frequency_counts_duplicate_rows_once_and_includes_null_ids(spark):
    rare_line = random_text(1, 7)
    frequent_line = random_text(2, 7)
    unchanged_rows = [
        (1, f"{rare_line}\n{rare_line}"),
        (1, f"{rare_line}\n{rare_line}"),
        (2, rare_line),
        (None, frequent_line),
    ]
    result_df = remove_repeats(
        make_df(
            spark,
            [*unchanged_rows, (3, f"{frequent_line}\na"), (3, f"{frequent_line}\nb")],
        )
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [*unchanged_rows, (3, "a"), (3, "b")]
    )


def test_removes_passage_of_rare_short_lines_repeated_within_document(spark):
    passages = [random_text(n, 120, width=1 + n % 5) for n in range(10)]
    result = run_remove_repeats(
        spark, [(n, f"{passage}\n{passage}") for n, passage in enumerate(passages)]
    )
    for n, passage in enumerate(passages):
        (span,) = result[n].removed
        remainders = (
            result[n].text[len(passage) : span.start],
            result[n].text[span.start :],
        )
        assert span.start > len(passage) and all(
            len(remainder.split()) < 20 for remainder in remainders
        )


def test_unit_normalisation_preserves_original_offsets(spark):
    rows = [
        (1, "\U0001f600 x\nThe ﬁrst line\nshort"),
        (2, "éé\r\n  the FIRST - line! \r\nshort"),
    ]
    result = run_remove_repeats(spark, rows, min_words=3)
    assert result[1].text == rows[0][1] and result[2].text == "éé\r\nshort"
    assert [tuple(span) for span in result[2].removed] == [(4, 26, 1, 4)] and result[
        2
    ].removed_chars == 22


def test_deduplicates_paragraphs_with_custom_rank(spark):
    rows = [(1, "a b\nc d\n\ne f"), (2, "a b c\nd\n \nc d")]
    result = run_remove_repeats(
        spark, rows, unit="paragraph", min_words=1, rank=-col("doc_id")
    )
    assert (result[1].text, result[2].text) == ("e f", rows[1][1])


def test_removes_repeated_passages_within_lines_and_preserves_unique_texts(spark):
    passages = [random_text(n, 40 + n, width=[None, 7][n % 2]) for n in range(30)]
    rows = [
        (
            n,
            f"{random_text(100 + n, 5 + n)} {passages[n % 30]} {random_text(200 + n, 33)}",
        )
        for n in range(60)
    ]
    rows += [(n, random_text(n, 300, width=25)) for n in range(300, 320)]
    result = run_remove_repeats(spark, rows)
    for doc_id, text in rows:
        if 30 <= doc_id < 60:
            passage, (span,) = passages[doc_id - 30], result[doc_id].removed
            prefix, suffix = passage.split(text[span.start : span.end].strip())
            assert (
                len(prefix.split()) < 20
                and len(suffix.split()) < 20
                and span.kept_doc_id == doc_id - 30
            )
        else:
            assert (result[doc_id].text, result[doc_id].n_removed) == (text, 0)


def test_exact_duplicate_texts_become_empty_with_or_without_spaces(spark):
    texts = [
        random_text(1, 20),
        random_text(2, 95, width=4),
        "".join(chr(0x4E00 + n) for n in range(80)),
    ]
    result = run_remove_repeats(spark, list(enumerate(texts * 2)))
    assert [result[n].text for n in range(6)] == [*texts, "", "", ""]


def test_handles_null_and_duplicate_ids(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    rows = [
        (None, text_a),
        (1, text_a),
        (2, text_b),
        (2, text_b),
        (3, text_b),
        (3, "own"),
    ]
    expected = [(None, text_a), (1, ""), (2, text_b), (2, text_b), (3, ""), (3, "own")]
    assert_same_rows(
        remove_repeats(make_df(spark, rows)).select("doc_id", "text"), expected
    )


def test_spans_account_for_all_removed_text(spark, corpus):
    rows = read_rows(corpus)
    result = jobs.repeated_passages(spark, corpus).collect()
    originals = dict(rows)
    assert len(result) == len(rows)
    for row in result:
        if not row.removed:
            assert (row.doc_id, row.text) in rows
            continue
        bounds = [
            0,
            *(offset for span in row.removed for offset in (span.start, span.end)),
            None,
        ]
        assert row.text == "".join(
            originals[row.doc_id][a:b]
            for a, b in zip(bounds[::2], bounds[1::2], strict=True)
        )
        assert all(
            (span.kept_doc_id, span.kept_start) < (row.doc_id, span.start)
            for span in row.removed
        )


def test_run_of_repeated_words_keeps_only_prefix_and_suffix(spark):
    result = run_remove_repeats(
        spark,
        [
            (1, "start " + "la " * 5000 + "end"),
            (2, "la " * 30),
            (3, "to and fro " * 900),
        ],
    )
    assert (
        re.fullmatch("start( la){1,20} end", result[1].text)
        and result[1].n_removed == 1
    )
    (span,) = result[3].removed
    remainders = result[3].text[: span.start], result[3].text[span.start :]
    assert result[2].text == "" and all(
        len(remainder.split()) < 20 for remainder in remainders
    )
