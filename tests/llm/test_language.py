import zlib

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import jobs, language
from tests.llm.support import edge_case_rows, make_df, read_rows, write_tables
from tests.support.data import assert_same_rows, collect_rows

ENGLISH = "the weather is fine and the children are walking through the garden with their friends"
GERMAN = "das Wetter ist schön und die Kinder gehen mit ihren Freunden durch den großen Garten"
PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"abab", b"bbb"]


def segmentations(word):
    if not word:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(PIECES[piece_id]) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        make_df(
            spark,
            [(1, ENGLISH, "en"), (None, GERMAN, "de"), (3, None, "fr"), (4, "x", None)],
        )
    )


def test_lattice_sums_over_all_segmentations():
    words = [b"a", b"ababab", b"bbbbaba", b"bb"]
    weights = np.array([1, 2, 3, 4])
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = language.PieceTrie(PIECES).lattice(pa.array(words))
    likelihoods = [
        sum(probs[piece_ids].prod(axis=0) for piece_ids in segmentations(word))
        for word in words
    ]
    np.testing.assert_allclose(
        np.exp(lattice.log_likelihoods(np.log(probs))), likelihoods
    )
    expected_counts = np.zeros(len(PIECES))
    for word, weight, likelihood in zip(words, weights, likelihoods, strict=True):
        for piece_ids in segmentations(word):
            np.add.at(
                expected_counts,
                piece_ids,
                weight * probs[piece_ids, 0].prod() / likelihood[0],
            )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probs[:, 0]), weights), expected_counts
    )


def test_held_out_accuracy(spark, sample_corpus):
    labels = dict(read_rows(sample_corpus, columns=("doc_id", "lang")))
    rows = jobs.document_languages(spark, sample_corpus).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if row.held_out and labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert len(eval_rows) > len(rows) / 4
    assert sum(row.lang_pred == labels[row.doc_id] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            *(
                (GERMAN, "de")
                if zlib.crc32(str(n).encode()) % 3 == 1
                else (ENGLISH, "en")
            ),
        )
        for n in range(20)
    ]
    predictions_df = jobs.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"en"}


def test_identify_languages_handles_edge_case_rows(spark, model):
    rows = [
        *edge_case_rows(),
        (80, "THE FRIENDS ARE FINE", "de"),
        (81, "die Freunde gehen", "en"),
    ]
    predictions = collect_rows(language.identify_languages(make_df(spark, rows), model))
    assert model.languages == ["de", "en"] and [row[1] for row in predictions[-2:]] == [
        "en",
        "de",
    ]
    for (doc_id, text, *_), (actual_id, predicted, score) in zip(
        rows, predictions, strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert actual_id == doc_id and (
            0.5 <= score <= 1 if has_letter else (predicted, score) == ("und", 0)
        )


def test_very_long_text_without_spaces_is_scored_in_full(spark):
    text_a, text_b = "abc", "é\U0001f600x"
    trained_model = language.train(
        make_df(spark, [(1, text_a * 50, "one"), (2, text_b * 50, "other")])
    )
    docs_df = make_df(
        spark,
        [
            (1, text_a * 20_000 + text_b * 200_000),
            (2, text_b * 20_000 + text_a * 400_000),
        ],
    )
    assert_same_rows(
        language.identify_languages(docs_df, trained_model),
        [(1, "other", 1.0), (2, "one", 1.0)],
    )


def test_ties_are_broken_alphabetically_by_language(spark):
    docs_df = make_df(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")])
    assert_same_rows(
        language.identify_languages(docs_df, language.train(docs_df, iterations=1)),
        [(1, "a", 0.5), (2, "a", 0.5)],
    )


def test_filter_rejects_unknown_and_disallowed_languages(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = language.LanguageModel.load(spark, str(tmp_path / "model"))
    docs_df = make_df(
        spark, [(1, ENGLISH), (2, GERMAN), (3, "日本語"), (4, "123"), (5, None)]
    )
    assert_same_rows(
        language.filter_by_language(docs_df, loaded_model), collect_rows(docs_df)[:2]
    )
    assert_same_rows(
        language.filter_by_language(docs_df, loaded_model, ["de"]),
        collect_rows(docs_df)[1:2],
    )


def test_language_is_undetermined_without_training_labels(
    spark, awkward_corpus, empty_corpus
):
    assert {
        row[2:] for row in collect_rows(jobs.document_languages(spark, awkward_corpus))
    } == {("und", 0)}
    assert jobs.document_languages(spark, empty_corpus).isEmpty()
