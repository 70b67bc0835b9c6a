import random

import pytest

import corpus_pipeline
from swipewatch.llm import byte_bpe
from swipewatch.llm.tables import read_corpus
from tests.llm.support import edge_case_rows, random_text, write_tables
from tests.support.data import assert_same_rows


def test_pipeline_applies_all_stages_and_resumes_on_rerun(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = random_text(1, 300).split()
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(6)]
    greek = " ".join("".join(rng.choices("αβγδε", k=5)) for _ in range(50))
    rows = [(n, text, "xx") for n, text in enumerate(texts[:4])] + [
        (4, greek, "el"),
        (None, texts[4]),
    ]
    rows += [
        (10, "日本語"),
        (11, None, "xx"),
        (12, "1234"),
        (0, texts[0], "xx"),
        (13, f"{texts[1]} end"),
    ]
    # The email address is synthetic.
    rows += [(14, f"{texts[5]} ann@example.com", "xx", "web", 1)]
    input_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(1, " ".join(texts[2].split()[50:62]))]
    )
    output_dir = tmp_path / "out"

    expected_docs = [
        (0, texts[0]),
        (1, texts[1]),
        (3, texts[3]),
        (4, greek),
        (None, texts[4]),
        (14, f"{texts[5]} <EMAIL>"),
    ]
    expected = [(doc_id, text.encode()) for doc_id, text in expected_docs]
    assert_same_rows(
        byte_bpe.decode(corpus_pipeline.run(spark, input_dir, str(output_dir))),
        expected,
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            spark.read.parquet(f"{output_dir}/{name}/batch=0").dtypes
            == read_corpus(spark, input_dir).dtypes
        )

    written_paths = set(output_dir.rglob("*"))
    assert (
        corpus_pipeline.run(spark, input_dir, str(output_dir)).count()
        == len(expected_docs)
        and set(output_dir.rglob("*")) == written_paths
    )


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, awkward_corpus, empty_corpus
):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, awkward_corpus).select("doc_id").collect()
    ]
    assert sorted(ids) == [5, 6, 7, 8, 10, 11, 51, 51]
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 3, 9, None]),
        ("near_dedup", [50]),
        ("decontamination", [4, 50, 50, None]),
        ("pii", []),
        ("byte_bpe", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, awkward_corpus, name, dropped
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_corpus(spark, awkward_corpus), awkward_corpus
    )
    ids = [row.doc_id for row in result_df.collect()] + dropped
    assert_same_rows(
        [(doc_id,) for doc_id in ids], [row[:1] for row in edge_case_rows()]
    )
