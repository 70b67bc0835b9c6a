import pytest

from tests.llm.support import edge_case_rows, random_text, write_tables


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    benchmark_rows = [
        (1, random_text(1, 12)),
        (1, random_text(1, 12)),
        (10, "ONE"),
        (9, "one"),
        (None, random_text(4, 10)),
        (3, None),
        (4, "?!"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        documents=edge_case_rows(),
        benchmark=benchmark_rows,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="session")
def sample_corpus(sample):
    return sample.path


@pytest.fixture(params=["sample_corpus", "awkward_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
