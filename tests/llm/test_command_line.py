from swipewatch.llm.__main__ import main
from swipewatch.llm.token_files import read_tokens
from swipewatch.sources.outputs import SnapshotTable
from tests.llm.support import edge_case_rows


def test_jobs_write_result_table_and_side_outputs(spark, awkward_corpus, tmp_path):
    row_count = len(edge_case_rows())
    for job_name, expected in {
        "token_file_index": row_count,
        "document_fingerprints": row_count,
        "chat_trees": 0,
    }.items():
        main([job_name, "--tables", awkward_corpus, "--output", str(tmp_path)])
        assert SnapshotTable(spark, f"{tmp_path}/result").read().count() == expected
    assert read_tokens(spark, f"{tmp_path}/token_files").count() == row_count
