import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_corpus_table, make_edge_case_rows


def write_corpus(folder, rows: list[tuple]) -> str:
    documents = make_corpus_table(rows)
    pq.write_table(documents, folder / "documents.parquet")
    labels = pa.table(
        {"doc_id": documents["doc_id"], "quality": pa.repeat(1, len(rows))}
    )
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def any_corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
