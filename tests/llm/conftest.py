import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_corpus):
    return (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def corpus_folder(tmp_path):
    """Return a function that writes texts to a ``documents`` table in a temp directory, with IDs starting at 0."""

    def write_corpus(texts):
        table = pa.table(
            {
                "doc_id": pa.array(range(len(texts)), pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        )
        pq.write_table(table, tmp_path / "documents.parquet")
        return str(tmp_path)

    return write_corpus
