from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents_of

_TABLES = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts and optional ids."""
    return partial(documents_of, spark)


@pytest.fixture(scope="session")
def corpus_folder(tmp_path_factory):
    """Return a factory that writes a corpus directory from row dicts; omitted tables are empty."""

    def write_corpus(**tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, columns in _TABLES.items():
            table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
            pq.write_table(table, corpus_dir / f"{name}.parquet")
        return str(corpus_dir)

    return write_corpus


@pytest.fixture(scope="session")
def odd_corpus(corpus_folder):
    rows = [{"doc_id": 7 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)]
    return corpus_folder(documents=rows)


@pytest.fixture(scope="session")
def empty_corpus(corpus_folder):
    return corpus_folder()
