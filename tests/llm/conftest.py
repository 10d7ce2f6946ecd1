import duckdb
import pyarrow.parquet as pq
import pytest

from picturemill.llm.queries import equivalent_sql
from tests.llm.corpora import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), *odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["odd_corpus_dir", "empty_corpus_dir", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def documents(corpus_dir):
    """Return the documents in ``corpus_dir`` as ``(doc_id, text, lang, source)`` tuples."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture
def by_sql(corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT doc_id, text FROM '{corpus_dir}/documents.parquet'"
    )
    return lambda query_name: connection.sql(equivalent_sql(query_name)).fetchall()
