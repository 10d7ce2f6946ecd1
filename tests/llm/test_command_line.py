import pyarrow.parquet as pq
import pytest

from picturemill.llm.__main__ import main
from tests.llm.corpora import odd_corpus


def test_command_writes_one_row_per_document_and_fails_if_output_exists(
    spark, odd_corpus_dir, tmp_path
):
    arguments = ["byte-pair-round-trip", odd_corpus_dir, str(tmp_path / "result")]
    main(arguments)
    assert len(pq.read_table(tmp_path / "result")) == len(odd_corpus()[0])
    with pytest.raises(Exception, match="already exists"):
        main(arguments)
