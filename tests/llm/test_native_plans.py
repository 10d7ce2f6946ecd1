import re

import pytest

from picturemill.llm import corpus, queries


@pytest.mark.parametrize(
    "query",
    [queries.personal_data, queries.quality_rule_verdicts, queries.exact_duplicates],
)
def test_no_stage_runs_python_on_executors(
    spark, empty_corpus_dir, monkeypatch, capsys, query
):
    def explain_and_materialize(df, materialize=corpus.materialize):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    query(spark, empty_corpus_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
