"""Tests for the named corpus queries against their reference SQL and on empty tables."""

import pytest

from tests.comparison import assert_matches_reference_sql
from tillstock.llm import queries
from tillstock.llm.__main__ import main


@pytest.mark.parametrize(
    "name", ["near_duplicates", "deduplicated_lines", "quality_verdicts"]
)
@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_dir", "empty_corpus"])
def test_query_matches_reference_sql(request, spark, name, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_matches_reference_sql(
        getattr(queries, name)(spark, corpus_dir), name, corpus_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.sentence_piece_round_trip,
        queries.language_model_scores,
        queries.shard_assignment,
        queries.nearest_neighbours,
        queries.toxicity_scores,
        queries.packed_pieces,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["quality_verdicts", odd_corpus, str(tmp_path / "verdicts")])
    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert_matches_reference_sql(output_df, "quality_verdicts", odd_corpus)
