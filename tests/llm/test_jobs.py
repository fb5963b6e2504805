"""Test the corpus jobs against their DuckDB reference queries on the sample tables."""

import pytest

from hotleg.llm import jobs, jobs_sql
from tests.support import assert_same_rows, run_sql, side_by_side

REFERENCE_SQL = {
    jobs.document_scores: jobs_sql.UNIGRAM_SCORES,
    jobs.repeated_words: jobs_sql.REPEATED_WORDS,
    jobs.archive_round_trip: jobs_sql.ARCHIVED_PAGES,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.exact_duplicates: jobs_sql.EXACT_DUPLICATES,
}


@pytest.fixture(scope="module")
def corpus_comparisons(request, spark, sample_dir):
    def assert_matches_reference(job):
        expected = run_sql(REFERENCE_SQL[job], sample_dir)
        result = job(spark.newSession(), sample_dir)
        assert_same_rows(result.select(*expected.column_names), expected)

    with side_by_side(request, assert_matches_reference) as futures:
        yield futures


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, corpus_comparisons, job):
    corpus_comparisons[request.node.nodeid].result()
