"""Search jobs pass each row through a shuffle a fixed number of times, however many blocks it meets."""

import re

import pytest
from vesper.plans import  search

JOBS = [
    search.binary_rerank_search,
    search.mmr_rerank,
    search.hyperbolic_knn,
    search.knn_graph,
    search.soft_search,
    search.temporal_search,
    search.bm25_search,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_no_row_is_copied_for_every_block(spark, sf0001, job):
    found = job(spark, sf0001)
    assert "explode(sequence(0" not in found._jdf.queryExecution().analyzed().toString()
    assert found.count() > 0


def similar_pairs(spark, base):
    return search.similarity_join(spark, base, threshold=0.5)


@pytest.mark.parametrize("job", [search.hybrid_search_rrf, search.linear_fuse, search.adaptive_fuse], ids=lambda job: job.__name__)
def test_candidates_of_both_branches_meet_where_they_were_ranked(spark, sf0001, job):
    """A search has hundreds of candidates in each branch; a shuffle by query and point would move them all again."""
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(query_id#\w+, point_id#", plan)


#: Jobs that read the valid points several times.
READ_OFTEN = [
    search.mmr_rerank,
    search.similarity_join,
    search.soft_search,
    search.temporal_search,
    search.knn_graph,
    search.rag_context,
    search.conformal_search,
]


@pytest.mark.parametrize("job", READ_OFTEN, ids=lambda job: job.__name__)
def test_landed_points_are_checked_once(spark, sf0001, job):
    """Each further reading would shuffle all landed points again to find the current ones."""
    assert not any("/points.parquet" in file for file in job(spark, sf0001).inputFiles())
