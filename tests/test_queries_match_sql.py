"""Tests that queries return the same rows as their reference SQL."""

import pytest

from shelfpulse.operators import joins
from shelfpulse.queries import sql
from shelfpulse.queries.index import all_queries
from tests.builders import LARGE_INPUT_SETTINGS, settings
from tests.comparison import assert_same_rows, run_reference_query

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql.names()]
UNBOUNDED_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name",
    [
        "rejected_reviews",
        "merge_review_shards",
        "top_products",
        "category_rollup",
        "facet_options",
    ],
)
def test_matches_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(
            all_queries()[name](spark, awkward_dir),
            run_reference_query(name, awkward_dir),
        )
