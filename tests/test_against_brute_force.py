"""Compare exact jobs that have no reference SQL against brute-force Python implementations."""

from __future__ import annotations

import pytest

from martflow.plans import artifacts, changes, lineage, reports
from tests.brute_force import reviews as plain_reviews
from tests.helpers import assert_rows


def test_proposed_column_impact_matches_per_run_graph_search(spark, data_dir):
    derived_lineage = lineage.column_lineage_from_sql(spark, data_dir).collect()
    expected = plain_reviews.proposed_column_impact(data_dir, derived_lineage)
    assert_rows(reports.proposed_column_impact(spark, data_dir), expected)
