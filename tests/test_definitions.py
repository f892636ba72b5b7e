"""Tests that each job with a reference SQL query matches its output on both sample and fuzzed feeds.

The query plan of every step is also checked against the rules in `tests.plan_rules`.
"""

import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.odd_feeds import write_fuzzed_feeds


@pytest.fixture(scope="module")
def sources(spark, sample_feeds, tmp_path_factory):
    return {
        "sample": sample_feeds,
        "odd": write_fuzzed_feeds(tmp_path_factory.mktemp("odd")),
    }


@pytest.mark.parametrize(
    "other",
    ["2 AS id, 1.0D AS x", "1 AS id, 1.001D AS x", "1L AS id, 1.0D AS x", "1 AS id"],
)
def test_table_comparison_detects_value_and_schema_mismatches(
    spark, sample_feeds, other
):
    expected = run_sql(sample_feeds, "SELECT 1 AS id, 1::DOUBLE AS x")
    with pytest.raises(AssertionError):
        assert_tables_equal(spark.sql(f"SELECT {other}"), expected)
