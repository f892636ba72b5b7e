"""Tests for counting duplicate keys when the grain includes a row number."""

import pytest

from tests.builders import create_df, values
from tests.shuffles import get_plan_metric
from tiffinlake.operators.quality import count_rows_and_duplicate_keys

GRAIN = ("source_file", "source_row_number")


@pytest.mark.parametrize(
    ("numbers", "repeated"),
    [
        ([], 0),
        ([-1, 0, 63, 64], 0),
        ([None, 1], 0),
        ([None, None], 1),
        ([63, 63, 63, 1], 1),
    ],
)
def test_duplicate_key_count_is_exact(spark, numbers, repeated):
    df = create_df(
        spark,
        "source_file string, source_row_number bigint",
        [("a", number) for number in numbers],
    )
    assert values(
        count_rows_and_duplicate_keys(df, GRAIN), "row_count", "repeated_keys"
    ) == [(len(numbers), repeated)]


def test_unique_row_numbers_are_aggregated_before_shuffle(spark):
    counts = count_rows_and_duplicate_keys(
        spark.range(6400).selectExpr("'a' AS source_file", "id AS source_row_number"),
        GRAIN,
    )
    assert counts.collect() == [(6400, 0)]
    assert sum(get_plan_metric([counts], "shuffleRecordsWritten")) < 200
