"""Ranking, lag/lead and running aggregates for groups that may be too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    floor,
    greatest,
    last,
    lead,
    lit,
    log1p,
    signum,
    when,
)

from tiffinlake.functions.measures import null_to_zero
from tiffinlake.operators.joins import join_lookup


def with_sequence_metrics(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    *,
    slice_by: Column,
    weight: Column | None = None,
    running: Sequence[str] = (),
    peaks: Sequence[str] = (),
    follow_weighted: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Add window metrics per `keys` group, ordered by the non-null column `order_by` (often a struct).

    - `preceding`: the number of preceding rows, or their total `weight`;
    - `previous`: the `order_by` value of the last preceding row with positive weight;
    - `following`: the `order_by` value of the next row (the next with positive weight if `follow_weighted` is set).

    Columns in `running` are replaced by their sum over the preceding rows, and columns in `peaks` by their maximum.

    A plain window would sort an entire group in one task. Instead, each group is split into slices by `slice_by`,
    which must be non-decreasing in sort order and have bounded cardinality (for example, hours). Only the summary
    rows, one per slice, are processed in a single task. They give each slice two boundary rows, one summarizing
    all earlier slices and one all later slices, so that each slice can be sorted independently.

    With `in_place`, the boundary rows are shuffled separately, which avoids reshuffling input that is already
    partitioned by slice and keys.
    """
    weight = lit(1) if weight is None else weight
    sum_columns = ["preceding", *running]
    sliced = df.withColumns(
        {"_slice": slice_by, "_side": lit(0), "preceding": weight.cast("bigint")}
    )
    weighted_value = when(col("preceding") > 0, col(order_by))
    lead_value = weighted_value if follow_weighted else col(order_by)

    def build_running_aggregates(window: WindowSpec) -> dict[str, Column]:
        sums = {
            name: null_to_zero(F.sum(name).over(_preceding_frame(window)))
            for name in sum_columns
        }
        return sums | {
            name: F.max(name).over(_preceding_frame(window)) for name in peaks
        }

    slice_summaries = sliced.groupBy("_slice", *keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *(F.max(name).alias(name) for name in peaks),
        F.min(lead_value).alias("_first"),
        F.max(weighted_value).alias("_last"),
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_sides = [
        when(lead("_slice", side).over(summary_window).isNotNull(), side)
        for side in (-1, 1)
    ]
    boundary_exprs = {
        "_sides": array(*boundary_sides),
        "_last": last("_last", ignorenulls=True).over(_preceding_frame(summary_window)),
        "_first": expr("lead(_first) IGNORE NULLS").over(summary_window),
    }
    boundary_rows = (
        slice_summaries.withColumns(
            {**build_running_aggregates(summary_window), **boundary_exprs}
        )
        .withColumn("_side", explode("_sides"))
        .filter(col("_side").isNotNull())
        .select(
            "_slice",
            "_side",
            *keys,
            *sum_columns,
            *peaks,
            expr("if(_side < 0, _last, _first)").alias(order_by),
        )
    )

    slice_window = Window.partitionBy("_slice", *keys).orderBy("_side", order_by)
    next_weighted = expr(
        f"lead(if(preceding > 0 OR _side > 0, `{order_by}`, NULL)) IGNORE NULLS"
    )
    lag_lead_exprs = {
        "previous": last(weighted_value, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        "following": (next_weighted if follow_weighted else lead(order_by)).over(
            slice_window
        ),
    }

    def maybe_repartition(input_df: DataFrame) -> DataFrame:
        return input_df.repartition("_slice", *keys) if in_place else input_df

    return (
        maybe_repartition(
            maybe_repartition(sliced).unionByName(
                maybe_repartition(boundary_rows), allowMissingColumns=True
            )
        )
        .withColumns({**build_running_aggregates(slice_window), **lag_lead_exprs})
        .filter(col("_side") == 0)
        .drop("_slice", "_side")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def compute_exact_median(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median` per key, ignoring null keys and values. Even counts average the two middle values.

    Spark's built-in `median` holds a group's distinct values in one task's memory; this sorts them in slices instead.
    """
    value_counts = (
        df.dropna(subset=[key_col, value_col]).groupBy(key_col, value_col).count()
    )
    group_sizes = value_counts.groupBy(key_col).agg(F.sum("count").alias("size"))
    ranked = with_sequence_metrics(
        value_counts,
        [key_col],
        value_col,
        slice_by=log_bucket(col(value_col)),
        weight=col("count"),
    )
    # A middle value has at most half of the group on either side of it.
    greater_count = col("size") - col("preceding") - col("count")
    middle_values = join_lookup(ranked, group_sizes, [key_col], "inner").filter(
        2 * greatest("preceding", greater_count) <= col("size")
    )
    return middle_values.groupBy(key_col).agg(avg(value_col).alias("median"))


def log_bucket(value: Column) -> Column:
    """Assign a logarithmic bucket about 0.1% wide, which keeps the bucket count low for values of unknown range."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * 1000)
