"""Range aggregation over many overlapping spans of a sequence, without scanning every row of each span."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, least, lit, pmod

from tiffinlake.session import checkpoint

FAN_OUT = 32

# Supports sequences of up to 32^9 (about 35 trillion) rows.
_BLOCK_SIZES = [FAN_OUT**level for level in range(9)]


def _explode_sizes(sizes: Sequence[int]) -> Column:
    return explode(lit(list(sizes)).cast("array<bigint>"))


class BlockIndex:
    """A segment-tree-style index that pre-aggregates sequences into blocks of 1, 32, 1,024, ... rows.

    Any span decomposes into at most 62 blocks of each size, regardless of its length. Block b of
    size s covers the row numbers in [b * s, (b + 1) * s).
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, tuple[Column, Callable[[str], Column]]],
        derived: Mapping[str, Column] | None = None,
        may_fill_block: Column | None = None,
    ) -> None:
        """Index `rows` by their zero-based `number` within each `keys` group. Rows outside all spans may be omitted.

        Each measure pairs a per-row expression, which may reference `derived` columns, with an associative and
        commutative aggregate. Individual rows are shuffled as is and their measures computed afterwards, so their
        column names, other than `keys`, must not collide with those of the spans. `may_fill_block` is an optional
        predicate that excludes sequences known to be shorter than one block from block building and splitting.
        """
        self._keys = list(keys)
        self._measures = measures
        self._derived = dict(derived or {})
        self._rows = rows.withColumns(
            {"block": col("number"), "size": lit(1).cast("bigint")}
        )
        self._rows_in_blocks = (
            self._rows if may_fill_block is None else self._rows.filter(may_fill_block)
        )
        leaves = self._measured(self._rows_in_blocks, ["block", "size", *keys])
        base_blocks = checkpoint(self._merge(leaves, _BLOCK_SIZES[1:2]))
        self._blocks = base_blocks.unionByName(
            self._merge(base_blocks, _BLOCK_SIZES[2:])
        )

    def combined(self) -> list[Column]:
        """Return the aggregate expressions that combine measures across blocks."""
        return [
            agg_func(name).alias(name) for name, (_, agg_func) in self._measures.items()
        ]

    def cover(self, spans: DataFrame) -> DataFrame:
        """Return the minimal set of blocks covering each span [`low`, `high`), with their measures.

        For each size, these are the blocks at either end of the span that no larger block covers.
        """
        low, high = col("low"), col("high")
        aligned_low = least(high, low + pmod(-low, lit(FAN_OUT)))
        aligned_high = greatest(aligned_low, high - high % FAN_OUT)
        edge_range = col("end")
        block_ranges = (
            spans.withColumn("size", _explode_sizes(_BLOCK_SIZES))
            .withColumns(
                {
                    "low": expr("(low + size - 1) DIV size"),
                    "high": expr("high DIV size"),
                }
            )
            .filter(low < high)
            .withColumn(
                "end",
                explode(array(array(low, aligned_low), array(aligned_high, high))),
            )
            .filter(edge_range[0] < edge_range[1])
            .withColumns({"low": edge_range[0], "high": edge_range[1]})
        )
        return self._with_measures(block_ranges.drop("end"), self._rows)

    def split(self, blocks: DataFrame) -> DataFrame:
        """Replace each block with its child blocks."""
        first_child = col("block") * FAN_OUT
        child_level = blocks.drop(*self._measures).withColumn(
            "size", expr(f"size DIV {FAN_OUT}")
        )
        block_ranges = child_level.withColumns(
            {"low": first_child, "high": first_child + FAN_OUT}
        ).drop("block")
        return self._with_measures(block_ranges, self._rows_in_blocks)

    def _with_measures(self, block_ranges: DataFrame, rows: DataFrame) -> DataFrame:
        """Look up the blocks of each `size` in [`low`, `high`). Each range must lie within a single parent block.

        Using the parent as the join key needs only one row per range, and co-locates adjacent blocks in the shuffle.
        """
        block = col("block")
        is_leaf = col("size") == 1
        passthrough_cols = [*block_ranges.drop("low", "high").columns, "block"]

        def join_blocks_in_range(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
            ranges = ranges.withColumn("parent", expr(f"low DIV {FAN_OUT}"))
            blocks = blocks.withColumn("parent", expr(f"block DIV {FAN_OUT}"))
            siblings = blocks.join(ranges, ["parent", "size", *self._keys])
            return siblings.filter((col("low") <= block) & (block < col("high")))

        leaves = self._measured(
            join_blocks_in_range(block_ranges.filter(is_leaf), rows), passthrough_cols
        )
        return leaves.unionByName(
            join_blocks_in_range(block_ranges.filter(~is_leaf), self._blocks).select(
                *leaves.columns
            )
        )

    def _measured(self, rows: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        measures = (value.alias(name) for name, (value, _) in self._measures.items())
        return rows.withColumns(self._derived).select(*passthrough_cols, *measures)

    def _merge(self, blocks: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Roll up `blocks` to each of `sizes`. Partial blocks are dropped because spans never query them."""
        return (
            blocks.withColumns(
                {"rows": col("size"), "start": col("block") * col("size")}
            )
            .withColumn("size", _explode_sizes(sizes))
            .groupBy(expr("start DIV size").alias("block"), "size", *self._keys)
            .agg(*self.combined(), F.sum("rows").alias("rows"))
            .filter(col("rows") == col("size"))
            .drop("rows")
        )
