"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffinlake.session import is_local, set_defaults

# Processing a slice of text takes tens of times its size in memory.
SLICE_BYTES = 2 << 20

TUNING_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def map_text_batches(
    rows: DataFrame,
    function: BatchFunction,
    schema: str,
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `function` to slices of `rows` with about `slice_bytes` of text. Its output must match `schema`."""

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch[span]
            for batch in batches
            for span in slice_texts_by_bytes(batch[text], slice_bytes)
        )

    return _map_in_arrow(
        rows.withColumn(text, rows[text].cast("string")),
        split_batches,
        function,
        schema,
    )


def map_batches(rows: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply `function` to each Arrow batch of `rows` without rebatching. Its output must match `schema`."""
    return _map_in_arrow(rows, iter, function, schema)


def map_groups(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    function: BatchFunction,
    schema: str,
) -> DataFrame:
    """Apply `function` to batches of complete groups, each sorted by `order`. `group` must be an integer column.

    Unlike a grouped map, this handles thousands of small groups in one call. The caller must bound the group size.
    """

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            group_ids = batch[group].to_numpy()
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            yield batch[:last_group_start]
            pending = [batch[last_group_start:]]
        yield from pending

    return _map_in_arrow(
        rows.repartition(group).sortWithinPartitions(group, *order),
        rebatch_by_group,
        function,
        schema,
    )


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
        if stop > start
    ]


def slice_texts_by_bytes(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return slices of `texts` that hold about `slice_bytes` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return find_equal_runs((np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets, without copying the bytes."""
    return pa.StringArray.from_buffers(
        max(len(offsets) - 1, 0),
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data),
    )


def configure_workers(spark: SparkSession) -> None:
    """Limit the batch size sent to Python workers and, in local mode, make the library importable by them.

    On a cluster, the library must be installed or submitted with `--py-files`.
    """
    set_defaults(spark, TUNING_DEFAULTS)
    if is_local(spark):
        _distribute_library(spark.sparkContext)


@cache
def _distribute_library(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        context.addFile(str(package_dir), recursive=True)


def _map_in_arrow(
    rows: DataFrame, rebatch: Callable, function: BatchFunction, schema: str
) -> DataFrame:
    configure_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, rebatch(batches)):
            yield pa.RecordBatch.from_pydict(function(batch), schema=arrow_schema)
            # Arrow's allocator would otherwise retain freed memory, accumulating across allocation peaks.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, schema)
