"""Merge vendor sheet syncs into the SCD Type 2 vendor dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit

from tiffinlake.operators.quality import DataQualityError
from tiffinlake.operators.vendors import (
    VENDOR_ATTRIBUTES,
    detect_changes,
    apply_scd2_changes,
)
from tiffinlake.session import checkpoint
from tiffinlake.sources.warehouse import Warehouse

DIMENSION_TABLE = "vendor_dimension"


def ensure_dimension(warehouse: Warehouse, clean_syncs: DataFrame) -> None:
    """Create the vendor dimension from `clean_syncs` if it does not exist. The input may be empty."""
    table = warehouse.table(DIMENSION_TABLE)
    if not table.exists():
        table.replace(apply_scd2_changes(detect_changes(clean_syncs)))


def merge_syncs(warehouse: Warehouse, clean_syncs: DataFrame) -> DataFrame:
    """Merge complete syncs into the stored dimension, closing and inserting versions in a single write.

    Syncs no newer than the dimension's last change have already been applied and are skipped. A sheet with
    no vendors is rejected, since a failed export is far more likely than the removal of every vendor.
    Returns the affected versions with their `change_type` and a `merge_action` of INSERTED or CLOSED.
    """
    if clean_syncs.filter(col("vendor_id").isNotNull()).isEmpty():
        raise DataQualityError(
            "The sync lists no vendor; applying it would deactivate them all."
        )
    table = warehouse.table(DIMENSION_TABLE)
    existing = table.read() if table.exists() else None
    if existing is not None:
        last_changed_at = existing.select(F.max("valid_from")).scalar()
        clean_syncs = clean_syncs.filter(
            coalesce(col("ingested_at") > last_changed_at, lit(True))
        )
    changes = checkpoint(detect_changes(clean_syncs, existing))
    return get_affected_versions(
        table.replace(apply_scd2_changes(changes, existing)).read(), changes
    )


def get_affected_versions(dimension: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dimension versions that `changes` inserted or closed."""
    boundaries = explode(
        create_map(lit("INSERTED"), "valid_from", lit("CLOSED"), "valid_to")
    )
    change_events = changes.select(
        "vendor_id", col("valid_from").alias("changed_at"), "change_type"
    )
    return (
        dimension.select("*", boundaries.alias("merge_action", "changed_at"))
        .join(change_events, ["vendor_id", "changed_at"])
        .select(
            "vendor_id",
            *VENDOR_ATTRIBUTES,
            "valid_from",
            "valid_to",
            "is_current",
            "is_active",
            "source_row_hash",
            "change_type",
            "merge_action",
        )
    )
