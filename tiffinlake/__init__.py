"""A Spark warehouse that builds facts, marts and live tables from a food-delivery marketplace's raw feeds."""

from tiffinlake.plans.star import StarSchema
from tiffinlake.sources.warehouse import Warehouse

__all__ = ["StarSchema", "Warehouse"]
