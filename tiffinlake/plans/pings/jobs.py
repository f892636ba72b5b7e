"""Jobs that build the ping fact from raw GPS uploads and derive feed quality metrics, supply zones and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffinlake.operators import pings, zones
from tiffinlake.plans.star import StarSchema
from tiffinlake.sources.layout import GPS_AUDIT, GPS_CLEAN, GPS_DEDUP
from tiffinlake.sources.warehouse import Warehouse


def gps_clean(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Cast raw pings to typed columns and publish them partitioned by event date rather than ingestion date."""
    return Warehouse(spark, output).publish(
        GPS_CLEAN, StarSchema(spark, source).clean_pings
    )


def gps_dedup(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Publish the deduplicated ping fact, keeping the earliest ingested copy of each ping."""
    return Warehouse(spark, output).publish(GPS_DEDUP, StarSchema(spark, source).pings)


def gps_duplicate_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all clean pings with duplicates flagged, and return retry counts per driver and day."""
    flagged_pings = pings.flag_duplicates(StarSchema(spark, source).clean_pings)
    return pings.count_retries(
        Warehouse(spark, output).publish(GPS_AUDIT, flagged_pings)
    )


def late_ping_volume(spark: SparkSession, source: str) -> DataFrame:
    """Count pings ingested after their event date, per day, to show how long daily metrics keep changing."""
    return pings.count_late_arrivals(StarSchema(spark, source).pings)


def gps_supply_zones(
    spark: SparkSession, source: str, output: str | None = None, *, iterations: int = 10
) -> DataFrame:
    """Fit supply zones to driver positions with k-means, seeded with the area centres, and publish them for reuse."""
    star = StarSchema(spark, source)
    supply_zones = zones.fit_supply_zones(
        star.pings, zones.collect_area_centres(star.feed("geo_areas")), iterations
    )
    return Warehouse(spark, output).publish("gps_supply_zones", supply_zones)


def zone_supply_hourly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish active driver counts per hour and supply zone, fitting the zones first if the warehouse has none."""
    warehouse = Warehouse(spark, output)
    star = StarSchema(spark, source)
    zone_table = warehouse.table("gps_supply_zones")

    def publish_supply(positions: DataFrame) -> DataFrame:
        return warehouse.publish(
            "zone_supply_hourly",
            zones.compute_area_supply(
                positions, zones.collect_zone_centres(zone_table.read())
            ),
        )

    if zone_table.exists():
        return publish_supply(star.pings)
    with zones.cached_positions(star.pings, "driver_id", "ping_ts") as positions:
        zone_table.replace(
            zones.fit_supply_zones(
                positions, zones.collect_area_centres(star.feed("geo_areas"))
            )
        )
        return publish_supply(positions)


def gps_hotspots(spark: SparkSession, source: str, *, density: float = 4) -> DataFrame:
    """Detect contiguous regions of high ping density without using predefined areas."""
    return zones.detect_hotspots(StarSchema(spark, source).pings, density=density)
