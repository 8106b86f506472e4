"""Measure and report jobs over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import measures, reports
from ..operators.governance import (ADMIN_GROUP, column_mask, is_member,
                                    row_filter)
from ..operators.star import Star
from ..plans.model import Layers

DEFAULT_VIEWER = "usr_0042"
DEFAULT_PRODUCT = "PROD0000001"


def star_schema(layers: Layers) -> Star:
    """The star: dimensions and facts joined by their declared relationships."""
    names = ("dim_date", "dim_site", "dim_product", "dim_distribution_center",
             "fact_batch_release", "fact_shipment", "fact_adverse_event",
             "fact_inventory_snapshot")
    return Star({n: layers.gold_table(n) for n in names}, measures.RELATIONSHIPS)


def star_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excursion rate by product therapeutic area and ship year."""
    return measures.star_slice(star_schema(Layers(spark, source_dir)))


def kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven measures under every combination of area, country, region and year."""
    return measures.kpi_cube(star_schema(Layers(spark, source_dir)))


def measure_batch_release_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of batches released, per product."""
    return measures.batch_release_rate(Layers(spark, source_dir).fact_batch_release())


def measure_avg_days_to_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from manufacture to release, per product."""
    return measures.avg_days_to_release(Layers(spark, source_dir).fact_batch_release())


def measure_excursion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of shipments with a temperature excursion, per DC."""
    return measures.excursion_rate(Layers(spark, source_dir).fact_shipment())


def measure_sae_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of serious adverse events, per product through the event's batch."""
    layers = Layers(spark, source_dir)
    return measures.sae_rate(layers.fact_adverse_event(), layers.fact_batch_release())


def measure_on_time_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments delivered within five days, per DC."""
    return measures.on_time_shipments(Layers(spark, source_dir).fact_shipment())


def measure_inventory_below_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """DCs with stock below reorder point on the latest date, per region."""
    layers = Layers(spark, source_dir)
    return measures.inventory_below_reorder(layers.fact_inventory_snapshot(),
                                            layers.dim_distribution_center())


def measure_sae_rate_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly SAE rate per product against the same month a year earlier."""
    layers = Layers(spark, source_dir)
    return measures.sae_rate_yoy(layers.fact_adverse_event(), layers.fact_batch_release())


def report_shipment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipment volume, units and on-time share."""
    return reports.shipment_trend(Layers(spark, source_dir).fact_shipment())


def report_excursion_by_dc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Excursion rate per DC with name and country."""
    layers = Layers(spark, source_dir)
    return reports.excursion_by_dc(layers.fact_shipment(), layers.dim_distribution_center())


def report_reorder_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock positions below reorder point on the latest snapshot date."""
    return reports.reorder_alerts(Layers(spark, source_dir).fact_inventory_snapshot())


def report_reorder_alerts_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock positions below reorder point on each region's latest snapshot date."""
    layers = Layers(spark, source_dir)
    return reports.reorder_alerts_by_region(layers.fact_inventory_snapshot(),
                                            layers.dim_distribution_center())


def report_batch_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Release rate and days to release by product name and month."""
    layers = Layers(spark, source_dir)
    return reports.batch_quality(layers.fact_batch_release(), layers.dim_product())


def report_rejected_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected batch with its product name."""
    layers = Layers(spark, source_dir)
    return reports.rejected_batches(layers.fact_batch_release(), layers.dim_product())


def report_sae_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly SAE rate by product name."""
    layers = Layers(spark, source_dir)
    return reports.sae_trend(layers.fact_adverse_event(), layers.fact_batch_release(),
                             layers.dim_product())


def report_event_type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverse event counts by event type."""
    return reports.event_type_breakdown(Layers(spark, source_dir).fact_adverse_event())


def report_product_event_detail(spark: SparkSession, source_dir: str,
                                product: str = DEFAULT_PRODUCT,
                                viewer: str = DEFAULT_VIEWER) -> DataFrame:
    """One product's adverse events as the viewer may see them."""
    layers = Layers(spark, source_dir)
    member = is_member(layers.group_members(), viewer, ADMIN_GROUP)
    visible = row_filter(layers.fact_adverse_event(), member)
    return reports.product_event_detail(visible, layers.fact_batch_release(), product)


def report_site_performance(spark: SparkSession, source_dir: str,
                            viewer: str = DEFAULT_VIEWER) -> DataFrame:
    """Received shipments per site with the investigator masked for the viewer."""
    layers = Layers(spark, source_dir)
    member = is_member(layers.group_members(), viewer, ADMIN_GROUP)
    return reports.site_performance(layers.fact_shipment(),
                                    column_mask(layers.dim_site(), member))
