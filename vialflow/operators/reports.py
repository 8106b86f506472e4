"""Report datasets behind the dashboard pages: trends, breakdowns, alerts
and detail lists. Rates are unrounded fractions, NULL for a zero denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import month_start
from .measures import event_counts_by_product


def shipment_trend(fact_shipments: DataFrame) -> DataFrame:
    """Monthly shipment count, units and on-time share."""
    return fact_shipments.groupBy(month_start("ship_date").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("quantity_units").cast("bigint").alias("quantity_units"),
        F.count_if(rules.is_on_time("transit_days")).alias("on_time_shipments"),
    ).withColumn("on_time_share", rules.fraction("on_time_shipments", "shipments"))


def excursion_by_dc(fact_shipments: DataFrame, dim_dc: DataFrame) -> DataFrame:
    """Excursion rate per DC with its name and country (NULL when unknown)."""
    counts = fact_shipments.groupBy("dc_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("temperature_excursion_flag")).alias("excursions"))
    names = dim_dc.select(F.col("dc_id").alias("_dc"), "dc_name", "country")
    joined = counts.join(names, F.col("dc_id") == F.col("_dc"), "left")
    return joined.select("dc_id", "dc_name", "country", "shipments", "excursions",
                         rules.fraction("excursions", "shipments").alias("excursion_rate"))


def reorder_alerts(fact_inventory: DataFrame) -> DataFrame:
    """Positions strictly below their reorder point on the latest snapshot date
    of the whole fact (the date is found first, then filtered)."""
    latest = fact_inventory.agg(F.max("snapshot_date")).scalar()
    on_latest = fact_inventory.filter((F.col("snapshot_date") == latest)
                                      & F.coalesce(F.col("is_below_reorder"), F.lit(False)))
    return on_latest.select("snapshot_date", "dc_id", "product_id", "on_hand_qty",
                            "reorder_point")


def reorder_alerts_by_region(fact_inventory: DataFrame, dim_dc: DataFrame) -> DataFrame:
    """Positions strictly below their reorder point on the latest snapshot
    date of their DC's region (the grain of the below-reorder measure), so a
    region whose feed stops early still shows its last known alerts. DCs
    without a known region form one NULL region."""
    regions = dim_dc.select(F.col("dc_id").alias("_dc"), "region")
    with_region = fact_inventory.join(regions, F.col("dc_id") == F.col("_dc"), "left")
    latest = with_region.groupBy(F.col("region").alias("_r")).agg(
        F.max("snapshot_date").alias("_d"))
    on_latest = with_region.join(
        latest, F.col("region").eqNullSafe(F.col("_r")) & (F.col("snapshot_date") == F.col("_d")),
        "inner")
    below = on_latest.filter(F.coalesce(F.col("is_below_reorder"), F.lit(False)))
    return below.select("region", "snapshot_date", "dc_id", "product_id", "on_hand_qty",
                        "reorder_point")


def batch_quality(fact_batches: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Release rate and mean days to release by product name and month.

    Counted per product and month first, so the join to product names moves
    one row per product-month; products sharing a name then fall together.
    """
    per_product = fact_batches.groupBy(
        "product_id", month_start("manufacture_date").alias("mfg_month")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("is_released")).alias("released"),
        F.sum("days_to_release").alias("days_sum"),
        F.count("days_to_release").alias("days_n"))
    names = dim_product.select(F.col("product_id").alias("_p"), "product_name")
    joined = per_product.join(names, F.col("product_id") == F.col("_p"), "left")
    grouped = joined.groupBy("product_name", "mfg_month").agg(
        F.sum("batches").alias("batches"), F.sum("released").alias("released"),
        F.sum("days_sum").alias("days_sum"), F.sum("days_n").alias("days_n"))
    return grouped.select(
        "product_name", "mfg_month", "batches",
        rules.fraction("released", "batches").alias("release_rate"),
        F.try_divide(F.col("days_sum").cast("double"), F.col("days_n").cast("double"))
        .alias("avg_days_to_release"))


def rejected_batches(fact_batches: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every rejected batch with its product name (NULL when unknown)."""
    rejected = fact_batches.filter(F.coalesce(F.col("is_rejected"), F.lit(False)))
    names = dim_product.select(F.col("product_id").alias("_p"), "product_name")
    joined = rejected.join(names, F.col("product_id") == F.col("_p"), "left")
    return joined.select("batch_id", "product_id", "product_name", "manufacture_date",
                         "batch_size_units", "qc_status")


def sae_trend(fact_events: DataFrame, fact_batches: DataFrame,
              dim_product: DataFrame) -> DataFrame:
    """Monthly SAE rate by product name, through each event's batch."""
    dated = fact_events.withColumn("report_month", month_start("report_date"))
    per_product = event_counts_by_product(dated, fact_batches, ("report_month",))
    names = dim_product.select(F.col("product_id").alias("_p"), "product_name")
    joined = per_product.join(names, F.col("product_id") == F.col("_p"), "left")
    grouped = joined.groupBy("product_name", "report_month").agg(
        F.sum("events").alias("events"), F.sum("sae_events").alias("sae_events"))
    return grouped.withColumn("sae_rate", rules.fraction("sae_events", "events"))


def event_type_breakdown(fact_events: DataFrame) -> DataFrame:
    return fact_events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def product_event_detail(visible_events: DataFrame, fact_batches: DataFrame,
                         product_id: str) -> DataFrame:
    """The events a viewer may see whose batch belongs to ``product_id``."""
    batches = fact_batches.filter(F.col("product_id") == F.lit(product_id)).select("batch_id")
    return visible_events.join(batches, "batch_id", "left_semi").select(*visible_events.columns)


def site_performance(fact_shipments: DataFrame, masked_sites: DataFrame) -> DataFrame:
    """Received shipments per site with the site name and the investigator as
    the viewer's masked site dimension shows them."""
    received = fact_shipments.filter(F.col("received_date").isNotNull()).groupBy(
        "site_id").agg(F.count(F.lit(1)).alias("shipments_received"))
    sites = masked_sites.select(F.col("site_id").alias("_s"), "site_name",
                                "principal_investigator")
    joined = received.join(sites, F.col("site_id") == F.col("_s"), "left")
    return joined.select("site_id", "site_name", "principal_investigator", "shipments_received")
