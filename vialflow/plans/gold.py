"""Gold layer of the domain: dimensions, facts and monthly summaries.

Each builder takes conformed (silver) DataFrames and returns a batch
DataFrame with a fixed column order. Audit columns never reach gold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import (add_months_to_instant, date_key,
                               first_date_not_before, month_start,
                               parse_instant)

DIM_SITE_COLUMNS = ["site_id", "site_name", "country", "region", "therapeutic_area",
                    "principal_investigator", "activation_date", "status"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "ndc_code", "dosage_form", "strength_mg",
                       "therapeutic_area", "is_active"]
DIM_DC_COLUMNS = ["dc_id", "dc_name", "country", "region", "capacity_units"]

GOLD_TABLES = ("dim_date", "dim_site", "dim_product", "dim_distribution_center",
               "fact_batch_release", "fact_shipment", "fact_adverse_event",
               "fact_inventory_snapshot", "gold_batch_quality_summary",
               "gold_supply_chain_kpis", "gold_safety_signal_summary")
# The gold tables that are built from facts.
SUMMARIES = GOLD_TABLES[8:]


def dim_site(silver_sites: DataFrame) -> DataFrame:
    return silver_sites.select(*DIM_SITE_COLUMNS)


def dim_product(silver_products: DataFrame) -> DataFrame:
    return silver_products.select(*DIM_PRODUCT_COLUMNS)


def dim_distribution_center(silver_dcs: DataFrame) -> DataFrame:
    return silver_dcs.select(*DIM_DC_COLUMNS)


def fact_batch_release(silver_batches: DataFrame, *also: str) -> DataFrame:
    """One row per batch with release flags and days to release (any status);
    columns named in ``also`` are kept."""
    return silver_batches.select(
        "batch_id", "product_id", "manufacture_date", "expiry_date", "batch_size_units",
        "qc_status",
        (F.col("qc_status") == F.lit("Released")).alias("is_released"),
        (F.col("qc_status") == F.lit("Rejected")).alias("is_rejected"),
        rules.days_to_release("manufacture_date", "qc_release_date").alias("days_to_release"),
        *also,
    )


def fact_shipment(silver_shipments: DataFrame, *also: str) -> DataFrame:
    """One row per shipment with its ship date key and transit days."""
    return silver_shipments.select(
        "shipment_id", "batch_id", "dc_id", "site_id", "ship_date", "received_date",
        date_key("ship_date").alias("ship_date_key"),
        "quantity_units", "carrier", "temperature_excursion_flag",
        rules.transit_days("ship_date", "received_date").alias("transit_days"),
        *also,
    )


def fact_adverse_event(silver_events: DataFrame, *also: str) -> DataFrame:
    """One row per adverse event with its report date key and serious flag."""
    return silver_events.select(
        "event_id", "batch_id", "site_id", "report_date",
        date_key("report_date").alias("report_date_key"),
        "severity", "event_type", "patient_age_band", "patient_sex", "reconciled_flag",
        rules.is_serious_event("severity").alias("is_serious"),
        *also,
    )


def fact_inventory_snapshot(silver_inventory: DataFrame) -> DataFrame:
    """One row per day, DC and product with a strict below-reorder flag."""
    return silver_inventory.select(
        "snapshot_date", date_key("snapshot_date").alias("snapshot_date_key"),
        "dc_id", "product_id", "on_hand_qty", "reorder_point",
        rules.is_below_reorder("on_hand_qty", "reorder_point").alias("is_below_reorder"),
    )


def gold_batch_quality_summary(fact_batches: DataFrame) -> DataFrame:
    """Monthly batch release quality per product."""
    grouped = fact_batches.groupBy(
        "product_id", month_start("manufacture_date").alias("mfg_month")).agg(
        F.count(F.lit(1)).alias("batches_total"),
        F.count_if(F.col("is_released")).alias("batches_released"),
        F.count_if(F.col("is_rejected")).alias("batches_rejected"),
        F.avg("days_to_release").alias("avg_days_to_release"))
    return grouped.withColumn(
        "release_rate_pct", rules.release_rate_pct("batches_released", "batches_total"))


def gold_supply_chain_kpis(fact_shipments: DataFrame) -> DataFrame:
    """Monthly shipment volume, transit time and excursion rate per DC."""
    grouped = fact_shipments.groupBy(
        "dc_id", month_start("ship_date").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("shipments_total"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.count_if(F.col("temperature_excursion_flag")).alias("excursions_total"))
    return grouped.withColumn(
        "excursion_rate_pct", rules.excursion_rate_pct("excursions_total", "shipments_total"))


def events_with_product(fact_events: DataFrame, fact_batches: DataFrame) -> DataFrame:
    """Each event with its batch's product_id (NULL when the batch is unknown)."""
    batches = fact_batches.select("batch_id", F.col("product_id").alias("_batch_product"))
    joined = fact_events.join(batches, "batch_id", "left")
    return joined.withColumnRenamed("_batch_product", "product_id")


def gold_safety_signal_summary(fact_events: DataFrame, fact_batches: DataFrame) -> DataFrame:
    """Monthly adverse event and SAE counts and SAE rate per product.

    Events are first counted per (batch, month), so the join to batches moves
    one row per batch and month instead of one per event; the counts are then
    summed per product.
    """
    per_batch = fact_events.groupBy(
        "batch_id", month_start("report_date").alias("report_month")).agg(
        F.count(F.lit(1)).alias("events_total"),
        F.count_if(F.col("is_serious")).alias("sae_total"))
    with_product = events_with_product(per_batch, fact_batches)
    grouped = with_product.groupBy("product_id", "report_month").agg(
        F.sum("events_total").alias("events_total"),
        F.sum("sae_total").alias("sae_total"))
    return grouped.withColumn("sae_rate_pct", rules.sae_rate_pct("sae_total", "events_total"))


DEFAULT_AS_OF = "2026-07-01 00:00:00"


def safety_vs_release_ranking(safety: DataFrame, products: DataFrame, quality: DataFrame,
                              as_of: str | dt.datetime = DEFAULT_AS_OF,
                              months_back: int = 3) -> DataFrame:
    """Products ranked by recent SAE rate, next to the release performance of
    batches made in the same month.

    Keeps summary months on or after ``as_of`` minus ``months_back`` months
    (a month start exactly on the cutoff counts), inner-joins products so
    unknown products drop out, and left-joins the batch quality summary on
    product and month. Sorted by SAE rate descending, then product and month.
    """
    cutoff = add_months_to_instant(parse_instant(as_of), -months_back)
    first_month = first_date_not_before(cutoff)
    recent = safety.filter(F.col("report_month") >= F.lit(first_month))
    named = recent.join(products.select("product_id", "product_name"), "product_id", "inner")
    release = quality.select(
        "product_id", F.col("mfg_month").alias("report_month"),
        "avg_days_to_release", "release_rate_pct")
    ranked = named.join(release, ["product_id", "report_month"], "left")
    return ranked.select(
        "product_id", "product_name", "sae_total", "events_total", "sae_rate_pct",
        "avg_days_to_release", "release_rate_pct", "report_month",
    ).orderBy(F.desc("sae_rate_pct"), F.asc("product_id"), F.asc("report_month"))
