"""Streaming jobs: bronze and silver tables kept up to date from landing tables.

Each call ingests what has landed since the warehouse's last run. By default it
starts with a new warehouse in the shared folder, so it ingests everything.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..plans.entities import ENTITIES, GROUP_MEMBERS, entity
from ..plans.publish import DEFAULT_SCHEMA
from ..plans.refresh import (Warehouse, from_landing_tables, full_refresh, run_bronze_stream,
                             run_silver_stream)
from ..session import scratch_path
from ..sources.tables import read_landing_table
from ..streaming.silver import read_rule_metrics
from .analytics import DEFAULT_VIEWER


def bronze(spark: SparkSession, source_dir: str, name: str, warehouse: str | None = None) -> DataFrame:
    """The bronze table of entity ``name`` after ingesting what is new."""
    return run_bronze_stream(spark, entity(name), from_landing_tables(spark, source_dir),
                             Warehouse(warehouse or scratch_path(spark, "warehouse")))


def silver(spark: SparkSession, source_dir: str, name: str, warehouse: str | None = None) -> DataFrame:
    """The silver table of entity ``name`` after conforming what is new."""
    return run_silver_stream(spark, entity(name), from_landing_tables(spark, source_dir),
                             Warehouse(warehouse or scratch_path(spark, "warehouse")))


def bronze_clinical_trial_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the trial sites once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "clinical_trial_sites")


def bronze_drug_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the products once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "drug_products")


def bronze_distribution_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the distribution centres once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "distribution_centers")


def bronze_drug_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the batches once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "drug_batches")


def bronze_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the shipments once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "shipments")


def bronze_adverse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the adverse events once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "adverse_events")


def bronze_inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of the inventory snapshots once, as text, with ingest time and file."""
    return bronze(spark, source_dir, "inventory_snapshots")


def silver_clinical_trial_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trial sites, one row per site_id, with audit columns."""
    return silver(spark, source_dir, "clinical_trial_sites")


def silver_drug_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed products, one row per product_id, with audit columns."""
    return silver(spark, source_dir, "drug_products")


def silver_distribution_centers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed distribution centres, one row per dc_id, with audit columns."""
    return silver(spark, source_dir, "distribution_centers")


def silver_drug_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed batches, one row per batch_id, with audit columns."""
    return silver(spark, source_dir, "drug_batches")


def silver_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed shipments, one row per shipment_id, with audit columns."""
    return silver(spark, source_dir, "shipments")


def silver_adverse_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed adverse events, one row per event_id, with audit columns."""
    return silver(spark, source_dir, "adverse_events")


def silver_inventory_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed inventory snapshots, one row per snapshot_date, dc_id and product_id, with audit columns."""
    return silver(spark, source_dir, "inventory_snapshots")


def silver_rule_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass and fail counts of the row rules, summed over all silver micro-batches."""
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    checked = [spec for spec in ENTITIES if spec.rules]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{DEFAULT_SCHEMA}")
    with ThreadPoolExecutor(max_workers=len(checked)) as pool:
        list(pool.map(lambda spec: silver(spark, source_dir, spec.name, warehouse.root), checked))
    return reduce(DataFrame.unionByName, [read_rule_metrics(spark, warehouse.silver(spec)) for spec in checked])


def full_refresh_job(spark: SparkSession, source_dir: str, stop_on_failure: bool = True) -> DataFrame:
    """Landing to governed, exported gold tables; ends with an error if a check fails."""
    return full_refresh(spark, from_landing_tables(spark, source_dir), scratch_path(spark, "warehouse"),
                        read_landing_table(spark, source_dir, GROUP_MEMBERS), scratch_path(spark, "export"),
                        DEFAULT_VIEWER, stop_on_failure=stop_on_failure)


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full refresh as a report: its rows tell whether the tables were exported."""
    return full_refresh_job(spark, source_dir, stop_on_failure=False)
