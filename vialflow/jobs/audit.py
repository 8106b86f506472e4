"""Audit jobs: from results back to landed files, and from landed rows to what
became of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, tracing
from ..plans.entities import (ADVERSE_EVENTS, BATCHES, ENTITIES, LANDED_FILE, REGISTRY_RECORDS,
                              SHIPMENTS)
from ..plans.model import Layers
from ..plans.publish import materialize
from ..session import scratch_path


def landing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed row of every file accounted for: repeated, dropped by a rule
    or kept. The dropped rows are set aside in the table ``quarantined_rows``."""
    layers = Layers(spark, source_dir)
    root = scratch_path(spark, "reconciliation")
    # Stored once: both the counts and the quarantine read it.
    reduce(DataFrame.unionByName, [audit.row_outcomes(layers.bronze(spec.name), spec) for spec in ENTITIES]
           ).write.parquet(f"{root}/outcomes")
    outcomes = spark.read.parquet(f"{root}/outcomes")
    materialize(spark, outcomes.where(F.size("failed_rules") > 0).drop("warned"), "quarantined_rows",
                f"{root}/quarantined_rows", "Landed rows dropped by a rule, with the rules they fail")
    landed = reduce(DataFrame.unionByName, [layers.landing(spec.name).select(
        F.lit(spec.name).alias("entity"), LANDED_FILE) for spec in ENTITIES])
    return audit.reconcile(landed, outcomes)


def record_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which value of which record changed, from what to what, when and in which file."""
    layers = Layers(spark, source_dir)
    return reduce(DataFrame.unionByName, [audit.record_changes(layers.landing(spec.name), spec)
                                          for spec in ENTITIES])


def gold_source_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed files, load times and systems behind every monthly summary row."""
    layers = Layers(spark, source_dir)
    batches = layers.silver(BATCHES.name)
    parts = [audit.trace_rows(batches, "gold_batch_quality_summary", "product_id", "manufacture_date"),
             audit.trace_rows(layers.silver(SHIPMENTS.name), "gold_supply_chain_kpis", "dc_id", "ship_date"),
             audit.trace_events(layers.silver(ADVERSE_EVENTS.name), batches, "gold_safety_signal_summary")]
    return reduce(DataFrame.unionByName, parts).select(*audit.TRACE_KEYS, "ingested_ts", "rows_used")


def batch_site_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sites received a batch, and the adverse events reported there."""
    layers = Layers(spark, source_dir)
    return tracing.batch_sites(layers.fact_shipment(), layers.fact_adverse_event(), layers.fact_batch_release())


def registry_site_crossref(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trial sites against the public registry. Lines that can't be read are set
    aside with their file in the table ``unreadable_registry_lines``."""
    layers = Layers(spark, source_dir)
    lines = layers.landing(REGISTRY_RECORDS).where(F.col(LANDED_FILE).endswith(".json"))
    parsed = tracing.parsed_records(lines)
    materialize(spark, parsed.where("record is null").select(LANDED_FILE, "doc"), "unreadable_registry_lines",
                scratch_path(spark, "unreadable-registry-lines"), "Registry lines that are no complete record")
    return tracing.registry_sites(tracing.latest_records(parsed), layers.dim_site())
