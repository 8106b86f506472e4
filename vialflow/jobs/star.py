"""Gold-layer jobs: dimensions, facts, monthly summaries and the ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..plans import gold
from ..plans.model import Layers
from ..plans.publish import materialize
from ..session import scratch_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as table ``name`` (its folder overwritten on every refresh)
    and return the stored table."""
    return materialize(spark, df, name, f"{scratch_path(spark, 'gold')}/{name}",
                       f"Gold table {name}")


def dim_site(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site dimension: conformed site columns without audit columns."""
    return stored(spark, Layers(spark, source_dir).dim_site(), "dim_site")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: conformed product columns without audit columns."""
    return stored(spark, Layers(spark, source_dir).dim_product(), "dim_product")


def dim_distribution_center(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution centre dimension without audit columns."""
    return stored(spark, Layers(spark, source_dir).dim_distribution_center(), "dim_distribution_center")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over the default reporting range."""
    return stored(spark, Layers(spark, source_dir).dim_date(), "dim_date")


def fact_batch_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per batch with release flags and days to release."""
    return stored(spark, Layers(spark, source_dir).fact_batch_release(), "fact_batch_release")


def fact_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per shipment with ship date key and transit days."""
    return stored(spark, Layers(spark, source_dir).fact_shipment(), "fact_shipment")


def fact_adverse_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per adverse event with report date key and serious flag."""
    return stored(spark, Layers(spark, source_dir).fact_adverse_event(), "fact_adverse_event")


def fact_inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day, DC and product with a below-reorder flag."""
    return stored(spark, Layers(spark, source_dir).fact_inventory_snapshot(), "fact_inventory_snapshot")


def gold_batch_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly batch release quality per product."""
    return stored(spark, Layers(spark, source_dir).gold_batch_quality_summary(), "gold_batch_quality_summary")


def gold_supply_chain_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly shipment KPIs per distribution centre."""
    return stored(spark, Layers(spark, source_dir).gold_supply_chain_kpis(), "gold_supply_chain_kpis")


def gold_safety_signal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly adverse event and SAE counts and SAE rate per product."""
    return stored(spark, Layers(spark, source_dir).gold_safety_signal_summary(), "gold_safety_signal_summary")


def safety_vs_release_ranking(spark: SparkSession, source_dir: str,
                              as_of: str | dt.datetime = gold.DEFAULT_AS_OF) -> DataFrame:
    """Which products had the worst recent SAE rate, and how was the release
    of batches made in the same month going? Ordered by SAE rate."""
    layers = Layers(spark, source_dir)
    return gold.safety_vs_release_ranking(layers.gold_safety_signal_summary(),
                                          layers.dim_product(),
                                          layers.gold_batch_quality_summary(),
                                          as_of=as_of)
