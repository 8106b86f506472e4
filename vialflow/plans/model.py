"""Batch composition of the layers from landing tables.

``Layers`` builds each table lazily and at most once per instance, so a job
that needs silver batches twice (for a fact and for a summary) plans it once.
Nothing is computed until an action runs; Catalyst sees each job whole.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ..operators import star
from ..operators.conform import (conform_types, first_per_key,
                                 lineage_columns, silver_from_bronze)
from ..sources.tables import read_landing_table
from . import gold
from .entities import (ADVERSE_EVENTS, BATCHES, DISTRIBUTION_CENTERS,
                       GROUP_MEMBERS, INGESTED_TS, INVENTORY, PRODUCTS,
                       SHIPMENTS, SITES, SOURCE_FILE, EntitySpec, entity)


class Layers:
    """Lazily built bronze, silver and gold DataFrames over one landing source.

    ``silver_source`` may replace the batch silver builder, for example with
    tables written by the incremental streams.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 silver_source: Callable[[EntitySpec], DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._silver_source = silver_source
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # landing and bronze -------------------------------------------------
    def landing(self, name: str) -> DataFrame:
        return self._memo(f"landing:{name}", lambda: read_landing_table(self.spark, self.source_dir, name))

    def group_members(self) -> DataFrame:
        return self.landing(GROUP_MEMBERS)

    def bronze(self, name: str) -> DataFrame:
        spec = entity(name)
        return self._memo(f"bronze:{name}", lambda: lineage_columns(self.landing(name), spec))

    # silver -------------------------------------------------------------
    def first_arrivals(self, name: str) -> DataFrame:
        """Deduplicated, typed rows before any rule is applied."""
        spec = entity(name)
        return self._memo(f"first:{name}", lambda: conform_types(first_per_key(
            self.bronze(name).select(*spec.column_names, INGESTED_TS, SOURCE_FILE),
            spec.keys, [INGESTED_TS, SOURCE_FILE]), spec))

    def silver(self, name: str) -> DataFrame:
        spec = entity(name)
        if self._silver_source is not None:
            return self._memo(f"silver:{name}", lambda: self._silver_source(spec))
        return self._memo(f"silver:{name}", lambda: silver_from_bronze(self.bronze(name), spec))

    # gold ---------------------------------------------------------------
    def dim_date(self) -> DataFrame:
        return self._memo("dim_date", lambda: star.dim_date(self.spark))

    def dim_site(self) -> DataFrame:
        return self._memo("dim_site", lambda: gold.dim_site(self.silver(SITES.name)))

    def dim_product(self) -> DataFrame:
        return self._memo("dim_product", lambda: gold.dim_product(self.silver(PRODUCTS.name)))

    def dim_distribution_center(self) -> DataFrame:
        return self._memo("dim_distribution_center",
                          lambda: gold.dim_distribution_center(
                              self.silver(DISTRIBUTION_CENTERS.name)))

    def fact_batch_release(self) -> DataFrame:
        return self._memo("fact_batch_release",
                          lambda: gold.fact_batch_release(self.silver(BATCHES.name)))

    def fact_shipment(self) -> DataFrame:
        return self._memo("fact_shipment", lambda: gold.fact_shipment(self.silver(SHIPMENTS.name)))

    def fact_adverse_event(self) -> DataFrame:
        return self._memo("fact_adverse_event",
                          lambda: gold.fact_adverse_event(self.silver(ADVERSE_EVENTS.name)))

    def fact_inventory_snapshot(self) -> DataFrame:
        return self._memo("fact_inventory_snapshot",
                          lambda: gold.fact_inventory_snapshot(self.silver(INVENTORY.name)))

    def gold_batch_quality_summary(self) -> DataFrame:
        return self._memo("gold_batch_quality_summary",
                          lambda: gold.gold_batch_quality_summary(self.fact_batch_release()))

    def gold_supply_chain_kpis(self) -> DataFrame:
        return self._memo("gold_supply_chain_kpis",
                          lambda: gold.gold_supply_chain_kpis(self.fact_shipment()))

    def gold_safety_signal_summary(self) -> DataFrame:
        return self._memo("gold_safety_signal_summary",
                          lambda: gold.gold_safety_signal_summary(self.fact_adverse_event(),
                                                                  self.fact_batch_release()))

    def gold_table(self, name: str) -> DataFrame:
        if name not in gold.GOLD_TABLES:
            raise KeyError(f"unknown gold table {name!r}")
        return getattr(self, name)()

    def on_stored(self, tables: Mapping[str, DataFrame]) -> Layers:
        """The same layers with ``tables`` (stored gold tables by name) in place
        of their plans, so whatever builds on them reads them back."""
        layers = Layers(self.spark, self.source_dir, self._silver_source)
        layers._cache = {**self._cache, **tables}
        for name in gold.SUMMARIES:
            if name not in tables:
                layers._cache.pop(name, None)
        return layers
