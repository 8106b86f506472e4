"""Publishing jobs: export the gold layer, register it, and serve it as views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..plans import publish
from ..plans.entities import ENTITIES
from ..plans.gold import GOLD_TABLES
from ..plans.model import Layers
from ..plans.refresh import build_gold
from ..session import scratch_path
from .quality import check_inputs, run_suite


def refuse_overlap(layers: Layers, root: str) -> None:
    """Raise if an export to ``root`` could touch the landing tables."""
    publish.check_target(root, {spec.name: layers.landing(spec.name) for spec in ENTITIES})


def gold_tables(layers: Layers) -> dict[str, DataFrame]:
    """The eleven gold tables, built and stored below the shared folder."""
    folder = scratch_path(layers.spark, "gold")
    return build_gold(layers.spark, layers, lambda name: f"{folder}/{name}")


def export_gold(spark: SparkSession, source_dir: str, root: str | None = None) -> tuple[str, DataFrame]:
    layers = Layers(spark, source_dir)
    root = scratch_path(spark, "gold-export") if root is None else root
    if not root:
        return root, publish.export_tables(spark, {}, root)
    refuse_overlap(layers, root)
    return root, publish.export_tables(spark, gold_tables(layers), root)


def export_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Copy the eleven gold tables to ``<root>/<table>`` as Parquet (a fresh
    scratch root by default); rows read back per table. An empty root text
    writes nothing."""
    return export_gold(spark, source_dir, root)[1]


def register_external_table(spark: SparkSession, source_dir: str,
                            schema: str = "gold_export") -> DataFrame:
    """Export the gold tables, then register each folder as an external table
    in ``schema``; row counts are read through the registered names."""
    root, counts = export_gold(spark, source_dir)
    counts.collect()
    return publish.register_external_tables(spark, root, list(GOLD_TABLES), schema)


def gold_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the gold tables and the check log with type, tag and
    missing values, read back from the named tables."""
    layers = Layers(spark, source_dir)
    checked = check_inputs(layers.on_stored(gold_tables(layers)))
    log_path = scratch_path(spark, "dq-results")
    run_suite(layers, log_path, tables=checked)
    publish.register_table(spark, "dq_results", log_path, "Results of all table checks")
    return reduce(DataFrame.unionByName, [publish.describe_columns(spark, name)
                                          for name in (*GOLD_TABLES, "dq_results")])


def serving_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the gold tables, then expose each as a SQL view over its files."""
    root, counts = export_gold(spark, source_dir)
    counts.collect()
    return publish.serving_views(spark, root, list(GOLD_TABLES))
