"""The full refresh run: landed files to governed, exported gold tables.

Stages run in a line, each reading what the previous one stored:

1. bronze streams ingest what has landed of the seven entities, as CSV files
   or in landing tables;
2. silver streams conform the new bronze rows;
3. the eleven gold tables are rebuilt from silver and stored;
4. the 25 quality checks run over the stored tables and are appended to
   the results log;
5. the gate stops the run (raising after the log is written) when any check
   failed, so governance and export never see unchecked tables; gold tables
   already written stay;
6. governance creates the viewer's views and attaches the tags;
7. the gold tables are exported and registered as external tables.

Rerunning with no new files adds no bronze or silver rows and rewrites gold
with the same content; only a new log run is added.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType)

from ..operators import governance, quality
from ..sources.tables import landing_table_path
from ..streaming.bronze import (BronzeLocations, await_queries, bronze_schema, read_bronze,
                               start_ingest, start_table_ingest)
from ..streaming.silver import SilverLocations, read_silver, start_conform
from . import publish
from .entities import ENTITIES, EntitySpec
from .gold import GOLD_TABLES, SUMMARIES
from .model import Layers
from ..operators.conform import silver_columns

RUN_SCHEMA = StructType([StructField("table_name", StringType(), False),
                         StructField("row_count", LongType(), False),
                         StructField("exported", BooleanType(), False)])


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the stored layers below one shared root."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, spec: EntitySpec) -> BronzeLocations:
        return BronzeLocations(table=self._p("bronze", spec.name),
                               checkpoint=self._p("_checkpoints", "bronze", spec.name),
                               schema_file=self._p("_schemas", spec.name, "columns.json"))

    def silver(self, spec: EntitySpec) -> SilverLocations:
        return SilverLocations(table=self._p("silver", spec.name),
                               checkpoint=self._p("_checkpoints", "silver", spec.name),
                               seen_keys=self._p("_state", "silver", spec.name),
                               metrics=self._p("_metrics", "silver", spec.name))

    def gold(self, name: str) -> str:
        return self._p("gold", name)

    @property
    def results_log(self) -> str:
        return self._p("dq_results")


# Starts the bronze stream of an entity into its locations.
StartBronze = Callable[[EntitySpec, BronzeLocations], StreamingQuery]


def from_landed_files(spark: SparkSession, landing_root: str,
                      single_line: Collection[str] = ()) -> StartBronze:
    """Bronze streams over landed CSV files below ``landing_root``. Entities in
    ``single_line`` have one line per row, so their large files are split."""
    return lambda spec, bronze: start_ingest(spark, spec, landing_root, bronze,
                                             multi_line=spec.name not in single_line)


def from_landing_tables(spark: SparkSession, source_dir: str) -> StartBronze:
    """Bronze streams over the Parquet landing tables in ``source_dir``."""
    return lambda spec, bronze: start_table_ingest(
        spark, spec, landing_table_path(source_dir, spec.name), bronze)


def run_streams(spark: SparkSession, start_bronze: StartBronze, warehouse: Warehouse) -> None:
    """Bronze then silver streams of every entity, each until caught up. The
    seven streams of a layer are independent and run concurrently."""
    await_queries([start_bronze(spec, warehouse.bronze(spec)) for spec in ENTITIES])
    await_queries([start_conform(spark, spec, warehouse.bronze(spec), warehouse.silver(spec))
                   for spec in ENTITIES])
    # Each registration lists its folder; the fourteen are independent once
    # their schema exists.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{publish.DEFAULT_SCHEMA}")
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        list(pool.map(lambda spec: register_bronze(spark, spec, warehouse.bronze(spec)), ENTITIES))
        list(pool.map(lambda spec: register_silver(spark, spec, warehouse.silver(spec)), ENTITIES))


def register_bronze(spark: SparkSession, spec: EntitySpec, locations: BronzeLocations) -> str:
    """Register an entity's bronze table with all its columns, also those that
    no file or only later files carry; returns its full name."""
    return publish.register_table(spark, spec.bronze_table, locations.table,
                                  f"Raw {spec.description.lower()}", {"quality": "bronze"},
                                  columns=bronze_schema(spark, spec, locations))


def register_silver(spark: SparkSession, spec: EntitySpec, locations: SilverLocations) -> str:
    """Register an entity's silver table; returns its full name."""
    return publish.register_table(spark, spec.silver_table, locations.table,
                                  f"Conformed {spec.description.lower()}", {"quality": "silver"})


def run_bronze_stream(spark: SparkSession, spec: EntitySpec, start_bronze: StartBronze,
                      warehouse: Warehouse) -> DataFrame:
    """Append what has landed since the last run to the entity's bronze table,
    register it and return it."""
    await_queries([start_bronze(spec, warehouse.bronze(spec))])
    register_bronze(spark, spec, warehouse.bronze(spec))
    return read_bronze(spark, spec, warehouse.bronze(spec))


def run_silver_stream(spark: SparkSession, spec: EntitySpec, start_bronze: StartBronze,
                      warehouse: Warehouse) -> DataFrame:
    """One incremental run of a single entity: its bronze stream, then its
    silver stream. Returns the stored silver table."""
    run_bronze_stream(spark, spec, start_bronze, warehouse)
    await_queries([start_conform(spark, spec, warehouse.bronze(spec), warehouse.silver(spec))])
    return spark.table(register_silver(spark, spec, warehouse.silver(spec))).select(*silver_columns(spec))


def stored_layers(spark: SparkSession, warehouse: Warehouse) -> Layers:
    """Layers whose silver tables are the ones the streams stored."""
    return Layers(spark, source_dir="", silver_source=lambda spec: read_silver(
        spark, warehouse.silver(spec), silver_columns(spec)))


def build_gold(spark: SparkSession, layers: Layers, path_of: Callable[[str], str]) -> dict[str, DataFrame]:
    """Build, store and register the eleven gold tables; returns them as stored.

    Dimensions and facts come first (written concurrently), and the summaries
    are built from the stored facts, so each source is conformed only once.
    """
    def store(names: Iterable[str], source: Layers) -> dict[str, DataFrame]:
        # Classification tags are stored with the columns and so reach every copy.
        publish.write_tables({name: (governance.tag_columns(source.gold_table(name), name), path_of(name))
                              for name in names})
        return {name: spark.table(publish.register_table(spark, name, path_of(name), f"Gold table {name}"))
                for name in names}

    stored = store([n for n in GOLD_TABLES if n not in SUMMARIES], layers)
    stored |= store(SUMMARIES, layers.on_stored(stored))
    return {name: stored[name] for name in GOLD_TABLES}


def check_tables(spark: SparkSession, warehouse: Warehouse,
                 gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    tables = dict(gold)
    for spec in ENTITIES:
        tables[spec.bronze_table] = read_bronze(spark, spec, warehouse.bronze(spec))
    return tables


def full_refresh(spark: SparkSession, start_bronze: StartBronze, warehouse_root: str,
                 group_members: DataFrame, export_root: str, viewer: str,
                 run_ts: dt.datetime | None = None, export_schema: str = "gold_export",
                 stop_on_failure: bool = True) -> DataFrame:
    """Run every stage; returns one row per gold table with its row count and
    whether it was exported.

    When any check fails, nothing is governed or exported. The run then raises
    :class:`quality.QualityGateError` after the results are logged, or, without
    ``stop_on_failure``, returns the rows with ``exported`` false.
    """
    warehouse = Warehouse(warehouse_root)
    run_streams(spark, start_bronze, warehouse)
    gold = build_gold(spark, stored_layers(spark, warehouse), warehouse.gold)
    counts = {row["table_name"]: row["row_count"] for row in publish.count_rows(
        spark, {name: warehouse.gold(name) for name in GOLD_TABLES}).collect()}

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    checks = quality.run_checks(check_tables(spark, warehouse, gold))
    quality.append_log(quality.stamp_run(checks, run_ts), warehouse.results_log)
    publish.register_table(spark, "dq_results", warehouse.results_log, "Results of all table checks")
    exported = False
    try:
        quality.enforce_gate(quality.gate(quality.read_log(spark, warehouse.results_log)))
    except quality.QualityGateError:
        if stop_on_failure:
            raise
    else:
        member = governance.is_member(group_members, viewer)
        governance.governed_views(spark, gold["dim_site"], gold["fact_adverse_event"], viewer, member,
                                  extra_tagged={"fact_batch_release": gold["fact_batch_release"]})
        publish.export_tables(spark, gold, export_root)
        exported = bool(export_root)
        if exported:
            publish.register_external_tables(spark, export_root, list(GOLD_TABLES), export_schema)
    return spark.createDataFrame([(n, int(counts[n]), exported) for n in GOLD_TABLES], RUN_SCHEMA)
