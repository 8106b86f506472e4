"""Quality jobs: the individual check families, the logged suite, the gate,
the results history and the health summary."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_end
from ..operators import quality
from ..plans.entities import ENTITIES, INGESTED_TS, LANDED_TS
from ..plans.model import Layers
from ..plans.publish import write_tables
from ..session import scratch_path

FRESH_SOURCES = {"bronze_shipments": "shipments",
                 "bronze_adverse_events": "adverse_events",
                 "bronze_inventory_snapshots": "inventory_snapshots"}
# The entity behind each checked gold table.
CHECKED_ENTITIES = {"fact_shipment": "shipments", "fact_adverse_event": "adverse_events",
                    "fact_batch_release": "drug_batches", "dim_site": "clinical_trial_sites",
                    "dim_product": "drug_products", "dim_distribution_center": "distribution_centers"}
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def checked_columns(suite: quality.SuiteSpec = quality.DEFAULT_SUITE) -> dict[str, list[str]]:
    """The columns that the suite's checks read of each gold table."""
    columns: dict[str, list[str]] = {t: [*required, suite.keys[t]] for t, required in suite.required.items()}
    for table, key in suite.keys.items():
        columns.setdefault(table, [key])
    for child, fk, parent, pk in suite.foreign_keys:
        columns[child].append(fk)
        columns[parent].append(pk)
    return {table: list(dict.fromkeys(names)) for table, names in columns.items()}


def check_inputs(layers: Layers, stored: bool = False) -> dict[str, DataFrame]:
    """The gold and bronze tables the suite reads, by name.

    With ``stored`` the checked columns of each gold table are built once and
    written to the shared folder before the checks read them; without, every
    check re-plans the table from the landing data (fine for a single check
    family, wasteful for the whole suite).
    """
    tables = {name: layers.gold_table(name).select(*columns) for name, columns in checked_columns().items()}
    if stored:
        tables = stored_inputs(layers.spark, tables)
    for table, entity in FRESH_SOURCES.items():
        tables[table] = layers.bronze(entity)
    return tables


def stored_inputs(spark: SparkSession, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    root = scratch_path(spark, "dq-inputs")
    write_tables({name: (df, f"{root}/{name}") for name, df in tables.items()}, max_parallel=len(tables))
    return {name: spark.read.parquet(f"{root}/{name}") for name in tables}


def dq_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required-column NULL checks on the three facts (11 rows)."""
    tables = check_inputs(Layers(spark, source_dir))
    return reduce(DataFrame.unionByName, [
        quality.completeness(tables[t], t, cols)
        for t, cols in quality.DEFAULT_SUITE.required.items()])


def dq_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key uniqueness on three facts and three dimensions (6 rows)."""
    tables = check_inputs(Layers(spark, source_dir))
    return reduce(DataFrame.unionByName, [
        quality.uniqueness(tables[t], t, key) for t, key in quality.DEFAULT_SUITE.keys.items()])


def dq_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign keys of shipments and events to their parents (5 rows)."""
    tables = check_inputs(Layers(spark, source_dir))
    return reduce(DataFrame.unionByName, [
        quality.referential_integrity(tables[c], c, fk, tables[p], p, pk)
        for c, fk, p, pk in quality.DEFAULT_SUITE.foreign_keys])


def dq_freshness(spark: SparkSession, source_dir: str,
                 max_age_days: float | None = None) -> DataFrame:
    """The three bronze tables hold ingested data (3 rows)."""
    tables = check_inputs(Layers(spark, source_dir))
    return reduce(DataFrame.unionByName, [
        quality.freshness(tables[t], t, max_age_days=max_age_days)
        for t in quality.DEFAULT_SUITE.fresh])


def dq_freshness_max_age(spark: SparkSession, source_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                         max_age_days: float = 90) -> DataFrame:
    """The three bronze tables got data within ``max_age_days`` of ``run_ts`` (3 rows)."""
    layers = Layers(spark, source_dir)
    return reduce(DataFrame.unionByName, [
        quality.freshness(layers.bronze(entity), table, max_age_days=max_age_days, now=run_ts, check="max_age")
        for table, entity in FRESH_SOURCES.items()])


def dq_monthly_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 checks as they stood at the end of each landing month, with
    regressions marked."""
    layers = Layers(spark, source_dir)
    tables = {table: layers.silver(CHECKED_ENTITIES[table]).select(*columns, month_end(INGESTED_TS).alias("as_of"))
              for table, columns in checked_columns().items()}
    tables = stored_inputs(spark, tables)
    for table, entity in FRESH_SOURCES.items():
        tables[table] = layers.bronze(entity).select(month_end(INGESTED_TS).alias("as_of"))
    bounds = reduce(DataFrame.unionByName, [layers.landing(spec.name).agg(
        F.min(LANDED_TS).alias("first"), F.max(LANDED_TS).alias("last")) for spec in ENTITIES])
    months = (bounds.agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first is not null")
              .select(F.explode(F.sequence(month_end("first"), month_end("last"), F.expr("interval 1 month"))).alias("as_of")))
    return quality.monthly_history(quality.monthly_changes(tables), months)


def run_suite(layers: Layers, log_path: str, run_ts: dt.datetime | None = None,
              tables: dict[str, DataFrame] | None = None) -> dt.datetime:
    """Run the 25 checks once, stamp them with one run time and append them
    to the log at ``log_path``. Returns the run time."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    tables = tables or check_inputs(layers, stored=True)
    quality.append_log(quality.stamp_run(quality.run_checks(tables), run_ts), log_path)
    return run_ts


def dq_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 25 checks of one run, stamped with its run time, as logged."""
    log_path = scratch_path(spark, "dq-results")
    run_suite(Layers(spark, source_dir), log_path)
    return quality.read_log(spark, log_path).select(*quality.LOG_COLUMNS)


def dq_results_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The check history after two suite runs over the same tables (50 rows)."""
    layers = Layers(spark, source_dir)
    log_path = scratch_path(spark, "dq-results")
    tables = check_inputs(layers, stored=True)
    first = run_suite(layers, log_path, tables=tables)
    now = dt.datetime.now(dt.timezone.utc)
    run_suite(layers, log_path, max(now, first + dt.timedelta(microseconds=1)), tables)
    return quality.read_log(spark, log_path).select(*quality.LOG_COLUMNS)


def dq_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the latest logged run: totals and the sorted failures."""
    log_path = scratch_path(spark, "dq-results")
    run_suite(Layers(spark, source_dir), log_path)
    return quality.gate(quality.read_log(spark, log_path))


def run_health_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed checks in the log and shipments in the fact, after one run."""
    layers = Layers(spark, source_dir)
    log_path = scratch_path(spark, "dq-results")
    tables = check_inputs(layers, stored=True)
    run_suite(layers, log_path, tables=tables)
    return quality.run_health_summary(quality.read_log(spark, log_path), tables["fact_shipment"])
