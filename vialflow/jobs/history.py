"""Jobs about how published figures and tables change over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.entities import ENTITIES, INGESTED_TS
from ..plans.gold import GOLD_TABLES
from ..plans.model import Layers
from ..plans.publish import check_target, write_tables
from ..plans.summaries import HISTORY, read_history, refresh_summaries, store_dated_facts
from ..plans.versions import publish_version, version_changes
from ..session import scratch_path


def gold_summary_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every figure of the monthly summaries that was new or changed at a month's end.

    The summaries are refreshed once for each year of landed data; every refresh
    rewrites only the months that the year's rows belong to.
    """
    root = root or scratch_path(spark, "summaries")
    facts = store_dated_facts(spark, Layers(spark, source_dir), scratch_path(spark, "dated-facts"))
    bounds = [fact.agg(F.min("as_of"), F.max("as_of")).first() for fact in facts.values()]
    bounds = [row for row in bounds if row[0] is not None]
    if bounds:
        first, last = min(row[0] for row in bounds), max(row[1] for row in bounds)
        for until in [dt.date(year, 1, 1) for year in range(first.year + 1, last.year + 1)] + [last]:
            refresh_summaries(spark, facts, root, until)
    history = read_history(spark, root)
    return (spark.createDataFrame([], HISTORY) if history is None else history).drop("run")


DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def versioned_export(spark: SparkSession, source_dir: str, root: str | None = None,
                     cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish the gold tables as they stood at ``cutoff``, then as they are now, and
    report what the second version changed.

    Of a record the first arrival counts, so what was known at ``cutoff`` are the silver
    rows that had landed by then. Silver is built and stored once for both versions.
    """
    root = root or scratch_path(spark, "versions")
    layers = Layers(spark, source_dir)
    check_target(root, {spec.name: layers.landing(spec.name) for spec in ENTITIES})
    folder = scratch_path(spark, "silver")
    write_tables({spec.name: (layers.silver(spec.name).select(*spec.column_names, INGESTED_TS), f"{folder}/{spec.name}")
                  for spec in ENTITIES})
    for landed in (F.col(INGESTED_TS) < F.lit(cutoff), F.lit(True)):
        version = Layers(spark, source_dir, lambda spec: spark.read.parquet(f"{folder}/{spec.name}").where(landed))
        publish_version(spark, {name: version.gold_table(name) for name in GOLD_TABLES}, root)
    return version_changes(spark, root)
