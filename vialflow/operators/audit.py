"""Audit trails: what became of every landed row, how records changed between
their copies, and which landed files stand behind a summary row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..plans.entities import (INGESTED_TS, LANDED_FILE, LANDED_TS, SOURCE_FILE, SOURCE_SYSTEM,
                              EntitySpec, Rule)
from .conform import conform_types, first_per_key, rule_passes


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the ``rules`` that a typed row fails."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(~rule_passes(r), F.lit(r.name)) for r in rules]))


def row_outcomes(bronze: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per key of a bronze table, taken from its first arrival: its file,
    the drop rules that it fails, whether it has a warning, and, for rows that
    are dropped, their landed text by column name."""
    first = first_per_key(bronze.select(*spec.column_names, INGESTED_TS, SOURCE_FILE),
                          spec.keys, [INGESTED_TS, SOURCE_FILE])
    text = F.create_map(*[part for c in spec.column_names for part in (F.lit(c), F.col(c))])
    typed = conform_types(first.withColumn("_landed", text), spec)
    failed = failed_rules(spec.drop_rules)
    return typed.select(F.lit(spec.name).alias("entity"), F.col(SOURCE_FILE).alias(LANDED_FILE),
                        failed.alias("failed_rules"), (F.size(failed_rules(spec.warn_rules)) > 0).alias("warned"),
                        F.when(F.size(failed) > 0, F.col("_landed")).alias("landed_row"))


def reconcile(landed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Landed, repeated, dropped and silver rows per ``entity`` and file.

    ``landed`` has a row per landed row (``entity``, ``landed_file``), and
    ``outcomes`` is what ``row_outcomes`` gives. Both are counted before they
    meet, so a large file is one row in the join.
    """
    keys = ["entity", LANDED_FILE]
    dropped = F.size("failed_rules") > 0
    kept = outcomes.groupBy(*keys).agg(
        F.count_if(dropped).alias("dropped_rows"), F.count_if(~dropped).alias("silver_rows"),
        F.count_if(~dropped & F.col("warned")).alias("warned_rows"))
    files = landed.groupBy(*keys).agg(F.count("*").alias("landed_rows")).join(kept, keys, "left").fillna(0)
    return files.select(*keys, "landed_rows",
                        (F.col("landed_rows") - F.col("dropped_rows") - F.col("silver_rows")).alias("repeated_rows"),
                        "dropped_rows", "silver_rows", "warned_rows")


#: Stands for the hour of rows without an arrival time, which come first.
NEVER = "0001-01-01 00:00:00"
#: Records with more copies than this are numbered hour by hour, up to ``MOST_SENT`` records.
MANY_COPIES = 1000
MOST_SENT = 1000


def number_copies(known: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``known`` with the ``copy_no`` of each copy of a record and the values ``before``
    it. A task sorts all copies of a record."""
    copies = Window.partitionBy(*keys).orderBy(*order)
    return (known.withColumn("copy_no", F.row_number().over(copies).cast("bigint"))
            .withColumn("before", F.lag(F.struct(*values)).over(copies)))


def number_copies_hourly(known: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """What ``number_copies`` gives, for records that are sent again and again.

    The copies of a record are numbered hour by hour. Each hour then gets the number of
    copies before it and the last of them, so a task sorts the copies of one hour at most.
    """
    columns = known.columns
    known = known.withColumn("_hour", F.coalesce(F.date_trunc("hour", LANDED_TS), F.lit(NEVER).cast("timestamp")))
    hour = [*keys, "_hour"]
    hours = Window.partitionBy(*keys).orderBy("_hour")
    # Among an hour's copies the last in order is the greatest struct: NULL sorts first in both.
    ended = (known.groupBy(*hour).agg(F.count("*").alias("held"), F.max(F.struct(LANDED_TS, LANDED_FILE, *values)).alias("last"))
             .select(*hour, (F.sum("held").over(hours) - F.col("held")).alias("_earlier"),
                     F.lag("last").over(hours).alias("_previous")))
    previous = F.when(F.col("_previous").isNotNull(), F.struct(*[F.col(f"_previous.{c}").alias(c) for c in values]))
    first = F.col("copy_no") == 1
    return (number_copies(known, hour, values, order).join(ended, hour)
            .select(*columns, (F.col("_earlier") + F.col("copy_no")).alias("copy_no"),
                    F.when(first, previous).otherwise(F.col("before")).alias("before")))


def record_changes(landed: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per value that differs between a copy of a record and the copy
    that arrived before it. Rows with a NULL in the key identify no record.

    Most records have a few copies, which are numbered in one pass over the table. The
    most repeated ones could be a large part of it and are numbered hour by hour.
    """
    keys = list(spec.keys)
    values = [c for c in spec.column_names if c not in keys]
    order = [F.col(c).asc_nulls_first() for c in (LANDED_TS, LANDED_FILE, *values)]
    known = landed.select(*spec.column_names, LANDED_TS, LANDED_FILE).dropna(subset=keys)
    repeated = F.broadcast(known.groupBy(*keys).agg(F.count("*").alias("copies")).where(F.col("copies") > MANY_COPIES)
                           .orderBy(F.desc("copies"), *keys).limit(MOST_SENT).select(*keys))
    numbered = number_copies(known.join(repeated, keys, "left_anti"), keys, values, order).unionByName(
        number_copies_hourly(known.join(repeated, keys, "left_semi"), keys, values, order))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"), F.col(c).alias("new_value")))
        for c in values]))
    return numbered.where("copy_no > 1").select(
        F.lit(spec.name).alias("entity"), F.concat_ws("|", *keys).alias("record_key"), "copy_no",
        F.inline(differing), F.col(LANDED_TS).alias("changed_ts"), F.col(LANDED_FILE).alias("source_file"),
        F.lit(spec.source_system).alias("source_system"))


TRACE_KEYS = ["summary_table", "group_id", "month", "source_system", "source_file"]


def trace_rows(silver: DataFrame, summary: str, group: str, day: str) -> DataFrame:
    """The silver rows behind each row of a monthly summary, counted per file."""
    return silver.groupBy(
        F.lit(summary).alias("summary_table"), F.col(group).alias("group_id"), month_start(day).alias("month"),
        F.col(SOURCE_SYSTEM).alias("source_system"), F.col(SOURCE_FILE).alias("source_file")).agg(
        F.max(INGESTED_TS).alias("ingested_ts"), F.count("*").alias("rows_used"))


def trace_events(events: DataFrame, batches: DataFrame, summary: str) -> DataFrame:
    """The files behind the safety summary: those of the events, and those of
    the batches that gave the events their product."""
    # Events of one batch, month and file travel to their batch as one row.
    counted = trace_rows(events, summary, "batch_id", "report_date")
    made = batches.select(F.col("batch_id").alias("group_id"), "product_id", F.struct(
        F.col(SOURCE_SYSTEM).alias("source_system"), F.col(SOURCE_FILE).alias("source_file"),
        F.col(INGESTED_TS).alias("ingested_ts")).alias("batch_source"))
    sources = F.array_compact(F.array(F.struct("source_system", "source_file", "ingested_ts"), F.col("batch_source")))
    return (counted.join(made, "group_id", "left")
            .select("summary_table", F.col("product_id").alias("group_id"), "month", "rows_used", F.inline(sources))
            .groupBy(*TRACE_KEYS).agg(F.max("ingested_ts").alias("ingested_ts"), F.sum("rows_used").alias("rows_used")))
