"""Monthly summaries kept current as data lands, and what later data changed in them.

A refresh brings the three gold summaries up to a given day. It looks for the months
that rows landed since the last refresh belong to, recounts these months from the
facts and overwrites their partitions. All others stay as they are. Events are
counted under their batch's product, so a batch that lands after its events touches
the events' months as well.

The facts are append-only (a record counts as it first arrived), so the counts of
every month end in between follow from one pass: rows are counted by landing month,
and running totals give the summary as it stood at each month's end. Each published
figure that this changes is kept in the history.

A refresh that is repeated after a failure recounts the same months from the same
facts, and the history is written last, so nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.dates import month_end, month_start
from ..session import scratch_path
from ..sources.tables import read_if_there
from . import gold
from .entities import ADVERSE_EVENTS, BATCHES, INGESTED_TS, SHIPMENTS
from .model import Layers
from .publish import materialize

BUCKETS = 16
GROUP = ("group_id", "month")
COUNTS = ("total", "flagged", "rejected", "days", "days_known")
HISTORY = ("as_of date, summary_table string, group_id string, month date, total long, flagged long, "
           "rate_pct double, prior_total long, prior_flagged long, run date")


@dataclass(frozen=True)
class Summary:
    """How a summary is counted from its fact, and its published columns in order."""

    name: str
    fact: str
    group: str
    date: str
    flag: str
    rate: Callable[[str, str], Column]
    columns: Mapping[str, Column]
    rejected: str | None = None
    days: str | None = None


def summaries() -> tuple[Summary, ...]:
    """The three summaries; built on first use, since columns need a session."""
    mean_days = F.try_divide(F.col("days"), F.col("days_known"))
    return (
        Summary("gold_batch_quality_summary", "fact_batch_release", "product_id", "manufacture_date", "is_released",
                rules.release_rate_pct,
                {"product_id": F.col("group_id"), "mfg_month": F.col("month"), "batches_total": F.col("total"),
                 "batches_released": F.col("flagged"), "batches_rejected": F.col("rejected"),
                 "avg_days_to_release": mean_days, "release_rate_pct": F.col("rate_pct")},
                rejected="is_rejected", days="days_to_release"),
        Summary("gold_supply_chain_kpis", "fact_shipment", "dc_id", "ship_date", "temperature_excursion_flag",
                rules.excursion_rate_pct,
                {"dc_id": F.col("group_id"), "ship_month": F.col("month"), "shipments_total": F.col("total"),
                 "avg_transit_days": mean_days, "excursions_total": F.col("flagged"),
                 "excursion_rate_pct": F.col("rate_pct")}, days="transit_days"),
        Summary("gold_safety_signal_summary", "fact_adverse_event", "product_id", "report_date", "is_serious",
                rules.sae_rate_pct,
                {"product_id": F.col("group_id"), "report_month": F.col("month"), "events_total": F.col("total"),
                 "sae_total": F.col("flagged"), "sae_rate_pct": F.col("rate_pct")}),
    )


def store_dated_facts(spark: SparkSession, layers: Layers, root: str) -> dict[str, DataFrame]:
    """The facts behind the summaries with their ``month`` and ``as_of``, the first
    month end after they landed.

    They are stored by month, so a refresh reads only the months it recounts. Batches
    and events are also bucketed by batch, so that they join where they lie.
    """
    facts = {}
    for summary, spec in zip(summaries(), (BATCHES, SHIPMENTS, ADVERSE_EVENTS)):
        silver = layers.silver(spec.name).withColumn("as_of", month_end(INGESTED_TS))
        dated = getattr(gold, summary.fact)(silver, "as_of").withColumn("month", month_start(summary.date))
        by_batch = spec is not SHIPMENTS
        facts[summary.fact] = materialize(
            spark, dated, f"dated_{summary.fact}", f"{root}/{summary.fact}", f"{summary.fact} by month and landing month",
            partition_by=None if spec is BATCHES else "month", bucket_by=("batch_id", BUCKETS) if by_batch else None)
    return facts


def counted(rows: DataFrame, summary: Summary, *by: str) -> DataFrame:
    """``COUNTS`` of the fact rows by the given columns, month and landing month."""
    none = F.lit(0).cast("long")
    return rows.groupBy(*by, "month", "as_of").agg(
        F.count("*").alias("total"), F.count_if(F.col(summary.flag)).alias("flagged"),
        (F.count_if(F.col(summary.rejected)) if summary.rejected else none).alias("rejected"),
        (F.coalesce(F.sum(summary.days), none) if summary.days else none).alias("days"),
        (F.count(summary.days) if summary.days else none).alias("days_known"))


def event_counts(events: DataFrame, batches: DataFrame, summary: Summary) -> DataFrame:
    """Counts of events by their batch's product. Until the batch has landed, its
    events count under no product; then they move."""
    known = batches.select("batch_id", "product_id", F.col("as_of").alias("known_from"))
    joined = counted(events, summary, "batch_id").join(known, "batch_id", "left")

    def entry(product: Column, as_of: Column, sign: int) -> Column:
        return F.struct(product.alias("group_id"), as_of.alias("as_of"), F.lit(sign).alias("sign"))

    nobody, product = F.lit(None).cast("string"), F.col("product_id")
    late = F.col("known_from") > F.col("as_of")
    entries = (F.when(late, F.array(entry(nobody, F.col("as_of"), 1), entry(nobody, F.col("known_from"), -1),
                                    entry(product, F.col("known_from"), 1)))
               .otherwise(F.array(entry(product, F.col("as_of"), 1))))      # an unknown batch has no product
    return joined.withColumn("entry", F.explode(entries)).select(
        "entry.group_id", "month", "entry.as_of", *[(F.col(c) * F.col("entry.sign")).alias(c) for c in COUNTS])


def touched_months(facts: Mapping[str, DataFrame], summary: Summary, since: dt.date | None, until: dt.date) -> list:
    """The months that rows landed after ``since`` change: a value for each month."""
    def landed(fact: str) -> DataFrame:
        new = F.col("as_of") <= until
        return facts[fact].where(new if since is None else new & (F.col("as_of") > since))

    months = landed(summary.fact).select("month")
    if summary.fact == "fact_adverse_event" and since is not None:
        late = facts[summary.fact].select("batch_id", "month").join(
            landed("fact_batch_release").select("batch_id"), "batch_id", "left_semi").select("month")
        months = months.union(late)
    return [row["month"] for row in months.distinct().collect()]


def in_months(months: list) -> Column:
    """Whether ``month`` is among ``months``, which may hold None."""
    dated = F.col("month").isin([m for m in months if m is not None])
    return dated | F.col("month").isNull() if None in months else dated


def refresh_summary(spark: SparkSession, facts: Mapping[str, DataFrame], summary: Summary, root: str,
                    since: dt.date | None, until: dt.date) -> DataFrame | None:
    """Recount the touched months of one summary; returns what changed, or None."""
    months = touched_months(facts, summary, since, until)
    if not months:
        return None
    rows = facts[summary.fact].where(in_months(months) & (F.col("as_of") <= until))
    if summary.fact == "fact_adverse_event":
        counts = event_counts(rows, facts["fact_batch_release"].where(F.col("as_of") <= until), summary)
    else:
        counts = counted(rows.withColumnRenamed(summary.group, "group_id"), summary, "group_id")
    by_landing = counts.groupBy(*GROUP, "as_of").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # One row for each group, month and landing month: running totals stay small.
    order = Window.partitionBy(*GROUP).orderBy("as_of")
    running = by_landing.select(*GROUP, "as_of", *[F.sum(c).over(order).alias(c) for c in COUNTS])
    path = scratch_path(spark, "summary-counts")
    running.withColumns({
        "rate_pct": summary.rate("flagged", "total"), "prior_total": F.lag("total").over(order),
        "prior_flagged": F.lag("flagged").over(order), "is_last": F.lead("as_of").over(order).isNull(),
    }).write.parquet(path)
    stood = spark.read.parquet(path)

    current = stood.where("is_last and total > 0").select(
        *[column.alias(name) for name, column in summary.columns.items()], "month")
    (current.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{root}/{summary.name}"))
    changed = stood if since is None else stood.where(F.col("as_of") > since)
    existed = F.col("prior_total") > 0
    return (changed.withColumns({c: F.when(existed, F.col(c)) for c in ("prior_flagged", "prior_total")})
            .where("not (total <=> coalesce(prior_total, 0) and flagged <=> coalesce(prior_flagged, 0))")
            .select("as_of", F.lit(summary.name).alias("summary_table"), *GROUP, "total", "flagged", "rate_pct",
                    "prior_total", "prior_flagged"))


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """Every figure that was published and later changed, None before the first refresh."""
    return read_if_there(spark, f"{root}/history", HISTORY)


def refresh_summaries(spark: SparkSession, facts: Mapping[str, DataFrame], root: str, until: dt.date) -> None:
    """Bring the summaries below ``root`` up to what landed before ``until``, a first
    day of a month, and add to the history what changed since the last refresh."""
    history = read_history(spark, root)
    since = None if history is None else history.agg(F.max("run")).first()[0]
    if since is not None and until <= since:
        return
    with ThreadPoolExecutor(max_workers=3) as pool:
        changes = [found for found in pool.map(
            lambda summary: refresh_summary(spark, facts, summary, root, since, until), summaries()) if found is not None]
    if changes:
        reduce(DataFrame.union, changes).write.mode("overwrite").parquet(f"{root}/history/run={until}")


def read_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A summary as last refreshed, with its published columns."""
    columns = next(s.columns for s in summaries() if s.name == name)
    return spark.read.parquet(f"{root}/{name}").select(*columns)
