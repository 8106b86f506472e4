"""Table-level data quality: completeness, uniqueness, referential integrity
and freshness checks, the suite that runs them, its append-only log and the
gate that stops a run when a check fails.

Every check is a DataFrame with ``check_name, table_name, passed, detail``.
Completeness and uniqueness of one table share a single aggregation pass:
rows are first counted per key (a partial, map-side aggregate, so a hot or
NULL key shrinks to one row per task) and the null counts ride along.
Referential integrity counts child rows per foreign key before the anti
join, so the join moves one row per distinct key rather than per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField,
                               StructType, TimestampType)

CHECK_COLUMNS = ["check_name", "table_name", "passed", "detail"]
LOG_COLUMNS = CHECK_COLUMNS + ["run_ts"]
LOG_SCHEMA = StructType([StructField("check_name", StringType(), True),
                         StructField("table_name", StringType(), True),
                         StructField("passed", BooleanType(), True),
                         StructField("detail", StringType(), True),
                         StructField("run_ts", TimestampType(), True)])


class QualityGateError(RuntimeError):
    """Raised after logging when any check of a run failed."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__(f"{len(self.failed)} data quality check(s) failed: "
                         + ", ".join(self.failed))


def _text(value: Column) -> Column:
    return value.cast("string")


def table_checks(df: DataFrame, table_name: str, required: Sequence[str] = (),
                 key: str | None = None) -> DataFrame:
    """Completeness of ``required`` columns and uniqueness of ``key`` in one pass.

    Completeness: no NULL in the column (an empty string is not NULL).
    Uniqueness: rows equal distinct keys, NULL counting as one value.
    An empty table passes both.
    """
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(required)]
    if key is not None:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
        totals = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_total"),
            F.count(F.lit(1)).alias("_distinct"),
            *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("bigint").alias(f"_n{i}")
              for i in range(len(required))])
    else:
        totals = df.agg(*nulls)
    rows = [F.struct(F.lit(f"completeness:{c}").alias("check_name"),
                     F.lit(table_name).alias("table_name"),
                     (F.col(f"_n{i}") == 0).alias("passed"),
                     F.concat(_text(F.col(f"_n{i}")), F.lit(" null rows")).alias("detail"))
            for i, c in enumerate(required)]
    if key is not None:
        rows.append(F.struct(
            F.lit(f"uniqueness:{key}").alias("check_name"),
            F.lit(table_name).alias("table_name"),
            (F.col("_total") == F.col("_distinct")).alias("passed"),
            F.concat(_text(F.col("_total")), F.lit(" rows, "), _text(F.col("_distinct")),
                     F.lit(f" distinct {key}")).alias("detail")))
    return totals.select(F.inline(F.array(*rows)))


def completeness(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    return table_checks(df, table_name, required=columns)


def uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    return table_checks(df, table_name, key=key)


def referential_integrity(child: DataFrame, child_name: str, fk: str,
                          parent: DataFrame, parent_name: str, pk: str | None = None) -> DataFrame:
    """Child rows whose foreign key has no parent row; a NULL key is an orphan."""
    pk = pk or fk
    per_key = child.groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    orphans = per_key.join(parents, F.col("_fk") == F.col("_pk"), "left_anti")
    n = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_n"))
    return n.select(
        F.lit(f"referential_integrity:{fk}->{parent_name}").alias("check_name"),
        F.lit(child_name).alias("table_name"),
        (F.col("_n") == 0).alias("passed"),
        F.concat(_text(F.col("_n")), F.lit(" orphaned rows")).alias("detail"))


def utc_text(ts: Column) -> Column:
    """Render a timestamp as UTC wall-clock text whatever the session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("string")


def freshness(bronze: DataFrame, table_name: str, ts_column: str = "_ingested_ts",
              max_age_days: float | None = None,
              now: dt.datetime | None = None, check: str = "has_data") -> DataFrame:
    """The table holds ingested data: its latest ingest time is not NULL.

    With ``max_age_days`` the latest ingest must also be no older than that
    many times 24 hours before ``now`` (the run time). An empty table fails.
    """
    latest = bronze.agg(F.max(ts_column).alias("_max"))
    passed = F.col("_max").isNotNull()
    if max_age_days is not None:
        reference = F.lit(now) if now is not None else F.current_timestamp()
        # In microseconds, since a day of a session's time zone may have 23 hours.
        oldest = F.unix_micros(reference) - int(max_age_days * 86_400_000_000)
        passed = passed & (F.unix_micros("_max") >= oldest)
    return latest.select(
        F.lit(f"freshness:{check}").alias("check_name"),
        F.lit(table_name).alias("table_name"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
        F.concat(F.lit(f"max {ts_column}="), F.coalesce(utc_text(F.col("_max")), F.lit("None")))
        .alias("detail"))


@dataclass(frozen=True)
class SuiteSpec:
    """Which checks a suite runs."""

    required: dict[str, tuple[str, ...]]
    keys: dict[str, str]
    foreign_keys: tuple[tuple[str, str, str, str], ...]   # child, fk, parent, pk
    fresh: tuple[str, ...]


# The 25 checks: required columns, primary keys, foreign keys and fresh tables.
DEFAULT_SUITE = SuiteSpec(
    required={
        "fact_shipment": ("shipment_id", "batch_id", "dc_id", "site_id"),
        "fact_adverse_event": ("event_id", "batch_id", "site_id", "severity"),
        "fact_batch_release": ("batch_id", "product_id", "qc_status"),
    },
    keys={
        "fact_shipment": "shipment_id",
        "fact_adverse_event": "event_id",
        "fact_batch_release": "batch_id",
        "dim_site": "site_id",
        "dim_product": "product_id",
        "dim_distribution_center": "dc_id",
    },
    foreign_keys=(
        ("fact_shipment", "dc_id", "dim_distribution_center", "dc_id"),
        ("fact_shipment", "site_id", "dim_site", "site_id"),
        ("fact_shipment", "batch_id", "fact_batch_release", "batch_id"),
        ("fact_adverse_event", "site_id", "dim_site", "site_id"),
        ("fact_adverse_event", "batch_id", "fact_batch_release", "batch_id"),
    ),
    fresh=("bronze_shipments", "bronze_adverse_events", "bronze_inventory_snapshots"),
)


def run_checks(tables: dict[str, DataFrame], suite: SuiteSpec = DEFAULT_SUITE,
               max_age_days: float | None = None,
               now: dt.datetime | None = None) -> DataFrame:
    """All checks of ``suite`` over ``tables`` (gold and bronze by name), as
    one DataFrame of ``check_name, table_name, passed, detail``."""
    parts = []
    for table in dict.fromkeys(list(suite.required) + list(suite.keys)):
        parts.append(table_checks(tables[table], table, suite.required.get(table, ()),
                                  suite.keys.get(table)))
    for child, fk, parent, pk in suite.foreign_keys:
        parts.append(referential_integrity(tables[child], child, fk, tables[parent], parent, pk))
    for table in suite.fresh:
        parts.append(freshness(tables[table], table, max_age_days=max_age_days, now=now))
    return reduce(DataFrame.unionByName, parts)


CHECK_KEYS = ["check_name", "table_name"]
AS_OF = "as_of"


def monthly_changes(tables: Mapping[str, DataFrame], suite: SuiteSpec = DEFAULT_SUITE) -> DataFrame:
    """By how many rows each check's failures change (``change``) at each month
    end (``as_of``).

    Every table carries ``as_of``, the first month end that its row is part of.
    Rows only ever arrive, so the state of all months follows from one pass:
    a row that fails adds one when it arrives, and an orphan's late parent
    takes it away again when that one arrives.
    """
    def named(check: str, table: str) -> list[Column]:
        return [F.lit(check).alias("check_name"), F.lit(table).alias("table_name")]

    parts = []
    for table, columns in suite.required.items():
        nulls = tables[table].groupBy(AS_OF).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts += [nulls.select(*named(f"completeness:{c}", table), AS_OF, F.col(c).alias("change")) for c in columns]
    for table, key in suite.keys.items():
        per_key = tables[table].groupBy(key, AS_OF).agg(F.count("*").alias("rows"))
        first = per_key.groupBy(key).agg(F.min(AS_OF).alias(AS_OF), F.lit(-1).cast("bigint").alias("rows"))
        parts.append(per_key.unionByName(first).select(*named(f"uniqueness:{key}", table), AS_OF,
                                                       F.col("rows").alias("change")))
    for child, fk, parent, pk in suite.foreign_keys:
        rows = tables[child].groupBy(F.col(fk).alias("_fk"), AS_OF).agg(F.count("*").alias("rows"))
        known = tables[parent].groupBy(F.col(pk).alias("_pk")).agg(F.min(AS_OF).alias("_from"))
        late = F.col("_from") > F.col(AS_OF)
        changes = F.when(F.col("_from").isNull(), F.array(F.struct(AS_OF, F.col("rows").alias("change")))).when(
            late, F.array(F.struct(AS_OF, F.col("rows").alias("change")),
                          F.struct(F.col("_from").alias(AS_OF), (-F.col("rows")).alias("change"))))
        parts.append(rows.join(known, F.col("_fk") == F.col("_pk"), "left").select(
            *named(f"referential_integrity:{fk}->{parent}", child), F.inline(changes)))
    for table in suite.fresh:
        first = tables[table].agg(F.min(AS_OF).alias(AS_OF)).where(F.col(AS_OF).isNotNull())
        parts.append(first.select(*named("freshness:has_data", table), AS_OF, F.lit(-1).cast("bigint").alias("change")))
    return reduce(DataFrame.unionByName, parts)


def monthly_history(changes: DataFrame, months: DataFrame, suite: SuiteSpec = DEFAULT_SUITE) -> DataFrame:
    """Every check at every month end of ``months`` (``as_of``), with the rows
    that fail then and whether it had passed a month before."""
    # A table is empty, and so not fresh, until its first row arrives.
    checks = [(f"completeness:{c}", t, 0) for t, columns in suite.required.items() for c in columns]
    checks += [(f"uniqueness:{key}", t, 0) for t, key in suite.keys.items()]
    checks += [(f"referential_integrity:{fk}->{parent}", child, 0) for child, fk, parent, _ in suite.foreign_keys]
    checks += [("freshness:has_data", t, 1) for t in suite.fresh]
    grid = months.select(AS_OF, F.inline(F.array(*[F.struct(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(start).cast("bigint").alias("start"))
        for check, table, start in checks])))
    keys = [AS_OF, *CHECK_KEYS]
    totals = changes.groupBy(*keys).agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy(*CHECK_KEYS).orderBy(AS_OF)     # one row per month
    failed = F.col("start") + F.coalesce(F.sum("change").over(so_far), F.lit(0))
    history = grid.join(totals, keys, "left").select(*keys, failed.cast("bigint").alias("failed_rows"))
    passed = F.col("failed_rows") == 0
    return history.select(*keys, "failed_rows", passed.alias("passed"),
                          (~passed & F.coalesce(F.lag(passed).over(so_far), F.lit(False))).alias("regressed"))


def stamp_run(checks: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add one shared ``run_ts`` to every row of a run."""
    return checks.withColumn("run_ts", F.lit(run_ts).cast("timestamp"))


def append_log(results: DataFrame, log_path: str) -> None:
    """Append a run's results to the log; rows are never updated or removed.
    New columns are allowed: readers merge the schemas."""
    results.coalesce(1).write.mode("append").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The whole results history, merging columns added by later runs."""
    return spark.read.option("mergeSchema", "true").parquet(log_path)


def gate(log: DataFrame) -> DataFrame:
    """Verdict of the latest run in ``log``: checks_total, checks_passed and
    the sorted ``'<check_name> on <table_name>'`` list of failures."""
    latest = log.filter(F.col("run_ts") == log.agg(F.max("run_ts")).scalar())
    return latest.agg(
        F.count(F.lit(1)).alias("checks_total"),
        F.count_if(F.col("passed")).alias("checks_passed"),
        F.sort_array(F.coalesce(F.collect_list(F.when(~F.col("passed"), F.concat(
            F.col("check_name"), F.lit(" on "), F.col("table_name")))),
            F.array().cast("array<string>"))).alias("failed_checks"))


def enforce_gate(verdict: DataFrame) -> dict:
    """Raise :class:`QualityGateError` when the verdict lists failures.
    Returns the verdict as a dict otherwise (a single row)."""
    row = verdict.first()
    result = row.asDict() if row is not None else {"checks_total": 0, "checks_passed": 0,
                                                   "failed_checks": []}
    if result["failed_checks"]:
        raise QualityGateError(result["failed_checks"])
    return result


def run_health_summary(log: DataFrame, fact_shipment: DataFrame,
                       latest_only: bool = False) -> DataFrame:
    """One row: failed checks in the log (all runs, or only the latest) and
    the number of shipments in the fact table."""
    runs = log
    if latest_only:
        runs = log.filter(F.col("run_ts") == log.agg(F.max("run_ts")).scalar())
    failed = runs.agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    shipments = fact_shipment.agg(F.count(F.lit(1)).alias("shipments"))
    return failed.select("failed_checks", shipments.select("shipments").scalar()
                         .alias("shipments")).select(
        F.col("failed_checks").cast(LongType()), F.col("shipments").cast(LongType()))
