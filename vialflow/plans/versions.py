"""Exports that readers switch to as a whole.

Every export goes to a new folder. When all of its tables are written, one line in
the list of versions publishes them together. Readers look up that list first, so
they never see tables of two exports, and an export that fails part-way changes
nothing for them. Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_if_there
from .publish import check_target, write_tables

VERSIONS = "version int, path string, tables array<string>"


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, list[str]]]:
    """Complete versions below ``root``: number, folder and tables, oldest first."""
    listed = read_if_there(spark, f"{root}/versions", VERSIONS)
    return [] if listed is None else sorted(tuple(row) for row in listed.collect())


def publish_version(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> int:
    """Write ``tables`` as the next version below ``root`` and switch readers to it;
    returns its number. One publisher at a time."""
    check_target(root, tables)
    earlier = list_versions(spark, root)
    version = earlier[-1][0] + 1 if earlier else 1
    # A failed attempt at the same number left its own folder.
    folder = f"{root.rstrip('/')}/version-{version}-{uuid.uuid4().hex[:8]}"
    write_tables({name: (df, f"{folder}/{name}") for name, df in tables.items()})
    # A single row in a single file, which appears whole or not at all.
    (spark.createDataFrame([(version, folder, sorted(tables))], VERSIONS).coalesce(1)
     .write.mode("append").parquet(f"{root}/versions"))
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version, by default of the latest complete one."""
    known = {number: (folder, tables) for number, folder, tables in list_versions(spark, root)}
    if not known:
        raise LookupError(f"nothing was published below {root}")
    folder, tables = known[max(known) if version is None else version]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def compare_tables(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """``row_count`` of ``now`` and the ``rows_added`` to and ``rows_removed`` from
    ``before``, counted over whole rows with their repetitions. Without ``before``
    every row is added. Rows travel as 128 bits of hash over all their values."""
    if before is None:
        return now.agg(F.count("*").alias("row_count"), F.count("*").alias("rows_added"), F.lit(0).cast("bigint").alias("rows_removed"))
    # Columns that only one version has are NULL in the other.
    signed = now.withColumn("_now", F.lit(1)).withColumn("_before", F.lit(0)).unionByName(
        before.withColumn("_now", F.lit(0)).withColumn("_before", F.lit(1)), allowMissingColumns=True)
    columns = [F.col(f"`{c}`") for c in signed.columns if c not in ("_now", "_before")]
    # A hash skips NULLs, so it also takes which values are NULL.
    digest = [F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]) for seed in ("first", "second")]
    change = F.col("now") - F.col("before")
    return (signed.groupBy(*digest).agg(F.sum("_now").alias("now"), F.sum("_before").alias("before"))
            .agg(F.coalesce(F.sum("now"), F.lit(0)).alias("row_count"),
                 F.coalesce(F.sum(F.greatest(change, F.lit(0))), F.lit(0)).alias("rows_added"),
                 F.coalesce(F.sum(F.greatest(-change, F.lit(0))), F.lit(0)).alias("rows_removed")))


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    """What every version changed in each table, and which version is current."""
    versions = [number for number, _, _ in list_versions(spark, root)]
    before: dict[str, DataFrame] = {}
    parts = []
    for number in versions:
        tables = read_version(spark, root, number)
        parts += [compare_tables(before.get(name), df).select(
            F.lit(number).alias("version"), F.lit(name).alias("table_name"), "row_count", "rows_added", "rows_removed",
            F.lit(number == versions[-1]).alias("is_current")) for name, df in tables.items()]
        before = tables
    return reduce(DataFrame.union, parts)
