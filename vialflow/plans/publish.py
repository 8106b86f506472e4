"""Publishing: named tables, exports of the gold layer to an open columnar
format, external tables over the exports and SQL views over their files.

Exports are plain Parquet folders ``<root>/<table>`` that any reader
accepts. Row counts are read back from what was written, not from the
DataFrame that produced it.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.governance import TAG_METADATA_KEY
from ..session import local_path

COUNT_SCHEMA = StructType([StructField("table_name", StringType(), False),
                           StructField("row_count", LongType(), False)])


class ExportTargetError(ValueError):
    """The export root overlaps a source table."""


def _norm(path: str) -> str:
    local = local_path(path)
    return os.path.normpath(local) if local is not None else path.rstrip("/")


def _inside(path: str, folder: str) -> bool:
    return path == folder or path.startswith(folder.rstrip("/") + "/")


def check_target(root: str, sources: Mapping[str, DataFrame]) -> None:
    """Refuse a root that contains, or lies inside, any file a source reads."""
    target = _norm(root)
    for name, df in sources.items():
        for file in df.inputFiles():
            src = _norm(file)
            if _inside(src, target) or _inside(target, src):
                raise ExportTargetError(f"export root {root} overlaps source of {name}: {file}")


def count_rows(spark: SparkSession, paths: Mapping[str, str],
               label: str = "table_name") -> DataFrame:
    """One row per name with the number of rows read back from its path."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias(label), "row_count") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def write_tables(targets: Mapping[str, tuple[DataFrame, str]], max_parallel: int = 4) -> None:
    """Overwrite each ``path`` with its DataFrame. The writes are independent
    Spark jobs submitted from a few driver threads, so small tables do not
    leave the cluster idle while a large one runs."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        df, path = item
        df.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        list(pool.map(write, targets.values()))


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table to ``<root>/<table>``, replacing earlier data and
    schema, and return row counts read back from the copies.

    An empty ``root`` writes nothing and returns no rows. A root that overlaps
    a source table is refused before anything is written.
    """
    if not root:
        return spark.createDataFrame([], COUNT_SCHEMA)
    check_target(root, tables)
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    write_tables({name: (df, paths[name]) for name, df in tables.items()})
    return count_rows(spark, paths)


def register_external_tables(spark: SparkSession, root: str, names: Sequence[str],
                             schema: str = "gold_export") -> DataFrame:
    """Create ``schema`` if needed and (re)create each table over its exported
    folder. Dropping such a table later leaves its files in place."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{schema}")
    parts = []
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        full = qualified(name, schema)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
        parts.append(spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def serving_views(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """One temporary SQL view per exported table, reading its folder directly
    (no copy). Returns each view's row count as seen through the view."""
    parts = []
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


# Schema of the stored pipeline tables (``spark_catalog.<schema>.<table>``).
DEFAULT_SCHEMA = "supply_chain"


def qualified(name: str, schema: str = DEFAULT_SCHEMA) -> str:
    """Fully qualified table name; temporary views can never shadow it."""
    return f"spark_catalog.{schema}.{name}"


def register_table(spark: SparkSession, name: str, path: str, comment: str = "",
                   properties: Mapping[str, str] | None = None,
                   schema: str = DEFAULT_SCHEMA, columns: StructType | None = None) -> str:
    """Register (or re-register) a named table over a Parquet folder with a
    comment and table properties such as ``quality``; returns its full name.

    ``columns`` lists the table's columns where single files may lack some (a
    column ``batch`` is then the partition); by default the files tell them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{schema}")
    full = qualified(name, schema)
    props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    comment_sql = comment.replace("'", "\\'")
    listed = ""
    if columns is not None:
        listed = "(" + ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in columns) + ")"
    parted = " PARTITIONED BY (batch)" if columns is not None and "batch" in columns.names else ""
    spark.sql(f"CREATE TABLE {full} {listed} USING parquet{parted} LOCATION '{path}' "
              f"COMMENT '{comment_sql}'" + (f" TBLPROPERTIES ({props})" if props else ""))
    # A folder written in partitions (such as the per-batch folders of the
    # streams) is registered without them; list them once so reads see rows.
    if any(c.isPartition for c in spark.catalog.listColumns(full)):
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
    return full


def describe_columns(spark: SparkSession, name: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """One row per column and tag of a named table, with its type and the
    number of NULLs, counted in one pass."""
    table = spark.table(qualified(name, schema))
    counts = table.agg(F.count(F.lit(1)).alias("table_rows"),
                       *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(table.columns)])
    rows = []
    for i, column in enumerate(table.schema):
        for key, value in sorted(column.metadata.get(TAG_METADATA_KEY, {}).items()) or [(None, None)]:
            rows.append(F.struct(
                F.lit(name).alias("table_name"), F.lit(column.name).alias("column_name"),
                F.lit(column.dataType.simpleString()).alias("data_type"),
                F.lit(key).cast("string").alias("tag_key"), F.lit(value).cast("string").alias("tag_value"),
                F.col("table_rows"), (F.col("table_rows") - F.col(f"n{i}")).alias("null_rows")))
    return counts.select(F.inline(F.array(*rows)))


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str, comment: str = "",
                properties: Mapping[str, str] | None = None,
                schema: str = DEFAULT_SCHEMA, partition_by: str | None = None,
                bucket_by: tuple[str, int] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df``, register it as table ``name`` and return
    the stored table.

    ``partition_by`` stores a folder for each value of a column, so filters on it
    read only those. ``bucket_by`` (column and number of buckets) deals rows into
    files by the column's hash, so tables bucketed alike join without a shuffle.
    """
    if bucket_by is None:
        writer = df.write.mode("overwrite")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        return spark.table(register_table(spark, name, path, comment, properties, schema))
    column, buckets = bucket_by
    full = qualified(name, schema)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spark_catalog.{schema}")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    writer = df.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, column).sortBy(column)
    (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(full)
    comment_sql = comment.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {full} IS '{comment_sql}'")
    for key, value in (properties or {}).items():
        spark.sql(f"ALTER TABLE {full} SET TBLPROPERTIES ('{key}' = '{value}')")
    return spark.table(full)
