"""Copy a database table or view to headered CSV files in a landing folder.

The read is split into ``partitions`` range queries on a numeric column, so
executors pull disjoint slices in parallel instead of one connection
reading everything; the files are then written by the same tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .landing import write_csv_folder


def read_table(spark: SparkSession, url: str, table: str,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 8,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table or view as a DataFrame, read in parallel slices when a
    numeric ``partition_column`` and its bounds are given."""
    props = dict(properties or {})
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned reads need lower and upper bounds")
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_to_csv(spark: SparkSession, url: str, table: str, landing_folder: str,
                **read_options) -> int:
    """Copy every row of ``table`` to new CSV files in ``landing_folder``;
    returns the number of rows copied."""
    return write_csv_folder(read_table(spark, url, table, **read_options), landing_folder)
