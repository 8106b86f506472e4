"""Landing tables: landed rows stored as a columnar table per entity.

A landing table holds each landed row as text together with ``landed_file``
(its file below the landing root) and ``landed_ts`` (that file's arrival
time). ``source_dir`` holds one Parquet table per entity named
``<entity>.parquet``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landing_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The whole landing table of ``name``; Catalyst prunes unused columns."""
    return spark.read.parquet(landing_table_path(source_dir, name))


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
