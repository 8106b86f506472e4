"""Incremental conforming of a bronze table into a silver table.

A file stream over the bronze table delivers new bronze rows. Its state keeps, for
each key, the first bronze batch that held it: a key and a number per record, in a
state store partitioned by key. A micro-batch so looks up and updates only its own
keys, and its cost doesn't grow with what was ingested before. Keys that first
appear in the micro-batch are new. Of their rows the first arrival is kept (the same
partial ``min`` aggregate as the batch dedup) and conformed. A key seen once is
never emitted again, also after a restart and also if its first copy failed a drop
rule (dedup precedes the rules).

All outputs of a micro-batch are written with overwrite into folders named after its
id, and how far the bronze table was read is taken from the micro-batch before, so
replaying one after a failure rewrites the same result: the table holds each row
exactly once. Pass and fail counts of the rules are kept per batch too.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.conform import (align_columns, conform_first_arrivals,
                                 first_per_key, metrics_of_counts)
from ..plans.entities import INGESTED_TS, SOURCE_FILE, EntitySpec
from .bronze import MAX_FILE_AGE, BronzeLocations, await_queries, bronze_schema


@dataclass
class SilverLocations:
    table: str
    checkpoint: str
    seen_keys: str
    metrics: str

    @property
    def progress(self) -> str:
        """The last bronze batch that each micro-batch has read."""
        return f"{self.seen_keys.rstrip('/')}-progress"


# The state of a large stream outgrows an executor's memory, so it is kept on disk
# and only its changes are written to the checkpoint, unless the session says otherwise.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def same_keys(keys: list[str]) -> Column:
    """Join condition: equal keys, where NULL equals NULL."""
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])


def conform_batch(spark: SparkSession, touched: DataFrame, batch_id: int, spec: EntitySpec,
                  bronze: BronzeLocations, locations: SilverLocations) -> None:
    """Conform what one micro-batch brings. ``touched`` has its keys with the first
    and last bronze batch that ever held them (see module docstring)."""
    keys = list(spec.keys)
    seen = f"{locations.seen_keys.rstrip('/')}/batch={batch_id}"
    touched.write.mode("overwrite").parquet(seen)           # the state is updated once
    touched = spark.read.schema(touched.schema).parquet(seen)
    before = -1
    if batch_id:
        before = spark.read.parquet(f"{locations.progress}/batch={batch_id - 1}").first()["bronze_batch"]
    last = touched.agg(F.max("last_batch")).first()[0]
    last = before if last is None else last

    new = touched.where(F.col("first_batch") > before).select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    landed = (spark.read.schema(bronze_schema(spark, spec, bronze)).parquet(bronze.table)
              .where(F.col("batch").between(before + 1, last)))      # only these folders are read
    rows = align_columns(landed, spec.column_names + [INGESTED_TS, SOURCE_FILE])
    first = first_per_key(rows, keys, [INGESTED_TS, SOURCE_FILE])
    if before >= 0:                                         # otherwise every key is new
        first = first.join(new, same_keys(keys), "left_semi")
    counts = Observation() if spec.rules else None          # taken while the rows are written
    conform_first_arrivals(first, spec, counts).write.mode("overwrite").parquet(
        f"{locations.table.rstrip('/')}/batch={batch_id}")
    if counts is not None:
        row = spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.get.items()])
        metrics_of_counts(row, spec).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{locations.metrics.rstrip('/')}/batch={batch_id}")
    (spark.range(1).select(F.lit(last).cast("long").alias("bronze_batch"))
     .write.mode("overwrite").parquet(f"{locations.progress}/batch={batch_id}"))


def start_conform(spark: SparkSession, spec: EntitySpec, bronze: BronzeLocations,
                  locations: SilverLocations):
    """Start the silver stream of ``spec`` over everything now in bronze
    (available-now trigger). Returns the running query.

    A micro-batch takes every bronze file not yet conformed, never a capped
    number: the part files of one bronze batch are written side by side, so
    a cap could hand a later copy of a key to silver before its first
    arrival, and silver keeps whatever it emitted first. Bronze batches
    themselves follow arrival order, and the bronze file cap bounds them.
    """
    for name, value in STATE_STORE.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    touched = (spark.readStream.schema(bronze_schema(spark, spec, bronze))
               .option("mergeSchema", "true").option("maxFileAge", MAX_FILE_AGE)
               .parquet(bronze.table).groupBy(*spec.keys)
               .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")))
    query = (touched.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: conform_batch(spark, df, batch_id, spec, bronze, locations))
             .option("checkpointLocation", locations.checkpoint)
             .trigger(availableNow=True)
             .queryName(f"silver_{spec.name}")
             .start())
    return query


def conform_stream(spark: SparkSession, spec: EntitySpec, bronze: BronzeLocations,
                   locations: SilverLocations) -> None:
    """Run the silver stream of ``spec`` until it has caught up with bronze."""
    await_queries([start_conform(spark, spec, bronze, locations)])


def read_silver(spark: SparkSession, locations: SilverLocations, columns: list[str]) -> DataFrame:
    return spark.read.parquet(locations.table).select(*columns)


def read_rule_metrics(spark: SparkSession, locations: SilverLocations) -> DataFrame:
    """Pass and fail counts per rule summed over all batches of the stream."""
    return (spark.read.parquet(locations.metrics)
            .groupBy("table_name", "rule_name", "action")
            .agg(F.sum("passed_rows").alias("passed_rows"),
                 F.sum("failed_rows").alias("failed_rows")))
