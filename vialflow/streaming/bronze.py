"""Incremental ingestion of landed CSV files into a bronze table.

A file stream over the landing folder (``binaryFile`` metadata only; file
contents are not read by the stream itself) discovers new files in arrival
order and records them in the checkpoint, so a restart re-reads no file and
loses none. Each micro-batch:

1. reads the header line of each new file on the executors;
2. reads the files of each distinct header with that header as the schema,
   so columns bind by name even when later files add or reorder columns;
3. widens the entity's tracked column list with any new column (kept as
   JSON next to the checkpoint) and aligns every row to it;
4. adds ``_ingested_ts`` (the file's arrival time: its modification time in
   the landing store) and ``_source_file`` (its path below the landing root);
5. writes the rows to ``<target>/batch=<id>``, overwriting that folder, so a
   micro-batch replayed after a failure is written exactly once.

All values stay landed text. Older batch folders are never rewritten when
the schema widens; readers merge the Parquet schemas.

Sources that arrive as a Parquet landing table (landed text with ``landed_file``
and ``landed_ts``) are ingested by ``start_table_ingest``. Such tables get
rewritten: a part file may be replaced under its name, or all parts compacted under
new ones. So a part's name doesn't tell what is new in it. Each run lists the part
files whose name, size or time it hasn't met, and a stream over that list reads
them. A log of the ingested landed files and their row counts tells which rows of
these parts are known already.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ..operators.conform import align_columns
from ..plans.entities import INGESTED_TS, LANDED_FILE, LANDED_TS, SOURCE_FILE, EntitySpec
from ..session import read_in_small_parts
from ..sources.landing import read_csv_text, read_headers, split_header
from ..sources.tables import read_if_there

# Most files one micro-batch takes: the driver handles one header row and one
# path per file of a batch, so this bounds its memory however many files
# arrive at once (a backlog is then ingested over several batches).
FILES_PER_TRIGGER = 10_000

# A file stream skips files older than its newest one by more than this span
# (a week by default). Backfills keep old timestamps, so no age is too old.
MAX_FILE_AGE = "36500d"

BINARY_FILE_SCHEMA = StructType([StructField("path", StringType(), False),
                                 StructField("modificationTime", TimestampType(), False),
                                 StructField("length", LongType(), False),
                                 StructField("content", BinaryType(), True)])


@dataclass
class BronzeLocations:
    """Where an entity's bronze table, checkpoint and tracked schema live."""

    table: str
    checkpoint: str
    schema_file: str

    @property
    def parts_log(self) -> str:
        """Part files of the landing table that runs have met."""
        return f"{self.checkpoint.rstrip('/')}-parts"

    @property
    def files_log(self) -> str:
        """Ingested landed files and their row counts, by batch."""
        return f"{self.checkpoint.rstrip('/')}-files"


class SchemaTracker:
    """The column list of an entity, kept between runs and only ever widened.

    The list is a small JSON document written by the driver; it is metadata,
    not data.
    """

    def __init__(self, spark: SparkSession, path: str, initial: list[str]):
        self.spark = spark
        self.path = path
        self.initial = list(initial)

    def _fs(self):
        from pyarrow import fs
        return fs.FileSystem.from_uri(self.path)

    def load(self) -> list[str]:
        filesystem, inner = self._fs()
        info = filesystem.get_file_info(inner)
        if info.type.name != "File":
            return list(self.initial)
        with filesystem.open_input_stream(inner) as stream:
            return json.loads(stream.read().decode("utf-8"))["columns"]

    def widen(self, seen: list[str]) -> list[str]:
        current = self.load()
        added = [c for c in seen if c not in current]
        if added or not self._exists():
            current = current + added
            filesystem, inner = self._fs()
            filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
            with filesystem.open_output_stream(inner) as stream:
                stream.write(json.dumps({"columns": current}).encode("utf-8"))
        return current

    def _exists(self) -> bool:
        filesystem, inner = self._fs()
        return filesystem.get_file_info(inner).type.name == "File"


def relative_path(path_col, root: str):
    """Path of a file below ``root`` (``<entity>/<yyyy>/<mm>/<dd>/<name>``)."""
    marker = "/" + root.split(":", 1)[-1].strip("/") + "/"
    # File metadata gives paths as URIs, in which only a plus sign is literal.
    plain = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, marker, -1)


def _qualified(spark: SparkSession, path: str) -> str:
    if ":" in path.split("/")[0]:
        return path
    import os
    return "file:" + os.path.abspath(path)


def ingest_batch(spark: SparkSession, files: DataFrame, batch_id: int, spec: EntitySpec,
                 landing_root: str, locations: BronzeLocations, multi_line: bool = True) -> None:
    """Append the rows of one micro-batch of new files to the bronze table."""
    headers = read_headers(spark, files.select("path", "modificationTime")).collect()
    if not headers:
        return
    # Columns are tracked in order of first appearance, oldest file first.
    headers.sort(key=lambda r: (r["modificationTime"], r["path"]))
    groups: dict[str, list[str]] = defaultdict(list)
    for row in headers:
        groups[row["header"]].append(row["path"])
    seen: list[str] = []
    for header in groups:
        for column in split_header(header):
            if column not in seen:
                seen.append(column)
    tracker = SchemaTracker(spark, locations.schema_file, [])
    columns = tracker.widen(seen)
    parts = []
    for header, paths in groups.items():
        names = split_header(header)
        part = read_csv_text(spark, paths, names, enforce_header=True, multi_line=multi_line)
        part = part.select(*[F.col(c) if c in names else F.lit(None).cast("string").alias(c)
                             for c in columns],
                           F.col("_metadata.file_modification_time").alias(INGESTED_TS),
                           relative_path(F.col("_metadata.file_path"), landing_root)
                           .alias(SOURCE_FILE))
        parts.append(part)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows.write.mode("overwrite").parquet(f"{locations.table.rstrip('/')}/batch={batch_id}")


def start_ingest(spark: SparkSession, spec: EntitySpec, landing_root: str,
                 locations: BronzeLocations,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                 multi_line: bool = True):
    """Start the bronze stream of ``spec`` with an available-now trigger: it
    ingests every file present and then stops. Returns the running query.

    ``multi_line`` (see ``read_csv_text``) keeps quoted line breaks and reads
    each file in one task; pass False for sources with one line per row so
    that a very large file is split across tasks."""
    landing_root = _qualified(spark, landing_root)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(f"{landing_root.rstrip('/')}/{spec.name}").select("path",
                                                                          "modificationTime")
    query = (files.writeStream
             .foreachBatch(lambda df, batch_id: ingest_batch(spark, df, batch_id, spec,
                                                             landing_root, locations,
                                                             multi_line))
             .option("checkpointLocation", locations.checkpoint)
             .trigger(availableNow=True)
             .queryName(f"bronze_{spec.name}")
             .start())
    return query


PART_COLUMNS = ["path", "modificationTime", "length"]


def list_parts(spark: SparkSession, landing_table: str) -> DataFrame:
    """Path, time and size of the table's part files; their contents aren't read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(landing_table).select(*PART_COLUMNS))


def log_new_parts(spark: SparkSession, landing_table: str, log: str) -> None:
    """Append the part files that are new or changed since the last run to ``log``."""
    parts = list_parts(spark, landing_table)
    known = read_if_there(spark, log, parts.schema)
    # The log has a row for each version of a part, however many rows that holds.
    new = parts if known is None else parts.exceptAll(known.distinct())
    if known is None or not new.isEmpty():
        new.write.mode("append").parquet(log)


def new_rows(spark: SparkSession, landed: DataFrame, table: DataFrame, ingested: DataFrame | None,
             bronze: DataFrame | None) -> DataFrame:
    """The rows of ``landed`` (changed parts of ``table``) that earlier batches lack.

    ``ingested`` has the ``landed_file`` and ``rows`` of everything in ``bronze``.
    Rows of other files are new. A known file usually has no more rows than before.
    If it has, its rows are compared with those in bronze, and the surplus is new.
    """
    if ingested is None:
        return landed
    known = ingested.groupBy(F.col(LANDED_FILE).alias("known_file")).agg(F.sum("rows").alias("known_rows"))
    held = landed.select(LANDED_FILE).distinct()
    repeated = held.join(known, F.col(LANDED_FILE) == F.col("known_file")).select("known_file", "known_rows")
    if repeated.isEmpty():
        return landed
    fresh = landed.join(repeated, F.col(LANDED_FILE) == F.col("known_file"), "left_anti")
    grown = (table.join(repeated, F.col(LANDED_FILE) == F.col("known_file")).groupBy("known_file")
             .agg(F.count("*").alias("rows"), F.first("known_rows").alias("known_rows"))
             .where("rows > known_rows").select("known_file"))
    if grown.isEmpty():
        return fresh
    now, before = (df.join(grown, F.col(LANDED_FILE) == F.col("known_file"), "left_semi")
                   for df in (table, align_columns(bronze, table.columns)))
    return fresh.unionByName(now.exceptAll(before))


def start_table_ingest(spark: SparkSession, spec: EntitySpec, landing_table: str,
                       locations: BronzeLocations):
    """Start the bronze stream of ``spec`` over the Parquet landing table at
    ``landing_table``: it appends every landed row not yet ingested, in new parts
    as well as in replaced ones, and then stops. Returns the running query.

    Each task writes what it reads as one file, which later readers may not be able
    to split, so both are kept small."""
    read_in_small_parts(spark)
    log_new_parts(spark, landing_table, locations.parts_log)
    files_log = locations.files_log

    def append(parts: DataFrame, batch_id: int) -> None:
        # A part may have been replaced or removed since it was listed.
        paths = [row["path"] for row in list_parts(spark, landing_table).join(
            parts.select("path").distinct(), "path", "left_semi").select("path").collect()]
        table = spark.read.option("mergeSchema", "true").parquet(landing_table)
        landed = spark.read.schema(table.schema).parquet(*paths) if paths else table.limit(0)
        source = [c for c in table.columns if c not in (LANDED_FILE, LANDED_TS)]
        ingested = read_if_there(spark, files_log, f"{LANDED_FILE} string, rows long, batch long")
        bronze = None
        if ingested is not None:
            ingested = ingested.where(F.col("batch") < batch_id)
            bronze = (spark.read.option("mergeSchema", "true").parquet(locations.table).where(F.col("batch") < batch_id)
                      .withColumnsRenamed({INGESTED_TS: LANDED_TS, SOURCE_FILE: LANDED_FILE}))
        columns = SchemaTracker(spark, locations.schema_file, []).widen(source)
        target = f"{locations.table.rstrip('/')}/batch={batch_id}"
        (align_columns(new_rows(spark, landed, table, ingested, bronze), [*columns, LANDED_TS, LANDED_FILE])
         .withColumnsRenamed({LANDED_TS: INGESTED_TS, LANDED_FILE: SOURCE_FILE}).write.mode("overwrite").parquet(target))
        (spark.read.parquet(target).groupBy(F.col(SOURCE_FILE).alias(LANDED_FILE)).agg(F.count("*").alias("rows"))
         .write.mode("overwrite").parquet(f"{files_log}/batch={batch_id}"))

    schema = list_parts(spark, landing_table).schema
    return (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE).parquet(locations.parts_log)
            .writeStream.foreachBatch(append).option("checkpointLocation", locations.checkpoint)
            .trigger(availableNow=True).queryName(f"bronze_{spec.name}").start())


def await_queries(queries) -> None:
    """Wait for every query to finish; raise if any of them failed."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as exc:
            failures.append(f"{query.name}: {exc}")
            continue
        if query.exception() is not None:
            failures.append(f"{query.name}: {query.exception()}")
    if failures:
        raise RuntimeError("stream(s) failed: " + "; ".join(failures))


def ingest_landing(spark: SparkSession, spec: EntitySpec, landing_root: str,
                   locations: BronzeLocations,
                   max_files_per_trigger: int | None = FILES_PER_TRIGGER,
                   multi_line: bool = True) -> None:
    """Run the bronze stream of ``spec`` until every file present has been
    ingested, then stop. Safe to call repeatedly: files already ingested are
    skipped by the checkpoint."""
    await_queries([start_ingest(spark, spec, landing_root, locations, max_files_per_trigger,
                                multi_line)])


def bronze_columns(spark: SparkSession, spec: EntitySpec, locations: BronzeLocations) -> list[str]:
    """The declared columns of the entity, then those that later files added."""
    tracked = SchemaTracker(spark, locations.schema_file, []).load()
    return spec.column_names + [c for c in tracked if c not in spec.column_names]


def read_bronze(spark: SparkSession, spec: EntitySpec, locations: BronzeLocations) -> DataFrame:
    """The bronze table: its columns as text, then ingest time and file."""
    columns = bronze_columns(spark, spec, locations)
    df = spark.read.option("mergeSchema", "true").parquet(locations.table)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in columns], INGESTED_TS, SOURCE_FILE)


def bronze_schema(spark: SparkSession, spec: EntitySpec, locations: BronzeLocations) -> StructType:
    columns = bronze_columns(spark, spec, locations)
    return StructType([StructField(c, StringType(), True) for c in columns]
                      + [StructField(INGESTED_TS, TimestampType(), True),
                         StructField(SOURCE_FILE, StringType(), True),
                         StructField("batch", LongType(), True)])
