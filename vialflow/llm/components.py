"""Steps shared by the operators that find groups of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialflow.session import scratch_path


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: each node passes its smallest neighbour (or itself) on.

    With ``larger_only`` a node moves its larger neighbours below that
    smallest node; otherwise it moves itself and its smaller neighbours.
    """
    flipped = edges.select(F.col("low").alias("high"), F.col("high").alias("low"))
    around = edges.union(flipped) if larger_only else edges
    smallest = around.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
    moved = around.join(smallest, "high")
    if larger_only:
        moved = moved.where("low > high").select(F.col("low").alias("node"), "root")
    else:
        moved = (moved.select(F.col("low").alias("node"), "root")
                 .union(smallest.select(F.col("high").alias("node"), "root")))
    return (moved.where("node != root").select(F.col("node").alias("high"), F.col("root").alias("low"))
            .distinct())


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every
    node of ``links`` (two bigint columns ``a`` and ``b``) that isn't a root.

    Alternates large-star and small-star steps until the edges form stars.
    Minima are aggregated before the shuffle and joins on a frequent node are
    split by adaptive execution, so a node may have any number of links.
    """
    edges = stored(spark, links.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = summary
        stars = hang_on_smallest(edges, larger_only=True)
        edges = stored(spark, hang_on_smallest(stars, larger_only=False), "links")


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text column; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")), 256))


def without_copies(docs: DataFrame, digest: Column, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` keeps, one of each; columns unchanged.

    ``found`` has a row for each of ``docs`` with its ``doc_id``, the ``digest`` of its
    text and whether it is ``kept``. Ids may be missing or used for several texts, so
    rows are told apart by id and digest. Of rows that share both, one stays.
    """
    def among(rows: DataFrame) -> Column:
        return F.col("doc_id").eqNullSafe(rows["_id"]) & (F.col("_digest") == rows["_found_digest"])

    keys = [F.col("doc_id").alias("_id"), F.col("digest").alias("_found_digest")]
    left = docs.withColumn("_digest", digest)
    dropped = found.where("not kept").select(*keys).distinct()
    left = left.join(dropped, among(dropped), "left_anti")
    repeated = found.where("kept").groupBy(*keys).count().where("count > 1")
    if not repeated.isEmpty():
        one = Window.partitionBy("doc_id", "_digest").orderBy(F.desc(F.char_length("text")), "text")
        first = (left.join(repeated, among(repeated), "left_semi").withColumn("_copy", F.row_number().over(one))
                 .where("_copy = 1").drop("_copy"))
        left = left.join(repeated, among(repeated), "left_anti").union(first)
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])
