"""Exact deduplication of whole texts through an extendible-hash index.

Texts are equal when they are identical without ASCII white space. Their 64-bit
hashes are keys.

1. A directory maps the first bits of a key to a bucket, a range of keys. An
   overfull bucket is split by one more bit, which doubles the directory.
2. Copies are combined on their way to the index, by bucket, key and the bytes of the
   text itself. A text with any number of copies arrives once from each task.
3. One task owns each bucket. It chains the different texts that share a key and
   writes the bucket's part of the index to the shared folder.
4. Every row finds its bucket in the directory, its key in the bucket and its text
   in the chain, so a hash collision never merges different texts.

Defined results for odd input: a NULL text counts as empty; rows with a NULL id
are counted; of rows that repeat the staying row's id all are marked as kept, and
``drop_exact_duplicates`` leaves one of them; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.components import stored, without_copies

# Different texts in a bucket before it is split. From 2^16 buckets on they grow evenly.
BUCKET_ENTRIES = 1_000
MAX_DEPTH = 16


def without_blanks(text: Column) -> Column:
    """``text`` without the characters tab to carriage return and space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def cell_of(key: Column) -> Column:
    """The first ``MAX_DEPTH`` bits of a 64-bit key."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The bucket of every occupied cell of the directory: ``cell``, ``depth``
    (bits that the bucket's keys share) and ``bucket`` (its first cell).

    A bucket is split until it has at most ``bucket_entries`` different keys
    or is a single cell. The directory has 2^16 cells at most.
    """
    cells = keys.groupBy(cell_of(F.col("key")).alias("cell")).agg(F.approx_count_distinct("key").alias("entries"))
    first = F.expr(f"shiftleft(shiftright(cell, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)")
    nested = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
              .withColumn("bucket", first))
    fits = (nested.groupBy("depth", "bucket").agg(F.sum("entries").alias("held"))
            .where((F.col("held") <= bucket_entries) | (F.col("depth") == MAX_DEPTH)))
    return (nested.join(fits, ["depth", "bucket"]).groupBy("cell")
            .agg(F.min(F.struct("depth", "bucket")).alias("place"))
            .select("cell", "place.depth", "place.bucket"))


def in_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` of their ``key``. The directory has 2^16 rows at most."""
    return rows.withColumn("cell", cell_of(F.col("key"))).join(F.broadcast(directory.select("cell", "bucket")), "cell")


def build_index(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """For every ``bucket`` and ``key`` the ``chain`` of its different texts: their
    ``digest``, the row that stays (``keep_id``) and how many rows have it."""
    # Longest text first, then smallest id: ~id reverses the order of ids.
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("reversed")))
    different = (in_buckets(texts.withColumn("key", F.xxhash64("plain")), directory)
                 .groupBy("bucket", "key", "plain").agg(best.alias("best"), F.count("*").alias("group_size")))
    link = F.struct(F.unhex(F.sha2("plain", 256)).alias("digest"),
                    F.bitwise_not("best.reversed").alias("keep_id"), "group_size")
    return (different.select("bucket", "key", link.alias("link")).repartition("bucket")
            .groupBy("bucket", "key").agg(F.collect_list("link").alias("chain")))


def exact_duplicates(spark: SparkSession, docs: DataFrame,
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without blanks.

    Of equal texts the row with the most characters stays, then the smallest id.
    """
    texts = docs.select("doc_id", F.char_length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("chars"),
                        without_blanks(F.col("text")).alias("plain"))
    rows = stored(spark, texts.select("doc_id", F.xxhash64("plain").alias("key"),
                                      F.unhex(F.sha2("plain", 256)).alias("digest")), "exact-rows")
    directory = stored(spark, build_directory(rows, bucket_entries), "exact-directory")
    index = stored(spark, build_index(texts, directory), "exact-index")
    found = in_buckets(rows, directory).join(index, ["bucket", "key"]).withColumn(
        "link", F.filter("chain", lambda link: link["digest"] == F.col("digest"))[0])
    return found.select(
        "doc_id", "link.keep_id", "link.group_size",
        F.col("doc_id").eqNullSafe(F.col("link.keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each group of ``docs`` with equal texts, all columns unchanged."""
    found = exact_duplicates(spark, docs).select("doc_id", F.unhex("text_sha256").alias("digest"), "kept")
    return without_copies(docs, F.unhex(F.sha2(without_blanks(F.col("text")), 256)), stored(spark, found, "exact-copies"))
