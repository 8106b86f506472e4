"""Selection of documents that resemble a target text collection.

Documents are drawn without replacement with probabilities that follow how much
likelier their words are in the target than in the corpus: every document's
score is its log likelihood ratio plus Gumbel noise, and the highest scores win.
The ratio is a bag of hashed runs of one to three words.

Tasks work on whole Arrow columns. Texts are lower-cased and split by Arrow, and
the flattened words are dictionary-encoded. A run is a pair: a shorter run and
the word behind it, read off by shifting the codes. Different pairs are encoded
again, so a pair's CRC is computed once from the CRCs of its halves, and a
document's weight is the sum of its runs' gains.

Defined results for odd input: NULL or empty texts have no words, weight zero and
are never drawn; equal scores go to the smaller id, NULL ids first; repeated rows
are ranked one by one; an empty target or corpus gives gains of an empty count; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.batches import slices
from vialflow.llm.components import stored

BUCKETS = 10_000
MAX_RUN = 3
MIN_WORDS = 20
SHARE = Fraction(5, 100)
SEED = 42
# Words are runs of ASCII letters and digits and of all other characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
POLYNOMIAL = 0xEDB88320


def zero_byte_tables(levels: int = 32) -> np.ndarray:
    """What 2^k zero bytes behind a text do to its CRC, for each k: a table for
    each of the four bytes of the CRC. The effects of its bits are independent."""
    single = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        single = np.where(single & 1, (single >> 1) ^ np.uint32(POLYNOMIAL), single >> 1)
    values = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(values >> 8) ^ single[values & 0xFF]]
    while len(tables) < levels:
        tables.append(behind_zeros(tables[-1], tables[-1]))
    return np.stack(tables)


def behind_zeros(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][(crc >> 8) & 0xFF] ^ table[2][(crc >> 16) & 0xFF] ^ table[3][crc >> 24]


ZEROS = zero_byte_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings from the CRCs of their halves."""
    left = left.copy()
    for level in range(int(right_bytes.max(initial=0)).bit_length()):
        longer = np.flatnonzero((right_bytes >> level) & 1)
        left[longer] = behind_zeros(left[longer], ZEROS[level])
    return left ^ right


class Runs:
    """Runs of words in some texts: for each length, the hash bucket of every
    different run, the runs as places in that list, and their texts."""

    def __init__(self, texts: pa.Array, buckets: int, max_run: int = MAX_RUN):
        pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
        words, owner = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
        filled = pc.greater(pc.binary_length(words), 0)          # texts may begin or end between words
        coded = pc.dictionary_encode(words.filter(filled))
        self.owner = owner.filter(filled).to_numpy().astype(np.int64)
        self.n_texts = len(texts)
        codes = coded.indices.to_numpy().astype(np.int64)
        known = [word.encode() for word in coded.dictionary.to_pylist()]
        crc = np.array([zlib.crc32(word) for word in known], np.uint32)
        # A longer run adds a blank and a word.
        added = np.array([zlib.crc32(b" " + word) for word in known], np.uint32)
        added_bytes = np.array([len(word) + 1 for word in known], np.int64)
        self.lengths = [(crc % buckets, codes, self.owner)]
        run, run_crc = codes, crc
        for length in range(2, max_run + 1):
            within = self.owner[length - 1:] == self.owner[:len(self.owner) - length + 1]
            pairs = run[:len(within)] * len(known) + codes[length - 1:]
            found = pc.dictionary_encode(pa.array(pairs))
            left, right = np.divmod(found.dictionary.to_numpy(), max(len(known), 1))
            run_crc = joined_crc(run_crc[left], added[right], added_bytes[right])
            run = found.indices.to_numpy().astype(np.int64)
            self.lengths.append((run_crc % buckets, run[within], self.owner[:len(within)][within]))

    def bucket_counts(self, buckets: int) -> np.ndarray:
        counts = np.zeros(buckets, np.int64)
        for of_run, runs, _ in self.lengths:
            counts += np.bincount(of_run[runs], minlength=buckets)
        return counts

    def per_text(self) -> np.ndarray:
        """Number of runs of each text."""
        return sum(np.bincount(owner, minlength=self.n_texts) for _, _, owner in self.lengths)

    def gains(self, gain: np.ndarray) -> np.ndarray:
        """Sum of the gains of each text's runs."""
        total = np.zeros(self.n_texts, np.int64)
        for of_run, runs, owner in self.lengths:
            edges = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(edges):
                total[owner[edges]] += np.add.reduceat(gain[of_run][runs], edges)
        return total


def count_runs(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``, its runs in all texts of ``docs``. Each task adds up
    what it reads, so only a row for each bucket and task is shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += Runs(part.column("text"), buckets).bucket_counts(buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(spark: SparkSession, docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus."""
    counted = (spark.range(buckets).withColumnRenamed("id", "bucket")
               .join(count_runs(target, buckets).withColumnRenamed("n", "t"), "bucket", "left")
               .join(count_runs(docs, buckets).withColumnRenamed("n", "s"), "bucket", "left").fillna(0, ["s", "t"])
               .select("bucket", "s", "t").toPandas().sort_values("bucket"))       # a row for each bucket
    s, t = counted["s"].to_numpy(np.float64), counted["t"].to_numpy(np.float64)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on ``key`` and ``seed`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_similar(spark: SparkSession, docs: DataFrame, target: DataFrame, share: Fraction = SHARE,
                 min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draws ``share`` of the ``docs`` (``doc_id``, ``text``) with at least
    ``min_words`` words, by their likeness to the texts of ``target``.

    Returns for every row ``doc_id``, ``n_features`` (runs of words), ``weight``
    (the summed gains), ``score`` and ``rank`` (from 1, NULL if not drawn).
    """
    gain = spark.sparkContext.broadcast(bucket_gains(spark, docs, target, buckets))     # ``buckets`` numbers
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs = Runs(part.column("text"), buckets)
                words = np.bincount(runs.owner, minlength=runs.n_texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, (words, runs.per_text(), runs.gains(gain.value)))],
                    ["doc_id", "n_words", "n_features", "weight"])

    weighed = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
               .mapInArrow(weigh, f"doc_id {doc_type}, n_words long, n_features long, weight long")
               .select("doc_id", "n_features", "weight", (F.col("n_words") >= min_words).alias("eligible"),
                       (F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")))
    # Sorted over ranges of scores, a row's place is its place in its range plus
    # the rows of the ranges before. The upper bits of ``number`` name the range.
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id")]
    ranged = stored(spark, stored(spark, weighed, "weighed-texts").repartitionByRange(*order)
                    .sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "ranked-texts")
    in_range = F.shiftright("number", 33)
    sizes = ranged.groupBy(in_range.alias("range")).agg(F.count("*"), F.count_if("eligible")).collect()
    before, total = [], 0
    for number, rows, _ in sorted(sizes):
        before.append((number, total))
        total += rows
    drawn = int(sum(row[2] for row in sizes) * share)
    offsets = spark.createDataFrame(before, "range int, before long")                # a row for each partition
    place = F.col("before") + F.col("number").bitwiseAND((1 << 33) - 1) + 1
    return (ranged.withColumn("range", in_range.cast("int")).join(F.broadcast(offsets), "range")
            .select("doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank")))
