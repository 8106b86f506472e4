"""Audit of how quality filters interact.

Filters that overlap hide each other: what one removes, the next never sees. The
audit applies a set of filters in every possible order and reports, for each part
of the corpus and each step, what the step removes, what it would have removed if
nothing had been removed before, and how many good and toxic documents go.

The measures come from one pass over the bytes of each text. A table gives what
every byte stands for (part of a word, start of a character, capital, symbol),
and since the state of the pass depends on the last byte alone, whole batches are
looked up at once. Words are entered into a hash table, where a word only counts
as known after its bytes were compared.

Documents are then counted by the set of filters that they fail. There are few
such sets, so all orders are evaluated on the counts, not on the documents.

Defined results for odd input: a NULL text counts as empty and a NULL part as the
empty string; a row with a NULL id counts as standing behind all others, so its
text repeats theirs; rows that repeat both id and text don't repeat each other;
labels that repeat an id count as 1 if any of them is; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.batches import slices
from vialflow.llm.components import stored

WORD, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
# Bytes of a word that are hashed and compared eight at a time; longer words are
# handled one by one.
LONG_WORD = 64
MIX = np.uint64(0x9E3779B97F4A7C15)
MEASURES = ("n_words", "distinct_words", "capitals", "characters", "symbols")

# What each filter removes.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * distinct_words < 80 * n_words",
    "C": "100 * capitals > 10 * characters",
    "D": "symbols > 0",
    "E": "repeated",
}


def byte_table() -> np.ndarray:
    """What each of the 256 bytes of UTF-8 text stands for."""
    table = np.full(256, WORD | CHARACTER, np.uint8)
    table[0x80:0xC0] = WORD                     # inside a character
    table[list(BLANKS)] = CHARACTER
    table[ord("A"):ord("Z") + 1] |= CAPITAL
    table[list(SYMBOLS)] |= SYMBOL
    return table


BYTES = byte_table()


class Words:
    """Words of some documents, as places in their joined bytes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray):
        self.data, self.start, self.length, self.owner = data, start, end - start, owner
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.hashes = self.hashed()

    def lane(self, words: np.ndarray, at: int) -> np.ndarray:
        """Eight bytes of each word from its byte ``at`` on, zero behind its end."""
        left = np.minimum(self.length[words] - at, 8).astype(np.uint64)
        return self.eights[self.start[words] + at] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left))

    def hashed(self) -> np.ndarray:
        hashes = self.owner.astype(np.uint64) * MIX + self.length.astype(np.uint64)
        words = np.flatnonzero(self.length <= LONG_WORD)
        for at in range(0, LONG_WORD, 8):
            mixed = (hashes[words] ^ self.lane(words, at)) * MIX
            hashes[words] = mixed ^ (mixed >> np.uint64(29))
            words = words[self.length[words] > at + 8]
        for word in np.flatnonzero(self.length > LONG_WORD):
            hashes[word] ^= np.uint64(xxhash.xxh64_intdigest(self.bytes_of(word)))
        return hashes

    def bytes_of(self, word: int) -> bytes:
        return self.data[self.start[word]:self.start[word] + self.length[word]].tobytes()

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether words are the same and of the same document, byte by byte."""
        same = ((self.hashes[left] == self.hashes[right]) & (self.length[left] == self.length[right])
                & (self.owner[left] == self.owner[right]))
        rest = np.flatnonzero(same & (left != right))
        for k in rest[self.length[left[rest]] > LONG_WORD]:
            same[k] = self.bytes_of(left[k]) == self.bytes_of(right[k])
        rest = rest[self.length[left[rest]] <= LONG_WORD]
        for at in range(0, LONG_WORD, 8):
            same[rest] &= self.lane(left[rest], at) == self.lane(right[rest], at)
            rest = rest[same[rest] & (self.length[left[rest]] > at + 8)]
        return same

    def first_ones(self) -> np.ndarray:
        """One word for each different word of each document: those that got a
        slot of the hash table. A slot held by another word sends on to the next."""
        size = 1 << (2 * len(self.start)).bit_length()
        slots = np.full(size, -1, np.int64)
        waiting = np.arange(len(self.start))
        at = (self.hashes & np.uint64(size - 1)).astype(np.int64)
        found = []
        while len(waiting):
            free = slots[at] < 0
            slots[at[free]] = waiting[free]
            holder = slots[at]
            found.append(waiting[holder == waiting])
            other = ~self.equal(holder, waiting)
            waiting, at = waiting[other], (at[other] + 1) & (size - 1)
        return np.concatenate(found) if found else waiting


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text, in their order."""
    # A blank behind each text ends its last word and keeps texts apart.
    nothing, blank = pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary())
    closed = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_binary()), nothing), nothing, blank)
    _, offsets, data = closed.buffers()
    edges = np.frombuffer(offsets, np.int64)[closed.offset:closed.offset + len(closed) + 1]
    data = np.frombuffer(data, np.uint8)[edges[0]:edges[-1]]
    first = edges[:-1] - edges[0]
    kinds = BYTES[data]
    inside = (kinds & WORD).view(bool)
    changes = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = changes[::2], changes[1::2]
    owner = np.searchsorted(first, start, side="right") - 1
    words = Words(data, start, end, owner)

    def count(kind: int) -> np.ndarray:
        return np.add.reduceat((kinds & kind) != 0, first, dtype=np.int64)

    return [np.bincount(owner, minlength=len(texts)), np.bincount(owner[words.first_ones()], minlength=len(texts)),
            count(CAPITAL), count(CHARACTER) - 1, count(SYMBOL)]


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``MEASURES`` of ``text`` in place of it."""
    kept = [name for name in docs.columns if name != "text"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = measure(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept] + [pa.array(v, pa.int64()) for v in values],
                    [*kept, *MEASURES])

    return docs.mapInArrow(count, ", ".join(fields + [f"{name} long" for name in MEASURES]))


def failed_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str,
                   filters: dict[str, str]) -> DataFrame:
    """How many documents (``n``) of each ``part`` fail the same set of filters
    (``failed``, an array of names), by whether they are labelled good or toxic."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = stored(spark, with_measures(docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))), "measured-texts")
    # The smallest id of each text. Joining on the id as well spreads the copies
    # of a frequent text evenly.
    first = measured.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    known = (labels.groupBy(F.col("doc_id").alias("labelled_id"))
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    failed = F.array_compact(F.array(*[F.when(F.expr(rule), name) for name, rule in filters.items()]))
    return (measured
            .join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
            .join(known, F.col("doc_id") == F.col("labelled_id"), "left")
            .withColumn("repeated", F.col("first_digest").isNull())
            .groupBy("part", failed.alias("failed"), F.coalesce("good", F.lit(False)).alias("good"),
                     F.coalesce("toxic", F.lit(False)).alias("toxic"))
            .agg(F.count("*").alias("n")))


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "lang",
                  filters: dict[str, str] | None = None) -> DataFrame:
    """What each step of every order of the filters does to each part of ``docs``.

    ``filters`` maps one-letter names to SQL conditions over ``MEASURES`` and
    ``repeated`` (a smaller id has the same text) that say what is removed; the
    number of orders is the factorial of their number. Returns ``part``,
    ``filter_order``, ``step`` (from 1) and numbers of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (its filter rejects them too, but
    they had gone), ``unique_fails`` (only its filter rejects them), ``good_lost``
    and ``toxic_lost`` (removed here), and ``shapley``, what the filter removes
    summed over all orders.
    """
    filters = filters or FILTERS
    orders = ["".join(order) for order in permutations(filters)]
    fails = F.array_contains("failed", F.col("name"))
    gone = F.arrays_overlap("failed", F.slice("names", 1, F.col("step") - 1))
    removed = fails & ~gone

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    steps = (failed_filters(spark, docs, labels, part, filters)
             .withColumn("filter_order", F.explode(F.array(*map(F.lit, orders))))
             .withColumn("names", F.regexp_extract_all("filter_order", F.lit("."), F.lit(0)))
             .select("*", F.posexplode("names").alias("place", "name"))
             .withColumn("step", F.col("place") + 1))
    # In an equal share of all orders, each failed filter is the first to reject.
    share = F.col("n") * F.expr(f"{len(orders)} div size(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~gone).alias("kept"), documents(removed).alias("removed"),
        documents(fails & gone).alias("redundant"), documents(fails & (F.size("failed") == 1)).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"), documents(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
