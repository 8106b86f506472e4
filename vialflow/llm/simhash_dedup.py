"""Near-duplicate detection on SimHash fingerprints with Golay-code keys.

Fingerprints that differ in few bits must share a key to be compared. A 64-bit
fingerprint is cut into three segments, and each segment is decoded with the
binary Golay code, whose 4096 code words cover every 23-bit word within three
errors. If two fingerprints differ in at most four bits, two of their three
segments differ in at most two bits together. Then a word one bit away from
both exists, and both decode it to the same pair of code words. So a
fingerprint gets the code-word pairs of itself and of all its one-bit changes
as keys (about ten for each pair of segments), and no link can be missed.

Defined results for odd input: a NULL or blank text has fingerprint zero and
links like any other; repeated rows are rows of their own in the same
component; a row with a NULL id takes part, but its id never names a component
that has another one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.components import smallest_reachable, stored, text_digest, without_copies

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
SEED = 42

SEGMENTS = ((0, 22), (22, 21), (43, 21))     # first bit and number of bits
# Generator polynomial of the binary (23, 12) Golay code:
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# Fingerprints of one key that a task compares at a time.
CELL_ROWS = 20_000
SMALL_GROUP = 16
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; zero
    without words. A bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - words_per_shingle, 0)
    spans = zip(starts[:last + 1].tolist(), ends[len(words) - 1 - last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word divided by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where((words >> bit) & 1, GENERATOR << (bit - 11), 0)
    return words


def error_patterns() -> np.ndarray:
    """The error of at most three bits behind each of the 2048 remainders."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4)
                       for bits in combinations(range(23), n)])
    table = np.zeros(2048, dtype=np.int64)
    table[remainders(errors)] = errors
    return table


ERRORS = error_patterns()


def code_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the code word nearest to each 23-bit word."""
    return (words ^ ERRORS[remainders(words)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ``(key, row)`` pairs of the fingerprints: code-word pairs of two
    segments, with at most one bit changed in either of them."""
    bits = prints.view(np.uint64)
    near = []
    for first, width in SEGMENTS:
        word = ((bits >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        changed = word[:, None] ^ np.concatenate(([0], 1 << np.arange(width)))
        near.append(code_index(changed))
    keys, rows = [], []
    for tag, (i, j) in enumerate(combinations(range(3), 2)):
        own_i, own_j = near[i][:, :1], near[j][:, :1]
        both = np.concatenate(((near[i] << 12) | own_j, (own_i << 12) | near[j][:, 1:]), axis=1)
        both.sort(axis=1)
        new = np.concatenate((np.ones((len(both), 1), bool), both[:, 1:] != both[:, :-1]), axis=1)
        row, column = np.nonzero(new)
        keys.append((tag << 24) | both[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links of at most ``max_distance`` bits that connect what all such links
    connect among ``prints`` (unsigned), without a link more than needed."""
    links, waiting, frontier = [], prints, []
    while len(waiting):
        if not frontier:
            frontier.append(int(waiting[0]))
            waiting = waiting[1:]
        node = frontier.pop()
        near = np.bitwise_count(waiting ^ np.uint64(node)) <= max_distance
        found = waiting[near].tolist()
        links += [(node, other) for other in found]
        frontier += found
        waiting = waiting[~near]
    return links


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in column
    ``print`` exactly as all links of at most ``max_distance`` bits would.

    A key with many fingerprints is dealt out: they are split into parts, and
    every two parts meet in a group of their own, so no group is unbounded.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys guarantee links of up to {MAX_DISTANCE} bits")

    def with_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame["print"].to_numpy()[at:at + 4096]
                keys, rows = golay_keys(part)
                yield pd.DataFrame({"key": keys, "print": part[rows]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by group; a group may go on in the next frame."""
        rest = np.empty((0, 3), dtype=np.int64)
        for frame in frames:
            rows = np.concatenate((rest, frame[["key", "cell", "print"]].to_numpy()))
            last = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            yield compare_groups(rows[~last], max_distance)
            rest = rows[last]
        yield compare_groups(rest, max_distance)

    keyed = prints.mapInPandas(with_keys, "key long, print long")
    crowded = (keyed.groupBy("key").count().where(F.col("count") > CELL_ROWS)
               .select("key", F.ceil(F.col("count") / CELL_ROWS).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("print"), parts)
    cells = (keyed.join(crowded, "key", "left")
             .select("key", "print", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
             .select("key", "print", (F.least("part", "other") * 2**31 + F.greatest("part", "other"))
                     .cast("long").alias("cell")))
    return (cells.select("key", "cell", "print").repartition("key", "cell")
            .sortWithinPartitions("key", "cell").mapInPandas(compare, "a long, b long").distinct())


def compare_groups(rows: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Links within each ``(key, cell)`` group of sorted ``(key, cell, print)``
    rows. Small groups are compared all at once, row against the n-th row below."""
    prints = rows[:, 2].copy().view(np.uint64)
    group = np.cumsum(np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))[:len(rows)]
    small = np.bincount(group)[group] <= SMALL_GROUP if len(rows) else np.empty(0, bool)
    links = [np.empty((0, 2), np.uint64)]
    p, g = prints[small], group[small]
    for shift in range(1, min(SMALL_GROUP, len(p))):
        near = (g[shift:] == g[:-shift]) & (np.bitwise_count(p[shift:] ^ p[:-shift]) <= max_distance)
        links.append(np.stack((p[:-shift][near], p[shift:][near]), axis=1))
    p, g = prints[~small], group[~small]
    for members in np.split(p, np.flatnonzero(np.diff(g)) + 1):
        links.append(np.array(spanning_links(members, max_distance), np.uint64).reshape(-1, 2))
    return pd.DataFrame(np.concatenate(links).view(np.int64), columns=["a", "b"])


def simhash_components(spark: SparkSession, docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` (signed 64-bit fingerprint) and ``component_id``,
    the smallest ``doc_id`` reachable over links, for every row of ``docs``."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "print"])

    marked = stored(spark, docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        fingerprints, f"doc_id {doc_type}, print long"), "fingerprints")
    smallest = marked.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    roots = smallest_reachable(spark, link_fingerprints(smallest.select("print"), max_distance))
    rooted = smallest.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "doc_id", F.coalesce("root", "print").alias("root"))
    names = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_print = rooted.join(names, "root").select("print", "component_id")
    return marked.join(by_print, "print").select("doc_id", "print", "component_id")


def keep_first_of_each(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, all columns unchanged:
    the one with the smallest id. A row without an id stays only in a group that has
    no ids. Ids may be used for several texts; the rows are judged one by one."""
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", text_digest().alias("digest"))
    found = simhash_components(spark, docs.select(row.alias("doc_id"), "text"), **options)
    return without_copies(docs, text_digest(), stored(spark, found.select(
        "doc_id.doc_id", "doc_id.digest", (F.col("doc_id") == F.col("component_id")).alias("kept")), "near-copies"))
