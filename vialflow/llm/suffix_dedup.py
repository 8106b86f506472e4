"""Removal of byte strings that stand earlier in the corpus, by suffix sorting.

Every string of 100 bytes that also starts earlier is found, and the bytes that
such strings cover are removed.

1. Each 100-byte window names one of its 48-byte grams, the one with the
   smallest hash. Equal windows name equal grams, so a window can only repeat if
   its gram does. Grams are counted over the whole corpus.
2. Neighbouring windows with the same gram form a block. Of blocks that are
   equal as a whole (in 128 bits of hash) all but the earliest are repeats.
3. What is left are different blocks around one gram, which may still have
   windows in common. Their texts are dealt out by gram, so everything that can
   be equal meets in one task. There the suffixes are sorted with the
   difference-cover algorithm: triples at two of three positions are sorted and
   named, the string of names is sorted by recursion, and the remaining suffixes
   are merged in. Equal windows are then neighbours. Their bytes are compared,
   and all but the earliest are repeats.

Copies that meet within one batch of rows are settled there, so text that very
many documents share hardly travels. A gram with very many different blocks
isn't sorted in one task: its windows are compared one by one. The earliest of equal
windows is an aggregate that starts before the shuffle, and a join marks the others,
so copies of one window never have to meet in one task.

Defined results for odd input: a NULL text counts as empty; texts under 100
bytes have no repeats; rows that repeat an id are read as one document; rows
with a NULL id are neither searched nor cut; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.components import stored

WINDOW = 100
GRAM = 48
SPREAD = WINDOW - GRAM + 1                 # grams of one window
# Bits of the set of repeated grams that every task gets: 8 for each gram, 2^30
# (128 MB) at most. A full set lets more text through to the sort, never less.
MIN_FILTER_BITS, MAX_FILTER_BITS = 20, 30
# Different blocks from which a gram's windows are compared one by one.
HOT_BLOCKS = 6_000
SORT_BYTES = 1 << 20
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def words_at_every_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without a copy."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", buffer=data, strides=(1,))


def named_grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of windows that name the same gram: the gram's hash, and the
    first and last window start of the run."""
    if len(data) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = words_at_every_byte(data)
    count = len(data) - GRAM + 1
    hashes = np.zeros(count, np.uint64)
    for k in range(0, GRAM, 8):
        hashes += words[k:k + count]
        hashes *= MIX[k // 8 % 3]
        hashes ^= hashes >> np.uint64(29)
    # The position in the low bits makes the leftmost of equal hashes smallest.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    width = 1
    while width < SPREAD:
        step = min(width, SPREAD - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return hashes[at[first]], first, np.append(first[1:], len(at)) - 1


def block_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each run of windows."""
    words = words_at_every_byte(data)
    at = first[:, None] + np.arange(0, WINDOW + SPREAD, 8)
    mixed = words[np.minimum(at, last[:, None] + WINDOW - 8)] * MIX[0]
    mixed ^= mixed >> np.uint64(31)
    weights = np.cumprod(np.full(at.shape[1], MIX[1]))
    return (mixed * weights).sum(axis=1, dtype=np.uint64) + (last - first).astype(np.uint64)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of an array of positive numbers in
    sorted order (difference cover modulo 3). For up to two million numbers."""
    size = len(text)
    if size < 3:
        return np.array(sorted(range(size), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate((text, [0, 0, 0])).astype(np.int64)
    base = int(padded.max()) + 1
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    sample = np.concatenate((ones, twos))
    triples = (padded[sample] * base + padded[sample + 1]) * base + padded[sample + 2]
    different, names = np.unique(triples, return_inverse=True)
    order = np.argsort(names) if len(different) == len(names) else suffix_array(names + 1)
    rank = np.zeros(size + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    sampled = sampled[sampled < size]

    # The other suffixes follow from their first number and the rank behind it.
    top = len(sample) + 2
    rest = np.arange(0, size, 3)
    rest = rest[np.argsort(padded[rest] * top + rank[rest + 1], kind="stable")]
    is_one = sampled % 3 == 1
    by_one, by_two = sampled[is_one], sampled[~is_one]
    before = np.arange(len(rest))
    before += np.searchsorted(padded[by_one] * top + rank[by_one + 1], padded[rest] * top + rank[rest + 1])
    before += np.searchsorted((padded[by_two] * base + padded[by_two + 1]) * top + rank[by_two + 2],
                              (padded[rest] * base + padded[rest + 1]) * top + rank[rest + 2])
    merged = np.empty(size, np.int64)
    merged[before] = rest
    others = np.ones(size, bool)
    others[before] = False
    merged[others] = sampled
    return merged


def repeated_windows(parts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """``(part, start, end)`` of the bytes covered by windows that start in an
    earlier part, or earlier in the same one. Parts come in corpus order."""
    sizes = np.array([len(p) for p in parts])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    data = np.frombuffer(b"\0".join(parts) + bytes(8), np.uint8)
    text = data[:-8].astype(np.int64) + 2
    text[(starts + sizes)[:-1]] = 1                     # ends of the parts
    owner = np.repeat(np.arange(len(parts)), sizes + 1)[:len(text)]
    order = suffix_array(text)
    order = order[order + WINDOW <= (starts + sizes)[owner[order]]]
    words = words_at_every_byte(data)
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        eight = words[order + k]
        same &= eight[1:] == eight[:-1]
    run = np.cumsum(np.append(True, ~same)) - 1 if len(order) else order
    earliest = np.full(len(order), len(text))
    np.minimum.at(earliest, run, order)
    repeats = np.sort(order[order != earliest[run]])
    # Windows that overlap or touch within a part cover one stretch.
    breaks = np.flatnonzero((np.diff(repeats) > WINDOW) | (np.diff(owner[repeats]) != 0)) + 1
    for stretch in np.split(repeats, breaks) if len(repeats) else []:
        part = int(owner[stretch[0]])
        yield part, int(stretch[0] - starts[part]), int(stretch[-1] + WINDOW - starts[part])


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for doc, text in zip(batch.column(0), batch.column(1)):
        yield doc.as_py(), np.frombuffer(text.as_py() or b"", np.uint8)


def repeated_grams(docs: DataFrame) -> DataFrame:
    """``gram`` and ``times`` of the grams that windows name more than once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [named_grams(data)[0] for _, data in texts_of(batch)]
            gram, times = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(times, pa.int64())],
                                             ["gram", "times"])

    return (docs.mapInArrow(count, "gram long, times long").groupBy("gram")
            .agg(F.sum("times").alias("times")).where("times > 1"))


def gram_filter(grams: DataFrame) -> np.ndarray:
    """A bit set in which the last bits of every repeated gram are marked. (The
    first ones decide which gram a window names, so they're mostly zero.)"""
    wanted = 8 * grams.count()
    bits = min(max(wanted.bit_length(), MIN_FILTER_BITS), MAX_FILTER_BITS)
    cell = F.col("gram").bitwiseAND((1 << bits) - 1)

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        marks = np.zeros(1 << 16, np.uint8)
        marks[frame["cell"].to_numpy() & 0xFFFF] = 1
        return pd.DataFrame({"block": [int(frame["cell"].iloc[0]) >> 16],
                             "marks": [np.packbits(marks).tobytes()]})

    blocks = (grams.select(cell.alias("cell")).distinct().groupBy(F.shiftright("cell", 16).alias("block"))
              .applyInPandas(pack, "block long, marks binary").collect())
    marked = np.zeros((1 << (bits - 16), 1 << 13), np.uint8)
    for block, marks in blocks:
        marked[block] = np.frombuffer(marks, np.uint8)
    return marked.reshape(-1)


def marked(grams: np.ndarray, bit_set: np.ndarray) -> np.ndarray:
    cell = (grams & np.uint64(8 * len(bit_set) - 1)).astype(np.int64)
    return (bit_set[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


BLOCK = "gram long, content long, doc_id long, start long, end long, settled boolean"


def block_batch(rows: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(rows[:, k])) for k in range(5)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(settled)],
                                      ["gram", "content", "doc_id", "start", "end", "settled"])


def settle_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks in order, and which of them repeat an earlier one with the same
    gram and content. A block that is listed twice counts once."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    changed = rows[1:, :4] != rows[:-1, :4]
    rows = rows[np.append(True, changed.any(axis=1))[:len(rows)]]
    copy = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
    return rows, np.append(False, copy)[:len(rows)]


def repeated_blocks(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Blocks whose grams repeat; ``settled`` ones have an equal earlier one."""
    grams = stored(spark, repeated_grams(docs), "repeated-grams")
    sent = spark.sparkContext.broadcast(gram_filter(grams))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 5), np.int64)]
            for doc, data in texts_of(batch):
                gram, first, last = named_grams(data)
                keep = marked(gram, sent.value)
                if keep.any():
                    gram, first, last = gram[keep], first[keep], last[keep]
                    content = block_hashes(data, first, last)
                    found.append(np.stack((gram.view(np.int64), content.view(np.int64), np.full(len(gram), doc),
                                           first, last + WINDOW), axis=1))
            yield block_batch(*settle_copies(np.concatenate(found)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks come sorted by gram and content; the last one's copies may go on."""
        rest = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[:5]], axis=1)
            done = batch.column(5).to_numpy(zero_copy_only=False)
            yield block_batch(rows[done], np.ones(done.sum(), bool))
            rows, copies = settle_copies(np.concatenate((rest, rows[~done])))
            if len(rows):
                # Only the earliest block of the last content has to wait.
                waits = (rows[:, :2] == rows[-1, :2]).all(axis=1) & ~copies
                yield block_batch(rows[~waits], copies[~waits])
                rest = rows[waits]
        yield block_batch(rest, np.zeros(len(rest), bool))

    # Settled blocks only pass through, so they needn't follow their content.
    anywhere = F.when(F.col("settled"), F.col("doc_id"))
    return stored(spark, docs.mapInArrow(find, BLOCK).repartition("gram", "content", anywhere)
                  .sortWithinPartitions("gram", "content", "doc_id", "start").mapInArrow(settle, BLOCK), "blocks")


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of stretches of bytes to remove, which
    may overlap. ``docs`` has ``doc_id`` (bigint) and ``text`` (binary)."""
    blocks = repeated_blocks(spark, docs)
    different = blocks.where("not settled")
    shared = (different.groupBy("gram").count().where("count > 1")
              .select("gram", (F.col("count") > HOT_BLOCKS).alias("hot")))
    wanted = (different.join(shared, "gram").groupBy("doc_id")
              .agg(F.collect_list(F.struct("gram", "start", "end", "hot")).alias("blocks"))
              .withColumnRenamed("doc_id", "wanted_id"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of the wanted blocks; of hot grams each window by itself, without gram."""
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(column.to_pylist() for column in batch.columns)):
                for block in found:
                    start, end = block["start"], block["end"]
                    if block["hot"]:
                        rows += [(None, doc, at, text[at:at + WINDOW]) for at in range(start, end - WINDOW + 1)]
                    else:
                        rows.append((block["gram"], doc, start, text[start:end]))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["gram", "doc_id", "start", "part"])

    def settle(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        """Spans of parts that hold all different blocks of their grams."""
        rows.sort(key=lambda row: row[:2])
        for number, a, b in repeated_windows([part for *_, part in rows]) if rows else ():
            doc, start, _ = rows[number]
            yield doc, start + a, start + b

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parts come sorted by gram; whole grams are gathered up to a bound."""
        waiting, size, last = [], 0, None
        for batch in batches:
            spans = []
            for gram, doc, start, part in zip(*(column.to_pylist() for column in batch.columns)):
                if gram != last and size > SORT_BYTES // 4:
                    spans += settle(waiting)
                    waiting, size = [], 0
                waiting.append((doc, start, part))
                size, last = size + len(part) + 1, gram
            yield as_spans(spans)
        yield as_spans(list(settle(waiting)))

    parts = stored(spark, docs.join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "blocks")
                   .mapInArrow(take, "gram long, doc_id long, start long, part binary"), "block-texts")
    sorted_out = (parts.where("gram is not null").repartition("gram").sortWithinPartitions("gram")
                  .mapInArrow(sort, "doc_id long, start long, end long"))
    return (blocks.where("settled").select("doc_id", "start", "end").union(sorted_out)
            .union(later_copies(parts.where("gram is null"))))


def later_copies(windows: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of all ``windows`` (``doc_id``, ``start``,
    ``part``) but the earliest of each group with equal bytes."""
    place = F.struct("doc_id", "start")
    earliest = windows.groupBy("part").agg(F.min(place).alias("earliest"))
    return (windows.join(earliest, "part").where(place != F.col("earliest"))
            .select("doc_id", "start", (F.col("start") + WINDOW).alias("end")))


def as_spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    table = np.array(rows, np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(table[:, k]) for k in range(3)], ["doc_id", "start", "end"])


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed)
    and ``kept`` (the remaining bytes) of every row of ``docs`` (``doc_id``, ``text``)."""
    rows = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(spark, rows.where("doc_id is not null"))
    by_doc = stored(spark, spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")),
                    "repeated-spans").withColumnRenamed("doc_id", "cut_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, kept, at, stretches = text.as_py(), [], 0, 0
                for span in spans.as_py() or []:
                    if span["start"] > at or not stretches:
                        kept.append(text[at:span["start"]])
                        stretches += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), stretches, kept))
            columns = list(zip(*out)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(by_doc, F.col("doc_id") == F.col("cut_id"), "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
