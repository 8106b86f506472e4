"""Packing of tokenised documents into training sequences of a fixed capacity.

Every task packs its own documents online with the sum-of-squares rule. It
keeps an array with the number of open sequences at each fill level, and puts
the next document where the sum of the squared counts becomes smallest. That
keeps many different levels available, so most documents later find one that
they fill exactly. No row is shuffled and no state is shared between tasks.

Defined results for odd input: a NULL text counts as empty and still gives its
end token; rows with a repeated or NULL id are packed as documents of their
own; an empty table gives no pieces; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialflow.llm.tokens import ByteBpe

# Open sequences a task may hold; beyond it they are merged by cutting pieces.
MAX_OPEN = 2048
ROWS_PER_BATCH = 1024


@dataclass
class Piece:
    """A run of one document's tokens that lies in one sequence."""
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc, self.start + at, self.ids[at:], self.doc_tokens))


@dataclass
class SumOfSquaresPacker:
    """Places pieces into open sequences and yields sequences as they fill up."""
    capacity: int
    levels: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(init=False, default_factory=dict)

    def __post_init__(self):
        self.levels = np.zeros(self.capacity + 1, dtype=np.int64)

    def best_level(self, size: int) -> int:
        """The fill level (0: a new sequence) whose use adds least to the sum
        of squared counts; the fullest one among equals."""
        target = self.levels[size:].copy()
        cost = 2 * target + 1
        cost[-1] = 0                                  # a full sequence leaves the array
        stay = self.levels[:self.capacity - size + 1]
        cost[1:] += 1 - 2 * stay[1:]
        cost[1:][stay[1:] == 0] = np.iinfo(np.int64).max
        return len(cost) - 1 - int(np.argmin(cost[::-1]))

    def add(self, doc, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Full windows of a long document go out as they are, the rest is placed."""
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield [Piece(doc, start, ids[start:start + self.capacity], len(ids))]
        if whole < len(ids):
            yield from self.place([Piece(doc, whole, ids[whole:], len(ids))], len(ids) - whole)
        if self.levels.sum() > MAX_OPEN:
            yield from self.merge()

    def place(self, pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
        level = self.best_level(size)
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.levels[level] -= 1
        sequence = sequence + pieces
        if level + size == self.capacity:
            yield sequence
        else:
            self.open.setdefault(level + size, []).append(sequence)
            self.levels[level + size] += 1

    def merge(self) -> Iterator[list[Piece]]:
        """Refill all open sequences end to end, cutting pieces at the
        boundaries; at most one sequence stays open."""
        pieces = [p for level in sorted(self.open, reverse=True)
                  for sequence in self.open[level] for p in sequence]
        self.open.clear()
        self.levels[:] = 0
        sequence, filled = [], 0
        for piece in pieces:
            while filled + len(piece.ids) >= self.capacity:
                head, piece = piece.cut(self.capacity - filled)
                yield [*sequence, head]
                sequence, filled = [], 0
            if len(piece.ids):
                sequence.append(piece)
                filled += len(piece.ids)
        if filled:
            self.open[filled] = [sequence]
            self.levels[filled] = 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close everything. The last tokens go into sequences whose lengths
        are powers of two, which need no padding."""
        yield from self.merge()
        rest = [p for sequences in self.open.values() for s in sequences for p in s]
        left = sum(len(p.ids) for p in rest)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                piece = rest.pop(0)
                if len(piece.ids) > room:
                    piece, tail = piece.cut(room)
                    rest.insert(0, tail)
                sequence.append(piece)
                room -= len(piece.ids)
            yield sequence


def piece_rows(sequences: Iterator[list[Piece]], first_id: int) -> Iterator[tuple]:
    for number, sequence in enumerate(sequences):
        offset = 0
        for p in sequence:
            yield (p.doc, p.start, len(p.ids), p.doc_tokens, first_id + number, offset,
                   p.ids.tobytes())
            offset += len(p.ids)


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary_path: str,
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) laid out in sequences.

    A document is its text's ids followed by ``end_id``. Returns per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence and ``ids``
    (little-endian unsigned 32-bit). ``vocabulary_path`` is read on the driver
    and sent to the tasks once, so executors need no copy of the file.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(vocabulary.value)
        packer = SumOfSquaresPacker(capacity)
        end = np.array([end_id], dtype="<u4")
        id_type = None

        def sequences():
            nonlocal id_type
            for batch in batches:
                id_type = batch.column(0).type
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "")
                    yield from packer.add(doc.as_py(), np.concatenate((ids, end)))
            yield from packer.finish()

        def as_batch(rows):
            columns = list(zip(*rows))
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        rows = []
        # Ids stay unique across tasks: the task's partition fills the high bits.
        for row in piece_rows(sequences(), TaskContext.get().partitionId() << 40):
            rows.append(row)
            if len(rows) == ROWS_PER_BATCH:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pack, f"doc_id {doc_type}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
