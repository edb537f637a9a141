"""Packing of tokenised documents into training sequences of a fixed length.

The pieces of a corpus have at most `capacity` different lengths, so the
packing is decided on how many pieces there are of each length: first pairs
that provably dominate every other way to fill their sequence are fixed (the
Martello-Toth reduction), then the rest goes best-fit, longest first. Spark
counts the lengths, numbers the pieces of each length and places them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyscope.llm.batches import stored, texts
from supplyscope.llm.encoding import worker_encoder

#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 1_000_000


class _Plan:
    """Places for pieces, as runs: (length, first number, count, first sequence, offset)."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64)
        self.used = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def _fix_dominating_sets(plan: _Plan, capacity: int) -> None:
    """Fix sequences that some best packing is sure to contain.

    For a piece, the longest partner that fits dominates all other fillings if
    it fills the sequence exactly, or if no two pieces fit beside the first. A
    piece beside which nothing fits is a sequence of its own.
    """
    for length in range(capacity, 0, -1):
        while plan.left[length]:
            room = capacity - length
            plan.left[length] -= 1  # a partner of the same length is another piece
            partners = np.flatnonzero(plan.left[: room + 1])
            plan.left[length] += 1
            if not len(partners):
                count = int(plan.left[length])
                plan.place(length, count, plan.open(count), 0)
                break
            partner, shortest = int(partners[-1]), int(partners[0])
            if plan.left[shortest] - (shortest == length) > 1:
                second = shortest
            else:
                second = int(partners[1]) if len(partners) > 1 else capacity
            if partner != room and shortest + second <= room:
                break
            count = int(plan.left[length] // 2 if partner == length else min(plan.left[length], plan.left[partner]))
            first = plan.open(count)
            plan.place(length, count, first, 0)
            plan.place(partner, count, first, length)


def _best_fit(plan: _Plan, capacity: int) -> None:
    """Put each piece, longest first, where the least room is left over."""
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: runs of sequences
    for length in np.flatnonzero(plan.left)[::-1].tolist():
        room = length
        while plan.left[length] and room <= capacity:
            if not free[room]:
                room += 1
                continue
            first, count = free[room].pop()
            taken = min(count, int(plan.left[length]))
            if taken < count:
                free[room].append((first + taken, count - taken))
            plan.place(length, taken, first, capacity - room)
            free[room - length].append((first, taken))
            if room - length >= length:
                room -= length
        each = capacity // length
        for count, copies in ((int(plan.left[length]) // each, each), (1, int(plan.left[length]) % each)):
            if count and copies:
                first = plan.open(count)
                for k in range(copies):
                    plan.place(length, count, first, k * length)
                free[capacity - copies * length].append((first, count))


def plan_packing(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where to put counts[n] pieces of each length n, as runs of equal places.

    A row (length, number, count, sequence, offset) places the pieces `number`
    to `number + count - 1` of that length into as many sequences from
    `sequence` on, at `offset`.
    """
    plan = _Plan(counts)
    _fix_dominating_sets(plan, capacity)
    _best_fit(plan, capacity)
    return np.array(plan.runs, np.int64).reshape(-1, 5)


def _pieces(content, capacity: int, end_id: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(content.value), end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for doc, ids in enumerate(encoder.encode(texts(batch.column("text")))):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(crc),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return scan


def _place(plan):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        for batch in batches:
            length, number = np.asarray(batch.column("length")), np.asarray(batch.column("number"))
            run = runs[np.searchsorted(runs[:, 5], length << 48 | number, "right") - 1]
            names = [c for c in batch.schema.names if c != "number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(run[:, 3] + number - run[:, 1]), pa.array(run[:, 4])],
                names=[*names, "sequence_id", "offset"],
            )

    return scan


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pack all documents into few sequences of at most `capacity` tokens.

    `documents` has columns doc_id and text; others are ignored. `tokenizer` is
    the content of a tokenizer file; `end_id` ends every document. A document
    of more than `capacity` tokens is cut into full pieces, of which the first
    holds the remainder. Null texts count as empty: they are their end id.
    Returns for each piece doc_id, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), sequence_id and offset (its place there).
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(tokenizer)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(documents.select("doc_id", "text").mapInArrow(_pieces(content, capacity, end_id), schema), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row.length] = row["count"]  # at most one row for each length
    runs = plan_packing(counts, capacity)
    runs = np.column_stack([runs, runs[:, 0] << 48 | runs[:, 1]])
    plan = spark.sparkContext.broadcast(runs[np.argsort(runs[:, 5])])

    parts = int(counts.sum()) // NUMBERED_TOGETHER + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts * 16)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = pieces.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = pieces.withColumn("within", within).join(begins, ["length", "part"])
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("begin") + F.col("within")).alias("number")).mapInArrow(
        _place(plan), f"{schema}, sequence_id long, offset long"
    )
