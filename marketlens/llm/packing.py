"""Packing of tokenised documents into training sequences of a fixed length.

Only lengths decide a packing, and there are at most ``capacity`` of them. So the
plan is made from the count of each length: a pattern is a list of lengths that fill
one sequence, used as often as the counts allow. However many documents there are,
the plan has a few thousand patterns and covers all of them at once.

A pattern is filled greedily, the longest piece that fits first. Then its smallest
piece is taken out again and replaced by two unpacked pieces, where two exist that
fill the larger gap more tightly.

Pieces get their places without meeting in one task: a piece is the n-th of its
length, where n comes from counts per length and cell, and cells are dealt by hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.tokens import TokenIds

CAPACITY = 2048
END_ID = 0
CELL_ROWS = 100_000


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids, each document followed by ``end_id``.

    Columns: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Only longer documents are
    cut, and then the first piece takes what full pieces leave. A NULL text is empty.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(batch.column(1).slice(at, 256).to_pylist(), at):
                    tokens = encoder.encode(text)
                    tokens.append(end_id)
                    lo, hi = 0, (len(tokens) - 1) % capacity + 1
                    while lo < len(tokens):
                        piece.append(-(-lo // capacity))
                        rows.append(row)
                        start.append(lo)
                        length.append(hi - lo)
                        ids.append(tokens[lo:hi].tobytes())
                        lo, hi = hi, hi + capacity
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def fill_patterns(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, so that all pieces are packed.

    ``counts[n]`` is the number of pieces of length n; the capacity is the last index.
    """
    left, capacity, patterns = counts.astype(np.int64).copy(), len(counts) - 1, []
    lengths = np.arange(capacity + 1)
    while left[1:].any():
        free, gap, filled = left.copy(), capacity, []
        while gap and (fits := np.flatnonzero(free[1:gap + 1])).size:
            n = int(fits[-1]) + 1
            take = min(int(free[n]), gap // n)
            filled += [n] * take
            free[n] -= take
            gap -= take * n
        if gap and filled:
            smallest = filled[-1]
            room = gap + smallest
            longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:room] > 0)
            second = longest[np.minimum(room - first, first)]
            again = (second == first) & (free[first] < 2)
            second[again] = longest[np.maximum(first[again] - 1, 0)]
            total = np.where(second > 0, first + second, 0)
            if total.size and total.max() > smallest:
                best = int(total.argmax())
                filled[-1:] = [int(first[best]), int(second[best])]
        uses = Counter(filled)
        times = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= k * times
        patterns.append((filled, times))
    return patterns


def _places(patterns: list[tuple[list[int], int]], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots by length: first number, first sequence and offset; and where each length's slots begin."""
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for filled, times in patterns:
        offset = 0
        for n in filled:
            slots.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(slots, np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return table, np.searchsorted(table[:, 0], np.arange(capacity + 2))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity`` ids.

    ``pieces`` has ``length`` from 1 to ``capacity``; other columns are carried along,
    so drop those that are large and not needed. Columns named like the two new ones
    are replaced. The pieces of a sequence follow one another from offset 0 without gaps.
    """

    pieces = pieces.drop("sequence_id", "offset")
    names = [f"c{i}" for i in range(len(pieces.columns))]
    length = names[pieces.columns.index("length")]
    plain = pieces.toDF(*names)
    # Keys are given once and stored: later steps agree on them even when tasks are repeated.
    plain = stored(plain.withColumn("row_key", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in plain.groupBy(length).count().collect():
        counts[n] = count
    patterns = fill_patterns(counts)
    slots = plain.sparkSession.sparkContext.broadcast(_places(patterns, capacity))

    cells = int(counts.sum()) // CELL_ROWS + 1
    # Only keys and lengths are numbered and placed; what else a piece carries, such as its ids, joins at the end.
    dealt = plain.select("row_key", length).withColumn("cell", F.pmod(F.xxhash64("row_key"), F.lit(cells)))
    before = Window.partitionBy(length).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(length, "cell").count().select(
        F.col(length).alias("of_length"), F.col("cell").alias("of_cell"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = dealt.withColumn("nth", F.row_number().over(Window.partitionBy(length, "cell").orderBy("row_key")) - 1)
    numbered = numbered.join(starts, (F.col(length) == F.col("of_length")) & (F.col("cell") == F.col("of_cell"))).select(
        "row_key", length, (F.col("nth") + F.col("before")).alias("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, begin = slots.value
        for batch in batches:
            n, nth = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            at = np.zeros(len(n), np.int64)
            for size in np.unique(n):
                here = n == size
                lo, hi = begin[size], begin[size + 1]
                at[here] = lo + np.searchsorted(table[lo:hi, 1], nth[here], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(table[at, 2] + nth - table[at, 1]), pa.array(table[at, 3])], names=["row_key", "sequence_id", "offset"])

    placed = numbered.mapInArrow(place, "row_key long, sequence_id long, offset long")
    return plain.join(placed, "row_key").select(*names, "sequence_id", "offset").toDF(*pieces.columns, "sequence_id", "offset")
