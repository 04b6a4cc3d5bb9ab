"""Bitmaps of hashes: of fixed size, whatever the number of hashes.

A task that holds the bitmap can leave out most rows that a later step has no use for,
before they are shuffled. Some other hashes share a slot with a marked one, so a hit is
no proof; the more hashes are marked, the more rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_slot(hashes: Column | np.ndarray, bits: int) -> Column | np.ndarray:
    """Place of 64-bit hashes in a bitmap of ``bits`` (a power of 2): their top bits."""
    shift = 64 - (bits.bit_length() - 1)
    if isinstance(hashes, np.ndarray):
        return hashes.view(np.uint64) >> np.uint64(shift)
    return F.shiftrightunsigned(hashes, shift)


def hash_bitmap(hashed: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bitmap of the slots of a column of hashes: ``bits`` / 8 bytes, however many there are."""
    slot = hash_slot(F.col(column), bits) + 1  # these functions number from 1
    parts = (
        hashed.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bytes"))
    )
    out = np.zeros(bits // 8, np.uint8)
    for row in parts.toLocalIterator():
        piece = np.frombuffer(bytes(row["bytes"]), np.uint8)
        at = (row["part"] - 1) * len(piece)
        out[at:at + len(piece)] = piece[:len(out) - at]
    return out


def marked(bitmap: np.ndarray, slot: np.ndarray) -> np.ndarray:
    """Whether each slot is set in the bitmap."""
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
