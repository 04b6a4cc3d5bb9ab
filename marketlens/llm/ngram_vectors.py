"""Hashed byte n-gram counts of whole texts and their TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import text_pieces

ROWS = 256
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)

#: Turns the bytes and limits of up to ``ROWS`` texts into a matrix of term counts.
Counter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def gram_counts(data: np.ndarray, limits: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Counts of the hashed runs of ``size`` bytes within each text: texts x 2^bits."""
    n, terms = len(limits) - 1, 1 << bits
    if len(data) < size:
        return np.zeros((n, terms), np.float32)
    wide = data.astype(np.uint32)
    last = len(data) - size + 1
    code = wide[:last] * FACTORS[0]
    for i in range(1, size):
        code += wide[i:last + i] * FACTORS[i]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    text = np.repeat(np.arange(n, dtype=np.int64), np.diff(limits))[:last]
    inside = np.arange(last) + size <= limits[1:][text]
    return np.bincount((text[inside] << bits) + code[inside], minlength=n * terms).reshape(n, terms).astype(np.float32)


def count_blocks(column: pa.Array, count: Counter) -> Iterator[tuple[int, int, np.ndarray]]:
    """Term counts of the rows ``lo`` to ``hi``, for all rows of a column in turn."""
    for lo, hi, data, limits in text_pieces(column):
        for at in range(0, hi - lo, ROWS):
            part = limits[at:at + ROWS + 1]
            yield lo + at, lo + at + len(part) - 1, count(data[part[0]:part[-1]], part - part[0])


def document_frequencies(texts: DataFrame, count: Counter, terms: int) -> np.ndarray:
    """Number of texts that hold each term, with the number of texts at the end: ``terms`` + 1 sums.

    ``texts`` has the column ``text``. Every task adds up its own texts first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(terms + 1, np.int64)
        for batch in batches:
            for _, _, counts in count_blocks(batch.column(0), count):
                sums[:-1] += np.count_nonzero(counts, axis=0)
                sums[-1] += len(counts)
        term = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(sums[term])], ["term", "n"])

    out = np.zeros(terms + 1)
    for term, n in texts.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def weights(frequencies: np.ndarray) -> np.ndarray:
    """Inverse document frequencies, smoothed."""
    return (np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1).astype(np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length > 0, length, 1)
