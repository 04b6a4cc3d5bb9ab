"""Quality of whole texts by the votes of similar labelled texts.

A text is its byte trigrams and the five-character outline of its form (letter case,
digits, marks and blanks; a word said again at once is marked), each a TF-IDF vector
of length 1. The leading directions of about ``SAMPLE`` different labelled texts turn it into a
latent vector of ``DIMS`` numbers. Copies of a text count once, with the mean of their
labels. The labelled vectors are broadcast; their size is
bounded by these two parameters. Every text is compared with all of them, a block at a
time, and the ``NEIGHBOURS`` nearest vote with their cosine to the power ``SHARPNESS``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.ngram_vectors import count_blocks, document_frequencies, gram_counts, unit_rows, weights
from marketlens.llm.tables import stored
from marketlens.llm.words import LOWER_CASED, find_words

BITS = 11
SAMPLE = 6_000
DIMS = 64
NEIGHBOURS = 25
SHARPNESS = 4

_FORM = np.arange(256, dtype=np.uint8)
_FORM[97:123] = _FORM[128:] = ord("a")
_FORM[65:91] = ord("A")
_FORM[48:58] = ord("0")
_FORM[9:14] = 32


def form_counts(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Counts of trigrams and, beside them, of outlines."""
    outline = _FORM[data]
    words = find_words(data, limits, LOWER_CASED)
    hashes = words.hashes()
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    outline[words.starts[again]] = 1
    return np.hstack([gram_counts(data, limits, 3, BITS), gram_counts(outline, limits, 5, BITS)])


def form_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    half = weighted.shape[1] // 2
    return np.hstack([unit_rows(weighted[:, :half]), unit_rows(weighted[:, half:])])


@dataclass
class QualityModel:
    """Term weights, latent directions, and the labelled vectors with their labels."""

    idf: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _directions(matrix: np.ndarray, dims: int) -> np.ndarray:
    """Leading right singular vectors by randomised subspace iteration."""
    rng = np.random.default_rng(7)
    basis = rng.standard_normal((matrix.shape[1], min(dims + 16, *matrix.shape))).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    _, _, rows = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ rows[:dims].T).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, dims: int = DIMS) -> QualityModel:
    """Learn from the ``text`` of ``docs`` and the ``label`` (0 or 1) that ``labels`` has for its ``doc_id``.

    The sample is drawn from hashes of the labelled texts, so only the texts in it are moved.
    Document frequencies come from all of ``docs``. Rows without a text or a label don't
    count. Raises ``ValueError`` when none is left.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).where("label IN (0, 1)")
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"), "text")
    keys = stored(texts.select("doc_id", "key").join(known, "doc_id").groupBy("key").agg(F.avg("label").alias("label")), "labelled-texts")
    idf = weights(document_frequencies(docs, form_counts, 2 << BITS))
    total = keys.count()
    if not total:
        raise ValueError("no labelled text to learn from")
    picked = keys.where(F.pmod("key", F.lit(1 << 20)) < min(1.0, sample / total) * (1 << 20))
    # The sample is bounded by ``sample``, which makes it small enough for every task.
    picked = texts.join(F.broadcast(picked), "key").groupBy("key").agg(F.min("text").alias("text"), F.first("label").alias("label"))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        matrix = np.concatenate([form_vectors(c, idf) for _, _, c in count_blocks(pa.array(rows["text"], pa.string()), form_counts)])
        directions = _directions(matrix, dims)
        vectors = unit_rows(matrix @ directions).astype(np.float32)
        return pd.DataFrame({"directions": [directions.tobytes()], "vectors": [vectors.tobytes()], "labels": [rows["label"].to_numpy(np.float32).tobytes()]})

    row = picked.groupBy().applyInPandas(learn, "directions binary, vectors binary, labels binary").first()
    if row is None:
        raise ValueError("no labelled text in the sample")
    directions = np.frombuffer(row["directions"], np.float32).reshape(len(idf), -1)
    return QualityModel(idf, directions, np.frombuffer(row["vectors"], np.float32).reshape(-1, directions.shape[1]), np.frombuffer(row["labels"], np.float32))


def votes(vectors: np.ndarray, model: QualityModel, neighbours: int) -> np.ndarray:
    """Share of the neighbours' weight that is for label 1; the labels' mean where nothing is similar."""
    cosine = vectors @ model.vectors.T
    k = min(neighbours, cosine.shape[1])
    near = np.argpartition(cosine, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** SHARPNESS
    total = weight.sum(axis=1)
    return np.where(total > 0, (weight * model.labels[near]).sum(axis=1) / np.where(total > 0, total, 1), model.labels.mean())


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for label 1) for every row; only ``doc_id`` and ``text`` are read.

    NULL and empty texts resemble nothing and get the mean of the labels.
    """
    model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = SimpleNamespace(**model.value)
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for lo, hi, counts in count_blocks(batch.column(1), form_counts):
                score[lo:hi] = votes(unit_rows(form_vectors(counts, m.idf) @ m.directions), m, neighbours)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.clip(score, 0, 1))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
