"""Language of whole texts by the nearest of several centroids per language.

A text is its letter trigrams (bytes, A-Z lower-cased, all else a blank) as a TF-IDF
vector of length 1. Spherical k-means finds ``CENTROIDS`` centroids per language; a
text gets the language of the centroid with the largest cosine. A text farther from
every centroid than anything like the training texts is rejected. Short texts share few
trigrams with any centroid, so their cosines are scaled up before that comparison.

Document frequencies are taken over all labelled texts. The centroids are fitted on
about ``SAMPLE`` different ones per language, picked by a hash of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.ngram_vectors import count_blocks, document_frequencies, gram_counts, unit_rows, weights

BITS = 12
CENTROIDS = 4
SAMPLE = 2_000
ROUNDS = 12
#: Cosines of texts with fewer distinct trigrams are scaled up to this number of them.
FULL_TRIGRAMS = 100
#: A text is rejected below ``REJECT_SHARE`` of the scaled cosine that all but ``LOW_SHARE`` of a language's training texts reach.
LOW_SHARE = 0.01
REJECT_SHARE = 0.5
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
ASCII_LETTER = re.compile("[A-Za-z]")


def letter_counts(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    return gram_counts(_LETTERS[data], limits, 3, BITS)


def letter_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return unit_rows(np.log1p(counts) * idf)


def scaled_cosines(cosine: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosines as if every text had ``FULL_TRIGRAMS`` distinct trigrams; they grow with the square root of that number."""
    return cosine * np.sqrt(FULL_TRIGRAMS / np.clip(np.count_nonzero(counts, axis=1), 1, FULL_TRIGRAMS))


@dataclass
class LanguageModel:
    """Centroids (rows of length 1), the language of each, the term weights and the least accepted scaled cosine."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floor: float


def _centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from spread-out starts."""
    chosen = [unit_rows(vectors.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[int((vectors @ np.array(chosen).T).max(axis=1).argmin())])
    centres = np.array(chosen)
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = unit_rows(np.array([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit(labelled: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either, a letter or a trigram don't count.

    Raises ``ValueError`` when no row is left.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where(
        "lang IS NOT NULL AND octet_length(text) >= 3 AND text RLIKE '\\\\p{L}'")
    idf = weights(document_frequencies(labelled, letter_counts, 1 << BITS))
    texts = labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n"))
    share = {r["lang"]: min(1.0, sample / r["n"]) for r in texts.collect()}
    if not share:
        raise ValueError("no labelled text to learn from")
    limit = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < limit * (1 << 20)).distinct()

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = lambda: (counts for _, _, counts in count_blocks(pa.array(rows["text"], pa.string()), letter_counts))
        found = _centroids(np.concatenate([letter_vectors(counts, idf) for counts in blocks()]), centroids)
        near = np.concatenate([scaled_cosines((letter_vectors(counts, idf) @ found.T).max(axis=1), counts) for counts in blocks()])
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.tolist() for c in found], "low": float(np.quantile(near, LOW_SHARE))})

    rows = sorted(picked.groupBy("lang").applyInPandas(learn, "lang string, centroid array<float>, low double").collect(), key=lambda r: (r["lang"], r["centroid"]))
    return LanguageModel([r["lang"] for r in rows], np.array([r["centroid"] for r in rows], np.float32), idf, REJECT_SHARE * min(r["low"] for r in rows))


def _has_letter(text: str) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` for every row of ``docs``.

    A NULL text, or one without a letter, is ``und`` with score 0 and rejected. Other
    rejected texts, such as those of less than three bytes, keep the nearest language. Only ``doc_id`` and ``text`` are read.
    """
    model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = SimpleNamespace(**model.value)
        languages = np.array([*m.languages, UNKNOWN], object)
        for batch in batches:
            best, score, scaled = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for lo, hi, counts in count_blocks(batch.column(1), letter_counts):
                cosine = letter_vectors(counts, m.idf) @ m.centroids.T
                best[lo:hi], score[lo:hi] = cosine.argmax(axis=1), cosine.max(axis=1)
                scaled[lo:hi] = scaled_cosines(score[lo:hi], counts)
            silent = np.array([not (t.is_valid and _has_letter(t.as_py())) for t in batch.column(1)], bool)
            best[silent], score[silent] = len(m.languages), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[best], pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(silent | (scaled < m.floor))],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
