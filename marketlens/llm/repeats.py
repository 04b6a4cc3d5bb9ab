"""Removal of long passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. Words covered by a
window whose words also start in a document with a smaller id are removed;
windows are judged on the texts as given, not on what is left of them.

Each window has a minimiser: the smallest hash among its runs of ``gram`` words.
Equal windows have equal minimisers, so consecutive windows that share one travel
as a single packed string of words to the bucket of that minimiser, where sorting
brings equal windows together. Three things keep this small and even:

* A first pass counts documents per minimiser. Only minimisers of two or more
  documents can hold a repeated window; a bitmap of fixed size tells the second
  pass which strings to send. A wrong hit of the bitmap costs a string, never a
  result.
* A minimiser with more than ``bucket_rows`` strings, as of a notice that a third
  of the corpus carries, has no bucket. Its windows go out one by one as hashes,
  and the smallest id per window is found by an ordinary aggregate. A second bitmap
  marks these minimisers; one that shares a slot with them merely goes the same way.
* The buckets of a task are read in sorted order, a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.bitmaps import hash_bitmap, hash_slot, marked
from marketlens.llm.tables import stored
from marketlens.llm.words import (
    AS_WRITTEN,
    SECOND_BASE,
    find_words,
    mix,
    sequence_hashes,
    sliding_minimum,
    text_pieces,
)

WINDOW = 50
GRAM = 10
FILTER_BITS = 1 << 26
BUCKET_ROWS = 4000
BUCKET_BYTES = 2 << 20
ROWS = 512

PACKED = "minimiser long, doc_id long, text_key long, start long, words binary, window_a long, window_b long"
RANGES = "doc_id long, text_key long, start long, stop long"


def _packed_runs(words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, text, first window and one past the last window of each run of windows."""
    least = sliding_minimum(sequence_hashes(words.hashes(), gram), window - gram + 1)
    n_windows = np.maximum(np.diff(words.first) - window + 1, 0)
    text = np.repeat(np.arange(len(n_windows)), n_windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows) + words.first[:-1][text]
    key = least[at] if len(at) else np.zeros(0, np.uint64)
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    lo = np.flatnonzero(new)
    hi = np.append(lo[1:], len(at))
    return key[lo].view(np.int64), text[lo], at[lo], at[lo] + (hi - lo)


def _minimisers(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for lo, hi, data, limits in text_pieces(batch.column(2)):
                key, text, _, _ = _packed_runs(find_words(data, limits, AS_WRITTEN), window, gram)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[lo:hi][text])], ["minimiser", "doc_id"])

    return run


def _packed(window: int, gram: int, bits: int, bitmap, crowded):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, alone = bitmap.value, crowded.value
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for lo, hi, data, limits in text_pieces(batch.column(2)):
                words = find_words(data, limits, AS_WRITTEN)
                key, text, start, stop = _packed_runs(words, window, gram)
                slot = hash_slot(key, bits)
                keep = marked(sent, slot)
                key, text, start, stop, slot = (x[keep] for x in (key, text, start, stop, slot))
                hot = marked(alone, slot)
                cold = ~hot
                strings = [data[a:b].tobytes() for a, b in zip(words.starts[start[cold]], words.ends[stop[cold] + window - 2], strict=True)]
                begin = words.first[text]
                none = pa.nulls(len(strings), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[cold]), pa.array(ids[lo:hi][text[cold]]), pa.array(keys[lo:hi][text[cold]]),
                     pa.array(start[cold] - begin[cold]), pa.array(strings, pa.binary()), none, none],
                    ["minimiser", "doc_id", "text_key", "start", "words", "window_a", "window_b"])
                if hot.any():
                    n = (stop - start)[hot]
                    text = np.repeat(text[hot], n)
                    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[hot], n)
                    one = sequence_hashes(words.hashes(), window)[at].view(np.int64)
                    two = sequence_hashes(words.hashes(SECOND_BASE), window, SECOND_BASE)[at].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(key[hot], n)), pa.array(ids[lo:hi][text]), pa.array(keys[lo:hi][text]),
                         pa.array(at - words.first[text]), pa.nulls(len(at), pa.binary()), pa.array(one), pa.array(two)],
                        ["minimiser", "doc_id", "text_key", "start", "words", "window_a", "window_b"])

    return run


def _repeated(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges of the windows in these packed strings that a smaller id also holds."""
    ids, keys, starts = (rows.column(i).to_numpy() for i in (1, 2, 3))
    strings = rows.column(4).combine_chunks()
    found = []
    for lo, _, data, limits in text_pieces(strings):
        words = find_words(data, limits, AS_WRITTEN)
        n = np.diff(words.first) - window + 1
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = words.first[row] + offset
        found.append((sequence_hashes(words.hashes(), window)[at],
                      sequence_hashes(words.hashes(SECOND_BASE), window, SECOND_BASE)[at], row + lo, offset))
    one, two, row, offset = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids[row], mix(two) ^ one))
    a, b, who = one[order], two[order], ids[row][order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    owner = who[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    hit = np.zeros(len(order), bool)
    hit[order] = who != owner
    row, offset = row[hit], offset[hit]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
    lo = np.flatnonzero(first)
    hi = np.append(lo[1:], len(row)) - 1
    hi = hi[:len(lo)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[lo]]), pa.array(keys[row[lo]]), pa.array(starts[row[lo]] + offset[lo]),
         pa.array(starts[row[lo]] + offset[hi] + window)], ["doc_id", "text_key", "start", "stop"])


def _count_buckets(window: int):
    """Over rows sorted by minimiser: gather whole buckets up to a size, then sort their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BUCKET_BYTES:
                table = pa.Table.from_batches(held)
                key = table.column(0).to_numpy()
                whole = int(np.searchsorted(key, key[-1]))
                if whole:
                    yield _repeated(table.slice(0, whole), window)
                    held = table.slice(whole).combine_chunks().to_batches()
                    size = sum(x.nbytes for x in held)
        if held:
            yield _repeated(pa.Table.from_batches(held), window)

    return run


def repeated_ranges(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, filter_bits: int = FILTER_BITS,
                    bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Word ranges ``[start, stop)`` of windows that also start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; the result also has ``text_key``, the hash
    of the text, as ids may repeat. Rows without an id or a text have no ranges.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    counts = (
        texts.mapInArrow(_minimisers(window, gram), "minimiser long, doc_id long")
        .groupBy("minimiser").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
        .where("least < most").select("minimiser", "n")
    )
    shared = stored(counts, "shared-minimisers")
    bitmap = spark.sparkContext.broadcast(hash_bitmap(shared, "minimiser", filter_bits))
    crowded = hash_bitmap(shared.where(F.col("n") > bucket_rows), "minimiser", filter_bits)
    packed = texts.mapInArrow(_packed(window, gram, filter_bits, bitmap, spark.sparkContext.broadcast(crowded)), PACKED)
    if crowded.any():
        packed = stored(packed, "packed-windows")
    bucketed = packed.where("words IS NOT NULL").repartition("minimiser").sortWithinPartitions("minimiser")
    ranges = bucketed.mapInArrow(_count_buckets(window), RANGES)
    if crowded.any():
        single = packed.where("words IS NULL")
        owners = single.groupBy("window_a", "window_b").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("most")).where("owner < most")
        repeated = single.join(owners, ["window_a", "window_b"]).where("doc_id > owner")
        # Windows in a row differ from their rank by the same number, which makes them one range.
        in_text = Window.partitionBy("doc_id", "text_key").orderBy("start")
        ranges = ranges.unionByName(
            repeated.withColumn("row", F.col("start") - F.dense_rank().over(in_text)).groupBy("doc_id", "text_key", "row")
            .agg(F.min("start").alias("start"), (F.max("start") + window).alias("stop")).drop("row"))
    return ranges


def _without_ranges(text_at: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            texts, ranges = batch.column(text_at), batch.column(batch.num_columns - 1)
            n_words, n_removed, kept = [], [], []
            for text, spans in zip(texts.cast(pa.large_binary()), ranges, strict=True):
                text = text.as_py()
                words = text.split() if text is not None else []
                n_words.append(len(words))
                if spans.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        gone[span["start"]] += 1
                        gone[span["stop"]] -= 1
                    keep = np.cumsum(gone[:-1]) == 0
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                n_removed.append(n_words[-1] - len(words))
                kept.append(None if text is None else b" ".join(words) if n_removed[-1] else text)
            columns = batch.columns[:-1]
            columns[text_at] = pa.array(kept, pa.binary()).cast(pa.string())
            columns += [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, **options: int) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, plus ``n_words`` and ``n_removed``.

    A text that loses words is its remaining words joined by single spaces; any other
    text stays byte for byte. NULL texts stay NULL with 0 words. Rows with equal ids
    never remove each other's words. Columns named ``n_words`` or ``n_removed`` are
    replaced; all others are carried along.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.drop("n_words", "n_removed")
    spans = (
        repeated_ranges(docs, window, **options)
        .groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"))
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    doc_id, text = (F.col(names[docs.columns.index(c)]) for c in ("doc_id", "text"))
    joined = plain.join(spans, (doc_id == F.col("span_id")) & (F.xxhash64(text) == F.col("span_key")), "left").select(*names, "spans")
    out = T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, docs.schema, strict=True)]
                       + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_without_ranges(docs.columns.index("text"), to_arrow_schema(out)), out).toDF(*docs.columns, "n_words", "n_removed")
