"""Groups of near-duplicate documents by the overlap of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of shingles
(``SHINGLE`` consecutive words, A-Z lower-cased) is at least ``SIMILARITY``. A group
is a connected component of links; its least id stays.

One hash function gives every shingle a value. A document's sketch is its ``SKETCH``
smallest values. The steps, each of which loses no link but for the sampling error
named below:

1. Documents with equal shingle sets are one class; its least id speaks for it.
2. Inverted lists over retained values. Linked documents share at least half of
   their retained values, so each class is listed only under its rarest ones, up to
   the point where two such lists must meet. A passage that a third of the corpus
   carries lists nobody who doesn't consist of it.
3. Members of a list are compared with a few pivots of the list that have lesser ids, by
   the estimate from the sketch of the union; the best pivot is then confirmed on the full
   sets. This joins large groups of copies without forming their pairs.
4. Pairs of a list that are still in different groups are estimated and confirmed
   likewise, so no link between groups is missed. Two exact bounds keep a copy that
   falls just short of the threshold from being paired with the thousands that it
   resembles. Shingles that only one of these documents has are in no common part. And
   each set has a bit map that holds, for every remainder of the hashes, whether an odd
   number of shingles has it: two sets differ in at least as many shingles as their
   maps do in bits.

The estimate and the shared half allow 4.5 standard errors of a sketch of 64 at the
threshold: of a million pairs exactly at 0.75, about four are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bitmaps import hash_bitmap, hash_slot, marked
from marketlens.llm.graphs import components, forest_roots
from marketlens.llm.tables import stored
from marketlens.llm.words import LOWER_CASED, find_words, run_hashes, sequence_hashes, text_pieces

SHINGLE = 5
SIMILARITY = 0.75
SKETCH = 64
PIVOTS = 3
ERRORS = 4.5
#: Longs in the bit map of a set.
MAP_LONGS = 8
#: Size of the bitmap that tells which documents need their full set.
FILTER_BITS = 1 << 25


def shingle_sets(column: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; fewer words than one shingle count as one."""
    for _, _, data, limits in text_pieces(column):
        words = find_words(data, limits, LOWER_CASED)
        hashes = words.hashes()
        grams = sequence_hashes(hashes, shingle)
        for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - start >= shingle:
                yield np.unique(grams[start:end - shingle + 1])
            else:
                yield run_hashes(hashes[start:end], np.zeros(1, np.int64), np.full(1, end - start)) if end > start else grams[:0]


def _lists(hashes: list[np.ndarray]) -> pa.ListArray:
    limits = np.cumsum([0, *map(len, hashes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)))


def _sketches(shingle: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, parts = [], [], []
            for values in shingle_sets(batch.column(1), shingle):
                counts.append(len(values))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                parts.append(values[:size].copy())  # a view would keep the whole set
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), _lists(parts)],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return run


def _full_sets(shingle: int, size: int = SKETCH, wanted=None):
    """Whole sets with their bit maps and sketches; given a bitmap ``wanted``, only of rows whose third column it marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            batches = (b.filter(pa.array(marked(wanted.value, hash_slot(b.column(2).to_numpy(), FILTER_BITS)))) for b in batches)
        # Sets are larger than texts, so they leave in small batches.
        for batch in (whole.slice(at, 256) for whole in batches for at in range(0, whole.num_rows, 256)):
            sets = list(shingle_sets(batch.column(1), shingle))
            odd = [np.bincount((x % np.uint64(64 * MAP_LONGS)).astype(np.int64), minlength=64 * MAP_LONGS) & 1 for x in sets]
            maps = [np.packbits(x.astype(np.uint8)).view(np.int64).tolist() for x in odd]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(sets), pa.array(maps, pa.list_(pa.int64())), _lists([x[:size] for x in sets])],
                ["doc_id", "shingles", "map", "sketch"])

    return run


def _estimates(size: int):
    """Similarity of each pair by the ``size`` smallest values of the union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, room = [], []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                one, two = one.values.to_numpy().view(np.uint64), two.values.to_numpy().view(np.uint64)
                both = np.sort(np.concatenate([one, two]))
                twice = both[1:] == both[:-1]
                n = min(size, len(both) - int(twice.sum()))
                first = np.append(True, ~twice)
                last = both[np.flatnonzero(first)[n - 1]]
                found.append(int((twice & (both[1:] <= last)).sum()) / n)
                room.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.float64()), pa.array(room, pa.int64())], ["a", "b", "estimate", "n"])

    return run


def _rarest_values(sketches: DataFrame, size: int) -> DataFrame:
    """Each class under those of its retained values that a linked class must share: ``value``, ``doc_id``, ``n``."""
    values = sketches.select("doc_id", F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("listed")).where("listed > 1")
    sizes = sketches.select("doc_id", F.col("n_shingles").alias("n"), F.least("n_shingles", F.lit(size)).alias("size"))
    return (
        values.join(shared, "value").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("listed", "value"))).alias("values"))
        .join(sizes, "doc_id")
        .withColumn("spare", F.size("values") - F.ceil(F.col("size") / 2) + 1).where("spare > 0")
        .select("doc_id", "n", F.explode(F.slice("values", F.lit(1), F.col("spare").cast("int"))).alias("v"))
        .select(F.col("v.value").alias("value"), "doc_id", "n")
    )


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE,
                          sketch: int = SKETCH, pivots: int = PIVOTS) -> DataFrame:
    """Group of every document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``kept`` marks the document whose id is the least of its group. Texts that are
    NULL or hold no word have no shingles and are linked with nothing. Rows that
    repeat an id count as one document, by the least of their shingle sets, and give
    one row; rows without an id are left out. Other columns of ``docs`` are ignored.
    """
    percent = round(similarity * 100)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, set_key binary, sketch array<long>"
    all_docs = stored(texts.mapInArrow(_sketches(shingle, sketch), schema), "sketches")
    classes = stored(all_docs.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "shingle-classes")
    speakers = all_docs.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")
    lists = stored(_rarest_values(speakers, sketch), "value-lists")

    # Few documents are listed. The bitmap finds them, and hardly any other, where the texts are read, so no text is shuffled.
    key = F.xxhash64("doc_id").alias("key")
    listed = docs.sparkSession.sparkContext.broadcast(hash_bitmap(lists.select(key), "key", FILTER_BITS))
    full = stored(texts.select("doc_id", "text", key).mapInArrow(
        _full_sets(shingle, sketch, listed), "doc_id long, shingles array<long>, map array<long>, sketch array<long>"), "full-sets")
    maps, sets, retained = full.select("doc_id", "map"), full.select("doc_id", "shingles"), full.where("size(sketch) > 0").select("doc_id", "sketch")
    enough = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    floor = F.lit(similarity) - ERRORS * F.sqrt(F.lit(similarity * (1 - similarity)) / F.col("n"))

    def likely(pairs: DataFrame) -> DataFrame:
        both = (
            pairs.join(retained.toDF("a", "sketch_a"), "a").join(retained.toDF("b", "sketch_b"), "b")
            .select("a", "b", "sketch_a", "sketch_b")
        )
        return both.mapInArrow(_estimates(sketch), "a long, b long, estimate double, n long").where(F.col("estimate") >= floor)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        common = F.size(F.array_intersect("set_a", "set_b"))
        return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")

    pivot = (
        lists.groupBy("value", F.pmod(F.xxhash64("doc_id"), F.lit(pivots)).alias("part"))
        .agg(F.min(F.struct(F.col("doc_id").alias("a"), F.col("n").alias("m"))).alias("p")).select("value", "p.a", "p.m")
    )
    to_pivots = lists.join(pivot, "value").where((F.col("a") < F.col("doc_id")) & enough).select("a", F.col("doc_id").alias("b")).distinct()
    best = likely(to_pivots).groupBy("b").agg(F.max_by("a", F.struct("estimate", -F.col("a"))).alias("a"))
    # Every document points at no more than one other, of a lesser id, so the links are a forest.
    groups = forest_roots(confirmed(best.select("a", "b")).select(F.col("b").alias("node"), F.col("a").alias("parent")))

    placed = stored(
        lists.join(groups, F.col("doc_id") == F.col("node"), "left").select("value", "doc_id", "n", F.coalesce("root", "doc_id").alias("root")),
        "placed-lists")
    spread = placed.groupBy("value").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("value")
    apart = placed.join(spread, "value", "left_semi")
    # Half of a hash does here, as a collision only makes a shingle look shared.
    half = F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int"))
    own = (
        sets.join(apart.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode(half).alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")).where("holders = 1")
        .groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    values = apart.groupBy("doc_id").agg(F.collect_set("value").alias("values"))
    apart = stored(
        apart.join(own, "doc_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
        .where((F.col("n") - F.col("own")) * 100 >= F.col("n") * percent).join(values, "doc_id").join(maps, "doc_id"), "open-lists")
    other = apart.select("value", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "n", "root", "own", "values", "map")])
    # The common part is no larger than what either shares with anyone; the union also has what only they have.
    one, two = F.col("n") - F.col("own"), F.col("n_b") - F.col("own_b")
    possible = F.least(one, two) * 100 >= (F.greatest(one, two) + F.col("own") + F.col("own_b")) * percent
    differ = sum((F.bit_count(F.col("map")[i].bitwiseXOR(F.col("map_b")[i])) for i in range(MAP_LONGS)), F.lit(0))
    possible &= differ * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent)
    # A pair is taken from the first list that has both.
    first = F.array_min(F.array_intersect("values", "values_b")) == F.col("value")
    rest = apart.join(other, "value").where((F.col("doc_id") < F.col("doc_id_b")) & (F.col("root") != F.col("root_b")) & possible & first)
    rest = rest.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"))
    more = stored(confirmed(likely(rest).select("a", "b")), "more-links")
    rooted = classes.join(groups, F.col("first_id") == F.col("node"), "left").select("set_key", "first_id", F.coalesce("root", "first_id").alias("root"))
    if not more.isEmpty():
        # Only the groups' roots are joined further.
        root_of = lambda name: rooted.select(F.col("first_id").alias(name), F.col("root").alias(f"root_{name}"))
        between = more.join(root_of("a"), "a").join(root_of("b"), "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        merged = components(between).select(F.col("node").alias("root"), F.col("root").alias("least"))
        rooted = rooted.join(merged, "root", "left").withColumn("root", F.coalesce("least", "root"))
    rooted = rooted.select("set_key", "root")
    return (
        all_docs.join(rooted, "set_key", "left")
        .groupBy("doc_id").agg(F.min("n_shingles").alias("n_shingles"), F.min(F.coalesce("root", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
