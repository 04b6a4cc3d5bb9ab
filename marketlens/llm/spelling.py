"""Spelling variants: words one edit apart, found by walking a trie of all words.

Every word starts at the root of the trie. A state is a word, how much of it is read, the
node reached and the edits made. Level by level, the states are joined with the edges
of the trie: an unedited state takes its own letter, or another one in its place (an
edit), or skips its letter (the other edit); an edited one can only take its own
letters. An edited state that ends at a word makes the two words neighbours.

A node is the text that leads to it, and an edge table is grouped from the words that
still share their beginning with another word, so it shrinks with every level. Two facts
keep the number of states down. An insertion is a deletion seen from the other word, and
of two words that differ in a letter only that with the lesser letter needs to walk. And
an edge has a small filter of how the words below it end, and the word if there is one.

Words that are still undecided after ``LEVELS`` letters are compared by hashes of what is
left without one letter, so a very long word doesn't need a level for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.graphs import forest_roots
from marketlens.llm.tables import stored
from marketlens.llm.words import BASE, LOWER_CASED, find_words, text_pieces

LEVELS = 32
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times as frequent a word must be to be the form of a neighbour.
FORM_TIMES = 2
#: Edges are broadcast up to this level. There are fewer than 90 letters, so at most 8,100 of them.
BROADCAST_LEVELS = 1

#: What each byte is in a word: A-Z in lower case, other letters as they are, 32 for the rest.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
#: First byte in UTF-8 of the letters from U+00C0 to U+00FF, and of no other character.
LATIN_LEAD = 0xC3

STATE = ["word", "n", "position", "edits", "node", "node_n"]


def letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 text with A-Z in lower case and a blank for every byte that isn't of a letter up to U+00FF."""
    out, lead = _LETTERS[data], np.flatnonzero(data == LATIN_LEAD)
    out[lead], out[lead + 1] = LATIN_LEAD, data[lead + 1]
    return out


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``text``; NULL texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, _, data, limits in text_pieces(batch.column(0)):
                letters = letters_only(data)
                found = find_words(letters, limits, LOWER_CASED)
                ends = np.cumsum(np.append(0, found.ends - found.starts))
                words = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters[letters != 32]))
                counts = words.value_counts()
                parts.append(pa.table([counts.field(0), counts.field(1)], names=["word", "n"]))
            if parts:
                total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).combine_chunks()
                yield from pa.table([total["word"].cast(pa.string()), total["n_sum"]], names=["word", "n"]).to_batches()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending_bit(start: int | str) -> str:
    """SQL for a long with one bit set, chosen by the letters of ``word`` from ``start`` on."""
    return f"shiftleft(1L, int(pmod(xxhash64(substring(word, {start})), 64)))"


def _next_level(states: DataFrame, level: int) -> DataFrame:
    """States after one more level of the trie, and the neighbours found on it (``near`` is not NULL)."""
    own = states.where("edits = 0")
    edges = own.groupBy(F.substring("word", 1, level + 1).alias("child")).agg(
        F.count("*").alias("words"), F.min(F.struct("word", "n")).alias("first"),
        F.max(F.expr(f"IF(length(word) = {level + 1}, n, NULL)")).alias("child_n"),
        F.expr(f"bit_or({ending_bit(level + 2)})").alias("endings"))
    if level <= BROADCAST_LEVELS:
        edges = F.broadcast(edges)

    letter = F.expr("substring(word, position + 1, 1)")
    # Of equal letters in a row only the last is skipped, as all give the same word.
    skipped = own.where(letter != F.expr("substring(word, position + 2, 1)")).withColumns({"position": F.col("position") + 1, "edits": F.lit(1)})
    last_skipped = skipped.where("position = length(word) AND node_n IS NOT NULL").select(*STATE, F.col("node").alias("near"), F.col("node_n").alias("near_n"))
    read = (
        states.union(skipped.select(*states.columns)).where("position < length(word)")
        .withColumn("child", F.concat("node", letter)).join(edges, "child"))
    replaced = own.join(edges, (F.expr(f"substring(child, 1, {level})") == F.col("node")) & (F.expr(f"substring(child, {level + 1}, 1)") > letter))
    moved = read.unionByName(replaced.withColumn("edits", F.lit(1))).select(
        "word", "n", (F.col("position") + 1).alias("position"), "edits", F.col("child").alias("node"), F.col("child_n").alias("node_n"), "words", "first", "endings")

    rest = F.expr("substring(word, position + 1)")
    ends = F.expr("position = length(word)")
    is_near = (F.col("edits") == 1) & F.when(ends, F.col("node_n").isNotNull()).otherwise(
        (F.col("words") == 1) & (F.col("first.word") == F.concat("node", rest)))
    open_ = ~ends & (F.col("words") > 1) & (
        (F.col("edits") == 0) | F.expr(f"endings & {ending_bit('position + 1')} != 0"))
    moved = moved.where(is_near | open_).select(
        *STATE, F.when(is_near, F.concat("node", rest)).alias("near"), F.when(is_near, F.when(ends, F.col("node_n")).otherwise(F.col("first.n"))).alias("near_n"))
    return moved.unionByName(last_skipped)


def _without_one_letter(start: int):
    """Hashes of each word without its letter at every place from ``start`` on, and of the whole word at place -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                powers = np.full(len(letters), BASE, np.uint64)
                powers[0] = 1
                sums = np.zeros(len(letters) + 1, np.uint64)
                np.cumsum(letters * np.multiply.accumulate(powers), out=sums[1:])
                back = np.uint64(pow(BASE, -1, 1 << 64))
                hashes = np.append(sums[start:-1] + (sums[-1] - sums[start + 1:]) * back, sums[-1])
                places = np.append(np.arange(start, len(letters)), -1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), key)), pa.array(places), pa.array(hashes.view(np.int64))], ["key", "place", "hash"])

    return run


def _long_neighbours(words: DataFrame, states: DataFrame, levels: int) -> DataFrame:
    """What the states that are left after all levels lead to."""
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    edited = states.where("edits = 1").select("word", "n", F.expr("concat(node, substring(word, position + 1))").alias("near")).join(other, "near")
    # Both words of a pair begin alike; one of them may end where the levels do.
    shared = states.where("edits = 0").select("node").distinct()
    long = stored(
        words.where(F.length("word") >= levels).withColumn("node", F.substring("word", 1, levels)).join(shared, "node", "left_semi")
        .select(F.xxhash64("word").alias("key"), "word", "n"), "long-words")
    cut = stored(long.select("key", "word").mapInArrow(_without_one_letter(levels), "key long, place long, hash long"), "long-word-hashes")
    match = cut.select(F.col("key").alias("near_key"), F.col("place").alias("near_place"), "hash")
    pairs = (
        cut.where("place >= 0").join(match, "hash").where("near_place = -1 OR near_place = place AND key < near_key")
        .groupBy("key", "near_key").agg(F.min(F.struct("place", "near_place")).alias("at"))
        .join(long, "key").join(long.select(F.col("key").alias("near_key"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_key"))
    without = lambda word, place: f"IF({place} < 0, {word}, concat(substring({word}, 1, int({place})), substring({word}, int({place}) + 2)))"
    same = F.expr(f"{without('word', 'at.place')} = {without('near', 'at.near_place')}")
    return edited.select("word", "n", "near", "near_n").unionByName(pairs.where(same).select("word", "n", "near", "near_n"))


def neighbours(words: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All pairs of different ``words`` (``word``, ``n``) that are one letter inserted, deleted or replaced apart.

    Columns ``word``, ``n``, ``near`` and ``near_n``; each pair comes in both directions.
    """
    states = words.select("word", "n", F.lit(0).alias("position"), F.lit(0).alias("edits"), F.lit("").alias("node"), F.lit(None).cast("long").alias("node_n"))
    found = []
    for level in range(levels):
        after = stored(_next_level(states, level), f"trie-level-{level}")
        found.append(after.where("near IS NOT NULL").select("word", "n", "near", "near_n"))
        states = after.where("near IS NULL").select(*STATE)
        if states.isEmpty():
            break
    else:
        found.append(_long_neighbours(words, states, levels))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, levels: int = LEVELS) -> DataFrame:
    """Every frequent enough word of ``text`` with the usual form that it is a variant of.

    Words are runs of Latin letters with A-Z in lower case. The form of a word is the most
    frequent word one edit away (ties: the first in code-point order), if that is at least
    ``FORM_TIMES`` as frequent. Columns: ``word``; ``form``, NULL if there is none; ``root``,
    the last form on the way from form to form, the word itself if it has none; ``n``;
    ``n_near``, the number of words one edit away; ``form_n``. Only ``text`` is read; NULL
    texts have no words, and repeated rows count as often as they come.
    """
    words = stored(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = neighbours(words, levels).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= FORM_TIMES * F.col("n")
    out = stored(
        words.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")

    # A form is at least twice as frequent, so the ways are short and end.
    roots = forest_roots(out.where("form IS NOT NULL").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    return out.join(roots.withColumnRenamed("node", "word"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
