"""Benchmark texts inside training documents, found through a positional inverted index.

An item's windows are its runs of ``window`` consecutive words (all of it, if shorter).
Matching every word of every document against them would be wasteful, so:

1. The words of test items are counted over all documents.
2. Each window is looked up by its two rarest words. The postings of just these words
   are stored: document, position, and the neighbours on both sides.
3. The two lists of a window are shifted by the words' offsets in the item and
   intersected. What is left is confirmed on the stored neighbours.

A posting's neighbours reach ``window`` - 1 words either way, so a confirmed match is
the full stretch that agrees with the item, and no text is read again. Everything is
DataFrame operations; hot words or passages mean more rows, never a larger group.

A document's end counts as a word of its own. Its posting holds the document's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = " "
BROADCAST_TERMS = 1_000_000  # about 100 MB


def _words(text: Column) -> Column:
    """Words as written; only their neighbours and matches are ever lower-cased."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _plain(word: Column) -> Column:
    return F.translate(word, UPPER, LOWER)


def _item_words(items: DataFrame) -> DataFrame:
    return (
        items.where("item_id IS NOT NULL").select("item_id", F.transform(_words(F.col("text")), _plain).alias("words"))
        .where("size(words) > 0").distinct().withColumn("item_key", F.xxhash64("item_id", "words"))
    )


def _occurrences(docs: DataFrame, terms: DataFrame, reach: int, broadcast_terms: int) -> DataFrame:
    """Every place in ``docs`` of the words in the stored table ``terms`` (``term``), with ``reach`` words either side.

    Up to ``broadcast_terms`` words are sent to the documents, and neighbours are cut out
    only for words found. More words meet the documents in a shuffle, and then each word
    takes just its neighbours along, never the whole text.
    """
    placed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words")).select(
        "doc_id", "text_key", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("at", "word"))
    before = F.reverse(F.slice("words", F.greatest(F.col("at") - reach, F.lit(0)) + 1, F.least(F.col("at"), F.lit(reach))))
    after = F.slice("words", F.col("at") + 2, reach)
    inside = F.col("word") != END
    around = ["doc_id", "text_key", "at", "word", F.when(inside, before).alias("before"), F.when(inside, after).alias("after")]
    # Numbers are found faster than words, and what only shares a number is sorted out.
    key = F.xxhash64(F.lower("word"))
    keyed = terms.withColumn("key", F.xxhash64(F.lower("term")))
    if terms.count() <= broadcast_terms:
        found = placed.join(F.broadcast(keyed), key == F.col("key")).where(_plain(F.col("word")) == F.col("term")).select("term", *around)
    else:
        found = placed.select(*around).join(keyed.hint("merge"), key == F.col("key")).where(_plain(F.col("word")) == F.col("term"))
    return found.select("term", "doc_id", "text_key", "at", "before", "after")


def index_pairs(items: DataFrame, docs: DataFrame, window: int = WINDOW, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """For every window its two rarest words: ``item_key``, their positions ``at_1``, ``at_2`` and ``term_1``, ``term_2``."""
    terms = stored(items.select(F.explode("words").alias("term")).distinct(), "test-terms")
    counts = _occurrences(docs, terms, window - 1, broadcast_terms).groupBy("term").count()
    placed = items.select("item_key", F.size("words").alias("n"), F.posexplode("words").alias("at", "term")).join(counts, "term", "left")
    last = F.greatest(F.col("n") - window, F.lit(0))
    first_window, last_window = F.greatest(F.col("at") - window + 1, F.lit(0)), F.least(F.col("at"), last)
    by_window = placed.withColumn("start", F.explode(F.sequence(first_window, last_window)))
    ranked = by_window.groupBy("item_key", "start").agg(
        F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "at", "term"))), 1, 2).alias("rare"))
    one, two = F.col("rare")[0], F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0])
    return ranked.select("item_key", one["at"].alias("at_1"), one["term"].alias("term_1"), two["at"].alias("at_2"), two["term"].alias("term_2")).distinct()


def build_postings(docs: DataFrame, pairs: DataFrame, window: int = WINDOW, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """Stored postings of the words in ``pairs`` and of each document's end.

    Columns: ``term``, ``doc_id``, ``text_key``, ``at``, and the neighbours ``before``
    (nearest first) and ``after``, which are as written.
    """
    spark = docs.sparkSession
    terms = pairs.select(F.col("term_1").alias("term")).union(pairs.select("term_2")).union(spark.range(1).select(F.lit(END))).distinct()
    return stored(_occurrences(docs, stored(terms, "index-terms"), window - 1, broadcast_terms), "postings")


def proximity_matches(postings: DataFrame, pairs: DataFrame, slack: int = 0) -> DataFrame:
    """Places where the two rarest words of a window stand as in the item, give or take ``slack`` words.

    Columns: ``item_key``, ``doc_id``, ``text_key``, the postings of the rarest word
    (``at``, ``before``, ``after``), its position ``at_1`` in the item, and ``drift``.
    """
    one = postings.join(pairs, F.col("term") == F.col("term_1")).select(
        "item_key", "at_1", "at_2", "doc_id", "text_key", "at", "before", "after", (F.col("at") - F.col("at_1")).alias("shift"))
    two = postings.join(pairs, F.col("term") == F.col("term_2")).select(
        "item_key", "at_1", "at_2", "doc_id", "text_key", (F.col("at") - F.col("at_2")).alias("other"))
    # A shift may differ by up to ``slack``: the second list is entered under each shift it supports.
    two = two.withColumn("shift", F.explode(F.sequence(F.col("other") - slack, F.col("other") + slack)))
    near = two.groupBy("item_key", "at_1", "at_2", "doc_id", "text_key", "shift").agg(F.min(F.abs(F.col("other") - F.col("shift"))).alias("drift"))
    return one.join(near, ["item_key", "at_1", "at_2", "doc_id", "text_key", "shift"]).drop("at_2", "shift")


def phrase_matches(postings: DataFrame, pairs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of documents that equal at least a window of an item: ``doc_id``, ``text_key``, ``item_id``, ``start``, ``stop``."""
    sides = items.select("item_key", "item_id", "words")
    found = proximity_matches(postings, pairs).drop("drift").join(sides, "item_key")
    at = F.col("at_1")
    reach = window - 1
    item_before = F.reverse(F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach))))
    item_after = F.slice("words", at + 2, reach)

    def agreeing(mine: Column, theirs: Column) -> Column:
        differs = F.array_position(F.zip_with(mine, theirs, lambda a, b: a.eqNullSafe(b)), False)
        return F.when(differs > 0, differs - 1).otherwise(F.size(mine)).cast("int")

    spans = found.select("doc_id", "text_key", "item_id", "at", F.least(F.size("words"), F.lit(window)).alias("need"),
                         agreeing(F.transform("before", _plain), item_before).alias("left"), agreeing(F.transform("after", _plain), item_after).alias("right"))
    return spans.where(F.col("left") + F.col("right") + 1 >= F.col("need")).select(
        "doc_id", "text_key", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right") + 1).alias("stop")).distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, broadcast_terms: int = BROADCAST_TERMS) -> DataFrame:
    """Words of each document that a window of some item covers.

    Columns: ``doc_id``, ``text_key`` (hash of the text, as ids may repeat), ``n_words``,
    ``n_hit`` and ``item_ids``. Equal rows of ``docs`` give one row. NULL and empty texts
    have no words; rows without an id are left out, as are items without an id or word.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = stored(_item_words(items.select("item_id", "text")), "items")
    pairs = stored(index_pairs(items, docs, window, broadcast_terms), "index-pairs")
    postings = build_postings(docs, pairs, window, broadcast_terms)
    hits = (
        phrase_matches(postings.where(F.col("term") != END), pairs, items, window).groupBy("doc_id", "text_key")
        .agg(F.collect_set("item_id").alias("item_ids"), F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["stop"] - 1)))))
    ends = postings.where(F.col("term") == END).select("doc_id", "text_key", F.col("at").cast("long").alias("n_words")).distinct()
    none = F.array().cast(hits.schema["item_ids"].dataType)
    return ends.join(hits, ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", "n_words", F.when(F.col("spans").isNull(), 0).otherwise(covered).cast("long").alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
