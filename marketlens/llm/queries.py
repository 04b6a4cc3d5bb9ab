"""The operators of this package over the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language, quality, token_counts, warc
from marketlens.llm.contamination import contamination
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.packing import pack, token_pieces
from marketlens.llm.perspectives import render_perspectives
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.secrets import BASE_KINDS, find_secrets, listed
from marketlens.llm.tables import new_folder, read_table
from marketlens.llm.tokens import vocabulary_file
from marketlens.llm.top_k import top_k

GOOD_FROM = 0.3
QUERY_EVERY = 50
CAPTURED_AT = "2026-06-01T00:00:00Z"


def _fold(folds: int) -> Column:
    """Stable fold of a document, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that are labelled."""
    docs = read_table(spark, data_dir, "documents")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")
    model = language.fit(docs.where(_fold(3) != 1))
    return language.identify(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds, as a digest of the kept words."""
    left = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), vocabulary_file())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a store that takes all documents as its first batch."""
    store = new_folder(spark, "token-counts")
    token_counts.apply_batch(spark, store, "documents", vocabulary_file(), "byte_bpe_50k", upserts=read_table(spark, data_dir, "documents"))
    return token_counts.token_totals(spark, store)


def token_totals_of_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same totals for a collection whose documents come, change and go, a month of changes at a time."""
    store, changes = new_folder(spark, "token-counts"), read_table(spark, data_dir, "document_changes")
    month = F.date_format("change_date", "yyyy-MM")
    for row in changes.select(month.alias("month")).distinct().orderBy("month").collect():
        token_counts.apply_changes(spark, store, row["month"], vocabulary_file(), "byte_bpe_50k", changes.where(month == row["month"]))
    return token_counts.token_totals(spark, store)


def group_chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chat of several named people from each one's point of view; nobody gives instructions there."""
    chats = read_table(spark, data_dir, "group_chats")
    return render_perspectives(chats.select(F.col("chat_id").alias("conv_id"), "turn", F.col("speaker").alias("role"), "text"), instructions=None)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's point of view."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each document that comes from benchmark texts; a twentieth makes it contaminated."""
    docs = read_table(spark, data_dir, "documents")
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with the size and digest of each full payload."""
    path = new_folder(spark, "archives")
    warc.write_captures(read_table(spark, data_dir, "pages"), path, CAPTURED_AT)
    captures = warc.assemble(warc.read_records(spark, path))
    revisit = F.col("type") == "revisit"
    full = lambda name: F.when(revisit, F.col("original")[name]).otherwise(F.col("response")[name]).alias(name)
    return captures.select(
        F.get("metadata", F.lit(0))["page_id"].alias("page_id"), full("payload_bytes"), full("payload_digest"),
        F.col("type").alias("record_type"), F.when(revisit, F.col("original")["page_id"]).alias("refers_to"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document and the one that stays."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    if docs.isEmpty():
        return spark.createDataFrame([], "doc_id long, held_out boolean, score double, predicted int")
    scored = quality.score_quality(docs, quality.fit(docs, labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one, by exact inner product of scaled whole numbers."""
    vectors = read_table(spark, data_dir, "embeddings").where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    scaled = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(scaled, scaled.where(F.col("id") % QUERY_EVERY == 0), 5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those of known forms, and the places of all findings."""
    found = find_secrets(read_table(spark, data_dir, "documents"), vocabulary_file())
    kind = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    known = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(kind, BASE_KINDS), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
