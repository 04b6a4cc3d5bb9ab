"""From raw documents to packed training sequences, as stages that each store their result.

Every stage takes the documents that the one before it kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language
from marketlens.llm.contamination import contamination
from marketlens.llm.near_duplicates import near_duplicate_groups
from marketlens.llm.packing import pack, token_pieces
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.tables import new_folder, read_table
from marketlens.llm.tokens import vocabulary_file

#: A document is contaminated from this share of its words on.
CONTAMINATED_ONE_IN = 20


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble none of the labelled languages; correct ``lang`` to what the text is in.

    Raises ``ValueError`` when there are documents but none has both a language and a text to learn from.
    """
    if docs.isEmpty():
        return docs
    found = language.identify(docs, language.fit(docs)).where("NOT rejected").select("doc_id", "lang_pred").dropDuplicates(["doc_id"])
    return docs.join(found, "doc_id").withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of each group of near duplicates, and of repeated rows one."""
    kept = docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    # Hardly any id repeats, so only texts whose id does are compared.
    again = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out long passages that an earlier document holds; documents with nothing left go."""
    left = remove_repeats(docs).where("n_words > n_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark texts are a twentieth or more."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark"))
    bad = found.where((F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("n_words"))).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of 2048 tokens."""
    return pack(token_pieces(docs, vocabulary_file()))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", passages_once),
    ("benchmarks", free_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return what the last one stored."""
    docs, folder = read_table(spark, data_dir, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
