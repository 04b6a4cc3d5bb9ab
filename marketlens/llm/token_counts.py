"""Token totals by source, language and tokenizer version, kept current by signed changes.

A store is a folder with two tables. ``ledger`` has signed rows per document: an
insert adds its count, a delete takes it away again, a revision does both. ``totals``
has the sums of each batch of changes by source, language and version; the totals are
the sum over batches, so no batch reads or rewrites earlier ones' texts.

A batch is a folder named for its id in both tables, the totals written last. A batch
whose totals are complete is never applied again. One that was cut short has no complete
totals; nothing reads its rows, and it is written anew.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tokens import TokenIds

KEYS = ["source", "lang", "tokenizer"]
LEDGER = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: bytes, tokenizer: str) -> DataFrame:
    """Columns of the ledger for every row of ``docs``; a NULL text has 0 tokens."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(vocabulary.value)
        for batch in batches:
            tokens = [len(encoder.encode(text.as_py())) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tokens, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text")
    counted = rows.mapInArrow(run, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("long").alias("documents"), "tokens")


def _complete_batches(spark: SparkSession, store: str) -> list[str]:
    """Ids of the batches whose totals were written to the end."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "totals", "batch=*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return [f.getPath().getParent().getName().removeprefix("batch=") for f in found or ()]


def _read(spark: SparkSession, store: str, table: str, schema: str, batches: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*[os.path.join(store, table, f"batch={b}") for b in batches])


def apply_batch(spark: SparkSession, store: str, batch: str, vocabulary: bytes, tokenizer: str,
                upserts: DataFrame | None = None, deletes: DataFrame | None = None) -> bool:
    """Apply one batch of changes and return whether it was new.

    ``upserts`` holds new documents and new versions of known ones (``doc_id``,
    ``text``, ``source``, ``lang``); ``deletes`` holds ids. Ids that are not in the
    ledger are no deletes. An id that repeats within ``upserts`` counts row by row;
    rows without an id are counted and can't be revised later.
    """
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError(f"a batch id has letters, digits, '_' and '-' only: {batch!r}")
    ledger, totals = (os.path.join(store, name, f"batch={batch}") for name in ("ledger", "totals"))
    complete = _complete_batches(spark, store)
    if batch in complete:
        return False
    changed = [x.select(F.col("doc_id").cast("long").alias("doc_id")) for x in (upserts, deletes) if x is not None]
    parts = [count_tokens(upserts, vocabulary, tokenizer)] if upserts is not None else []
    if complete and changed:
        ids = changed[0] if len(changed) == 1 else changed[0].union(changed[1])
        standing = _read(spark, store, "ledger", LEDGER, complete).join(ids.distinct(), "doc_id", "left_semi").groupBy("doc_id", *KEYS).agg(
            (-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).where("documents != 0")
        parts.append(standing)
    signed = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else spark.createDataFrame([], LEDGER)
    signed.write.mode("overwrite").parquet(ledger)
    spark.read.schema(LEDGER).parquet(ledger).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.mode("overwrite").parquet(totals)
    return True


def apply_changes(spark: SparkSession, store: str, batch: str, vocabulary: bytes, tokenizer: str, changes: DataFrame) -> bool:
    """Apply a log of changes as one batch and return whether it was new.

    ``changes`` has ``change_id``, which rises with time, ``doc_id``, ``change`` (``delete``, or
    anything else for a new text), ``text``, ``source`` and ``lang``. Of a document's changes only
    the last one counts, and copies of a change count once. A revision of an unknown document
    adds it. Rows without an id of either kind are left out.
    """
    last = changes.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("change_id").alias("change_id"))
    current = changes.join(last, ["doc_id", "change_id"], "left_semi").dropDuplicates(["change_id"])
    gone = F.col("change") == "delete"
    return apply_batch(spark, store, batch, vocabulary, tokenizer, upserts=current.where(~gone), deletes=current.where(gone))


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all batches; empty groups are left out."""
    complete = _complete_batches(spark, store)
    if not complete:
        return spark.createDataFrame([], TOTALS)
    return (
        _read(spark, store, "totals", TOTALS, complete)
        .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
    )
