"""Delivered-email streams: de-duplicated landing and running funnel state.

Rows arrive as Parquet files in a landing folder. Each job is a Structured
Streaming query with its own checkpoint, so a stop and restart resumes from
the last committed file offsets and neither loses nor double-counts rows.

Redelivered copies share an ``engagement_id``; a streaming de-duplication
keeps every id seen in state (no watermark, because late rows must never
be dropped), so the state store is switched to RocksDB, which keeps large
state on local disk instead of the executor heap.

Aggregates run in update mode. Each micro-batch's changed rows are written
to ``changes/batch_id=<n>`` of the stored result, overwriting that batch's
folder, so a retried batch is idempotent. The current result is the latest
change of each key, read with a partially aggregated ``max_by``. Every so
many batches the current state is written as ``snapshots/upto=<n>``, so a
read only combines the newest snapshot with the batches after it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import pct

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                 batch_bytes: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files below ``folder`` matching ``pattern``, oldest first.

    A batch takes files of up to ``batch_bytes`` together. Every batch costs a round of tasks that
    each report on their state, so many small files mustn't mean many batches.
    """
    schema = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).parquet(folder).schema
    return (spark.readStream.schema(schema)
                 .option("pathGlobFilter", pattern)
                 .option("recursiveFileLookup", True)
                 .option("maxBytesPerTrigger", batch_bytes)
                 .option("latestFirst", False)
                 .parquet(folder))


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def dedup_stream(events: DataFrame) -> DataFrame:
    """Streaming rows with each engagement_id kept once, however late its copy arrives."""
    return events.dropDuplicates(["engagement_id"])


def land_deduplicated(events: DataFrame, target: str, checkpoint: str) -> None:
    """Append first copies to the landed table at ``target``; runs until the source is drained."""
    _use_rocksdb(events.sparkSession)
    q = (dedup_stream(events).writeStream.format("parquet").outputMode("append")
         .option("path", target).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _batch_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Batch ids of the ``<prefix>=<id>`` sub-folders of ``folder`` (none if it does not exist)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix + "="))


def run_change_log(aggregated: DataFrame, target: str, checkpoint: str, keys: Sequence[str] = (),
                   values: Sequence[str] = (), compact_every: int = 50) -> None:
    """Run an update-mode aggregate, writing each batch's changed rows under ``target/changes``.

    When ``keys`` and ``values`` are given and more than ``compact_every``
    batches have landed since the last snapshot, the current state is written
    as a new snapshot so later reads skip the older batches.
    """
    spark = aggregated.sparkSession
    _use_rocksdb(spark)
    changes = os.path.join(target, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))

    q = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if values:
        snaps = _batch_ids(spark, os.path.join(target, "snapshots"), "upto")
        batches = _batch_ids(spark, changes, "batch_id")
        newer = [b for b in batches if not snaps or b > snaps[-1]]
        if len(newer) > compact_every:
            compact(spark, target, keys, values)


def compact(spark: SparkSession, target: str, keys: Sequence[str], values: Sequence[str]) -> None:
    """Write the current state as ``snapshots/upto=<last batch id>``; older folders are left as they are."""
    batches = _batch_ids(spark, os.path.join(target, "changes"), "batch_id")
    if not batches:
        return
    state = current_state(spark, target, keys, values)
    state.write.mode("overwrite").parquet(os.path.join(target, "snapshots", f"upto={batches[-1]}"))


def current_state(spark: SparkSession, target: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest change of every key: the newest snapshot plus the batches after it."""
    snaps = _batch_ids(spark, os.path.join(target, "snapshots"), "upto")
    log = spark.read.parquet(os.path.join(target, "changes"))
    if snaps:
        upto = snaps[-1]
        snap = spark.read.parquet(os.path.join(target, "snapshots", f"upto={upto}"))
        log = (log.filter(F.col("batch_id") > upto).select(*keys, *values, "batch_id")
               .unionByName(snap.select(*keys, *values, F.lit(upto).cast(log.schema["batch_id"].dataType)
                                        .alias("batch_id"))))
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id"))
    if keys:
        out = log.groupBy(*keys).agg(latest.alias("_v"))
    else:
        out = log.agg(latest.alias("_v"))
    return out.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


# --- the aggregates -----------------------------------------------------------

def _qualifying(e: DataFrame) -> Column:
    return ((F.col("opened") == 1) | (F.col("clicked") == 1)) & F.col("open_datetime").isNotNull()


def last_activity_updates(events: DataFrame) -> DataFrame:
    """Per subscriber: latest qualifying open time and the qualifying rows seen."""
    e = dedup_stream(events)
    return (e.filter(_qualifying(e)).groupBy("subscriber_id")
             .agg(F.max("open_datetime").alias("last_activity_at"), F.count(F.lit(1)).alias("qualifying_rows")))


def totals_updates(events: DataFrame) -> DataFrame:
    """Whole-list sent, opened and clicked counts."""
    return dedup_stream(events).groupBy().agg(
        F.count(F.lit(1)).alias("emails_sent"),
        F.coalesce(F.sum("opened"), F.lit(0)).cast("bigint").alias("total_opens"),
        F.coalesce(F.sum("clicked"), F.lit(0)).cast("bigint").alias("total_clicks"))


def send_funnel_updates(events: DataFrame) -> DataFrame:
    """Per send_id (NULL included): sent, opens, clicks and the latest open time."""
    return dedup_stream(events).groupBy("send_id").agg(
        F.count(F.lit(1)).alias("emails_sent"),
        F.sum("opened").cast("bigint").alias("opens"),
        F.sum("clicked").cast("bigint").alias("clicks"),
        F.max("open_datetime").alias("last_open_at"))


def daily_opener_updates(events: DataFrame) -> DataFrame:
    """Per (open date, subscriber): opens and clicks; distinct openers are counted when read."""
    e = dedup_stream(events)
    opens = e.filter((F.col("opened") == 1) & F.col("open_datetime").isNotNull())
    return opens.groupBy(F.to_date("open_datetime").alias("open_date"), "subscriber_id").agg(
        F.count(F.lit(1)).alias("opens"), F.sum(F.when(F.col("clicked") == 1, 1).otherwise(0)).alias("clicks"))


def totals_with_rates(totals: DataFrame) -> DataFrame:
    return totals.select("emails_sent", "total_opens", "total_clicks",
                         pct("total_opens", "emails_sent", 1).alias("open_rate_pct"),
                         pct("total_clicks", "emails_sent", 1).alias("click_rate_pct"),
                         pct("total_clicks", "total_opens", 1).alias("ctor_pct"))


def daily_from_openers(state: DataFrame) -> DataFrame:
    return state.groupBy("open_date").agg(F.sum("opens").cast("bigint").alias("opens"),
                                          F.sum("clicks").cast("bigint").alias("clicks"),
                                          F.count(F.lit(1)).alias("distinct_openers"))


# ---------------------------------------------------------------------------
# DuckDB statements for the final state of each stream.

_E = "e AS (SELECT * FROM mail_events QUALIFY row_number() OVER (PARTITION BY engagement_id) = 1)"

MAIL_EVENTS_STREAM_DEDUP_SQL = f"""WITH {_E}
SELECT engagement_id, send_id, subscriber_id, opened, clicked, open_datetime, click_datetime FROM e"""

SEND_FUNNEL_STREAM_SQL = f"""WITH {_E}
SELECT send_id, count(*) AS emails_sent, CAST(sum(opened) AS BIGINT) AS opens, CAST(sum(clicked) AS BIGINT) AS clicks,
       max(open_datetime) AS last_open_at FROM e GROUP BY send_id"""

DAILY_OPENS_STREAM_SQL = f"""WITH {_E}
SELECT CAST(open_datetime AS DATE) AS open_date, count(*) AS opens, count(*) FILTER (WHERE clicked = 1) AS clicks,
       count(DISTINCT subscriber_id) AS distinct_openers
FROM e WHERE opened = 1 AND open_datetime IS NOT NULL GROUP BY 1"""

SUBSCRIBER_LAST_ACTIVITY_STREAM_SQL = f"""WITH {_E}
SELECT subscriber_id, max(open_datetime) AS last_activity_at, count(*) AS qualifying_rows
FROM e WHERE (opened = 1 OR clicked = 1) AND open_datetime IS NOT NULL GROUP BY subscriber_id"""
