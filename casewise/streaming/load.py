"""Running counts of requests and rejections per hour and study, while requests arrive.

The query remembers every request id, as copies may be redelivered however late, and one count for
each hour and study. Each micro-batch appends the counts that it changed, with its number. The
current count of an hour is the one of its last batch. A batch that is repeated after a failure
writes the same counts again, so a stop and restart changes nothing.

The ids make the state grow with the log: 8 bytes each and some overhead, spread over the shuffle
partitions of the first start. The query keeps them on disk with Spark's RocksDB provider, so that
executors don't need memory for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewise.operators.scoring import BAD_FIELDS
from casewise.plans.scoring import validate_requests_frame
from casewise.streaming.scoring import request_stream

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS_SCHEMA = "study string, hour_start timestamp, requests bigint, rejected bigint, batch bigint"


def utc_hour(moment: str) -> Column:
    """The start of the UTC hour that holds a timestamp, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def count_by_hour(requests: DataFrame) -> DataFrame:
    """Per ``study`` and ``hour_start``: distinct ``requests`` by ``request_id``, and how many of
    them are ``rejected`` as invalid. Works on a table and on a stream."""
    checked = validate_requests_frame(requests.select("request_id", "study", "received_at", "body"))
    short = checked.select("request_id", "study", utc_hour("received_at").alias("hour_start"),
                           F.col(BAD_FIELDS).isNotNull().alias("bad"))
    return short.dropDuplicates(["request_id"]).groupBy("study", "hour_start").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("bad").alias("rejected"))


def start_load_stream(spark: SparkSession, source_dir: str, counts_dir: str,
                      checkpoint_location: str, available_now: bool = True,
                      max_files_per_trigger: int = 1000,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Start counting the request files that arrive in ``source_dir``. With ``available_now`` the
    query stops after the files present at start; otherwise it looks for new ones every
    ``processing_time``."""
    def write(counts: DataFrame, batch: int) -> None:
        counts.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(
            counts_dir)

    writer = (count_by_hour(request_stream(spark, source_dir, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_location))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    # A query copies the session's settings when it starts; the session keeps its own.
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.trigger(**trigger).start()
    finally:
        spark.conf.set(_PROVIDER, before)


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The current counts per study and hour."""
    written = spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir)
    return written.groupBy("study", "hour_start").agg(
        F.max_by(F.struct("requests", "rejected"), "batch").alias("last")).select(
        "study", "hour_start", "last.requests", "last.rejected")
