"""Structured Streaming query that scores scoring-service requests as they arrive.

Requests land as Parquet files in a folder (one row per request, the request-log schema).
The query loads each study's saved model once, scores every arriving row with
``score_all_requests`` (stateless: parse, validate, align, transform, format) and appends the
decisions, invalid requests included with their error, to a Parquet sink. The sink and its
checkpoint make delivery exactly-once: after a stop, a restart from the same checkpoint
resumes with the first unprocessed file, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from casewise.operators.scoring import score_all_requests
from casewise.plans.studies import STUDIES
from casewise.sources.models import load_model

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("study", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DECISION_COLUMNS = ["request_id", "study", "riesgo", "violencia", "probabilidad", "alerta",
                    "error"]


def load_study_models(model_root: str) -> dict[str, PipelineModel]:
    """Load every study's saved winner from ``model_root``; a missing one raises."""
    return {s.name: load_model(f"{model_root}/{s.model_folder}") for s in STUDIES}


def request_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                   schema: T.StructType = REQUEST_SCHEMA) -> DataFrame:
    """Arriving request files as a streaming DataFrame, oldest files first. By default a
    micro-batch takes one file for each task that can run at once, so that none sits idle."""
    if max_files_per_trigger is None:
        max_files_per_trigger = spark.sparkContext.defaultParallelism
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source_dir))


def start_scoring_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_location: str, models: dict[str, PipelineModel],
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the scoring query; decisions are appended to ``sink_dir`` with a checkpoint.

    With ``available_now`` the query drains the files present at start (in micro-batches of
    ``max_files_per_trigger`` files, see ``request_stream``) and stops; otherwise it runs continuously, triggered
    every ``processing_time``.
    """
    decisions = score_all_requests(request_stream(spark, source_dir, max_files_per_trigger),
                                   models).select(*DECISION_COLUMNS)
    writer = (decisions.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink_dir)


def drain(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_location: str,
          models: dict[str, PipelineModel], max_files_per_trigger: int | None = None) -> None:
    """Score every file that has arrived and stop.

    Calling it again with the same checkpoint processes only files that arrived since.
    """
    query = start_scoring_stream(spark, source_dir, sink_dir, checkpoint_location, models,
                                 available_now=True, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_decisions(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed decisions of a scoring sink (files of failed batches are ignored)."""
    return spark.read.parquet(sink_dir).select(*DECISION_COLUMNS)
