"""Funnel reach per step, kept up to date while pageviews arrive as a stream.

Each micro-batch is reduced to the highest step of each of its sessions before
any row is moved, so a session with very many pageviews costs no more than
others, and these top steps are published under the batch's id.  The reach is
counted from the highest of each session's published top steps.  That holds in
whatever order and however late pageviews arrive, and for repeated ones, so no
row is ever dropped as late and the stream keeps no state of its own.  Progress
lives in the checkpoint folder: a restarted query neither loses nor
double-counts a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcart.functions import clean_tag
from clickcart.operators.funnel import funnel_lookup, reach_from_tops, session_top_steps
from clickcart.schemas import WEBSITE_PAGEVIEWS
from clickcart.streaming.sink import EpochSink

TOPS_SCHEMA = "website_session_id long, top_step int"


def start_funnel_reach(spark: SparkSession, source_folder: str, funnel_steps: DataFrame,
                       state_root: str, files_per_batch: int | None = 1,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``source_folder``."""
    lookup = funnel_lookup(funnel_steps)
    sink = EpochSink(f"{state_root}/tops")

    def publish(pageviews: DataFrame, epoch: int) -> None:
        sink.write(session_top_steps(pageviews, lookup), epoch)

    reader = spark.readStream.schema(WEBSITE_PAGEVIEWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source_folder)
        .select("website_session_id", clean_tag("pageview_url").alias("pageview_url"))
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{state_root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_funnel(spark: SparkSession, state_root: str, funnel_steps: DataFrame) -> DataFrame:
    """The funnel as of the latest published micro-batch."""
    published = EpochSink(f"{state_root}/tops").read_all(spark, TOPS_SCHEMA)
    tops = published.groupBy("website_session_id").agg(F.max("top_step").alias("top_step"))
    return reach_from_tops(tops, funnel_steps).orderBy("step_number")


def run_funnel_reach(spark: SparkSession, source_folder: str, funnel_steps: DataFrame,
                     state_root: str, files_per_batch: int | None = 1) -> DataFrame:
    """Process every file available now, then return the current funnel."""
    start_funnel_reach(spark, source_folder, funnel_steps, state_root, files_per_batch).awaitTermination()
    return current_funnel(spark, state_root, funnel_steps)
