"""Daily sessions, orders and conversion, kept up to date from two streams.

Sessions and orders arrive on separate streams, in any relative order: an
order may come before its session or long after it.  The session-fact rows
of a day are ``sessions + orders - converted sessions``: a session with k
orders gives ``max(1, k)`` rows.  Two built-in streaming queries keep the
parts:

* a stateless count of arriving sessions per day, published per
  micro-batch (each session arrives once, so the per-batch counts add up);
* a stream-stream inner join of sessions and orders on the session id,
  which keeps both sides in state and emits each (session, order) pair
  exactly once, whichever side arrives first.  There is no watermark on
  purpose: no row may be dropped as late.  Orders whose session never
  arrives are never emitted.

Both write through epoch-keyed sinks, and their progress lives in their
checkpoint folders, so a restart neither loses nor double-counts a batch.
The daily table is read by adding up the published parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcart.functions import day_start, pct
from clickcart.schemas import SHOP_ORDERS, WEBSITE_SESSIONS
from clickcart.streaming.sink import EpochSink, stream_session

SESSION_DAYS_SCHEMA = "session_date timestamp_ntz, sessions long"
MATCHES_SCHEMA = "website_session_id long, session_date timestamp_ntz, order_id long"


def session_days(sessions: DataFrame) -> DataFrame:
    """Sessions as (website_session_id, session_date)."""
    return sessions.select("website_session_id", day_start("created_at").alias("session_date"))


def matched_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """(session, day, order) for every order whose session exists."""
    return session_days(sessions).join(
        orders.select("website_session_id", "order_id"), "website_session_id")


def _start(df: DataFrame, publish, checkpoint: str, available_now: bool, interval: str,
           mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(publish).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def start_daily_conversion(spark: SparkSession, sessions_folder: str, orders_folder: str,
                           state_root: str, files_per_batch: int | None = 1,
                           available_now: bool = True, interval: str = "1 minute",
                           state_partitions: int | None = None) -> list[StreamingQuery]:
    streams = stream_session(spark, state_partitions)

    def stream(schema, folder):
        reader = streams.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    day_sink = EpochSink(f"{state_root}/session_days")
    match_sink = EpochSink(f"{state_root}/matches")

    def publish_days(df: DataFrame, epoch: int) -> None:
        day_sink.write(df.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions")), epoch)

    def publish_matches(df: DataFrame, epoch: int) -> None:
        match_sink.write(df.select("website_session_id", "session_date", "order_id"), epoch)

    days = _start(session_days(stream(WEBSITE_SESSIONS, sessions_folder)), publish_days,
                  f"{state_root}/checkpoint_days", available_now, interval)
    matches = _start(
        matched_orders(stream(WEBSITE_SESSIONS, sessions_folder), stream(SHOP_ORDERS, orders_folder)),
        publish_matches, f"{state_root}/checkpoint_matches", available_now, interval)
    return [days, matches]


def current_daily_conversion(spark: SparkSession, state_root: str) -> DataFrame:
    """Daily rows as of the latest published micro-batches."""
    days = EpochSink(f"{state_root}/session_days").read_all(spark, SESSION_DAYS_SCHEMA) \
        .groupBy("session_date").agg(F.sum("sessions").alias("_sessions"))
    matches = EpochSink(f"{state_root}/matches").read_all(spark, MATCHES_SCHEMA) \
        .groupBy("session_date").agg(F.count(F.lit(1)).alias("_orders"),
                                     F.count_distinct("website_session_id").alias("_converted"))
    zero = F.lit(0).cast("long")
    joined = days.join(matches, "session_date", "left")
    orders = F.coalesce("_orders", zero)
    rows = (F.col("_sessions") + orders - F.coalesce("_converted", zero)).cast("long")
    return joined.select(
        "session_date", rows.alias("sessions"), orders.cast("long").alias("orders"),
        pct(orders, rows).alias("conversion_rate_pct"),
    ).orderBy("session_date")


def run_daily_conversion(spark: SparkSession, sessions_folder: str, orders_folder: str,
                         state_root: str, files_per_batch: int | None = 1,
                         state_partitions: int | None = None) -> DataFrame:
    for query in start_daily_conversion(spark, sessions_folder, orders_folder, state_root,
                                        files_per_batch, state_partitions=state_partitions):
        query.awaitTermination()
    return current_daily_conversion(spark, state_root)
