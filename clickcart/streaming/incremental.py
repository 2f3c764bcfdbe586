"""Maintaining the session and order facts by merging batches of new rows.

Each batch is written by an attempt in a folder of its own,
``<root>/versions/<batch>-<attempt>``, and counts once ``<root>/commits``
names that attempt.  A commit can't be replaced, so of two attempts at one
batch, also overlapping ones, exactly one counts; a stopped attempt is ignored
and its batch is redone.

Nothing is rewritten.  An attempt holds its batch's own sessions, orders and
pageview summaries, and the fact rows of the keys that they change, all marked
with the batch.  Readers take a key's rows from the last batch that wrote any.
A session or order delivered again replaces what came before.  Pageviews are
summarised per session (first and last view, number of rows), so they are never
read again; repeated pageviews count, as they do in the session fact.

Once more than ``COMPACT_AFTER`` folders count, their current rows are written
together as one, and readers start from there.  So the files read for a batch
don't grow in number with the batches before it, nor do rows that have been
replaced stay among them.  Folders that no longer count are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.operators import marts, staging
from clickcart.sources import storage
from clickcart.session import new_run_id

FCT_SESSIONS_COLUMNS = [
    "website_session_id", "session_started_at", "user_id", "is_repeat_session", "utm_source",
    "utm_campaign", "utm_content", "device_type", "http_referer", "landing_page", "exit_page",
    "pageview_count", "order_id", "revenue_usd", "is_converted_session",
]


# The key by which the rows of each fact are replaced.
FACT_KEYS = {"fct_sessions": "website_session_id", "fct_orders": "order_id"}
# The key of the source rows that are kept for later batches.
SOURCE_KEYS = {"sessions": "website_session_id", "orders": "order_id"}
COMPACT_AFTER = 16


class VersionedState:
    """Tables kept as the rows that each applied batch has written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[tuple[int, str]]:
        """The folders that count, in order, each with its last batch: the
        latest compacted one, if any, and those of all later batches."""
        commits = f"{self.root}/commits"
        if not storage.exists(self.spark, commits):
            return []
        rows = self.spark.read.schema("batch int, attempt string, compacted boolean").csv(commits).collect()
        start = max((r.batch for r in rows if r.compacted), default=-1)
        return sorted((r.batch, f"{self.root}/versions/{r.attempt}") for r in rows
                      if r.batch > start or r.batch == start and r.compacted)

    def last_batch(self) -> int:
        done = self.committed()
        return done[-1][0] if done else -1

    def is_next(self, batch: int) -> bool:
        """Whether ``batch`` is still to be applied; batches come in order."""
        last = self.last_batch()
        if batch > last + 1:
            raise ValueError(f"batch {batch} follows {last}; batches must be applied in order")
        return batch > last

    def table(self, name: str) -> DataFrame:
        """The current rows of a fact."""
        folders = [f"{folder}/{name}" for _, folder in self.committed()]
        if not folders:
            raise FileNotFoundError(f"no committed version under {self.root}")
        rows = self.spark.read.parquet(*folders)
        key = FACT_KEYS[name]
        last = rows.groupBy(key).agg(F.max("batch").alias("batch"))
        return rows.join(last, [key, "batch"], "left_semi").drop("batch")

    def begin(self, batch: int) -> str:
        """A fresh, not yet visible folder for an attempt at ``batch``."""
        return f"{self.root}/versions/{batch:06d}-{new_run_id()}"

    def write(self, folder: str, name: str, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch's rows of one table and return them read back, so
        later tables of the same attempt build on the written rows."""
        df.withColumn("batch", F.lit(batch)).write.parquet(f"{folder}/{name}")
        return self.spark.read.parquet(f"{folder}/{name}")

    def with_earlier(self, folder: str, name: str) -> DataFrame:
        """An attempt's rows of one table and those of all applied batches."""
        return self.spark.read.parquet(*(f"{f}/{name}" for f in [folder, *(f for _, f in self.committed())]))

    def commit(self, folder: str, batch: int) -> bool:
        """Make an attempt count, unless another one at the batch already does."""
        attempt = folder.rsplit("/", 1)[-1]
        return storage.write_once(self.spark, f"{self.root}/commits", f"{batch:06d}", f"{batch},{attempt},false\n")

    def compact(self, after: int = COMPACT_AFTER) -> None:
        """Write the current rows of all tables together, if more than
        ``after`` folders count.  Stopping midway changes nothing, and a later
        batch compacts instead."""
        done = self.committed()
        if len(done) <= after:
            return
        batch, newest_folder = done[-1]
        folder = self.begin(batch)
        for name in storage.subfolders(self.spark, newest_folder):
            if name in FACT_KEYS:
                rows = self.table(name)
            else:
                rows = self.spark.read.parquet(*(f"{f}/{name}" for _, f in done))
                rows = newest(rows, SOURCE_KEYS[name]) if name in SOURCE_KEYS else merged_pages(rows)
            self.write(folder, name, rows, batch)
        storage.write_once(self.spark, f"{self.root}/commits", f"{batch:06d}-compacted",
                           f"{batch},{folder.rsplit('/', 1)[-1]},true\n")


def newest(rows: DataFrame, key: str) -> DataFrame:
    """One row a key, from the last batch that has it.  Of several in that
    batch, the greatest by its columns in order."""
    others = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(F.max(F.struct("batch", *others)).alias("row")).select(
        key, *(f"row.{c}" for c in others))


def _page_summary(stage_pageviews: DataFrame) -> DataFrame:
    view = F.struct("created_at", "website_pageview_id", "pageview_url")
    return (
        stage_pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.min(view).alias("first_view"), F.max(view).alias("last_view"),
             F.count(F.lit(1)).alias("pageview_count"))
    )


def merged_pages(summaries: DataFrame) -> DataFrame:
    """One summary a session from those of several batches."""
    return summaries.groupBy("website_session_id").agg(
        F.min("first_view").alias("first_view"), F.max("last_view").alias("last_view"),
        F.sum("pageview_count").alias("pageview_count"))


def apply_session_batch(spark: SparkSession, root: str, batch: int, sessions: DataFrame,
                        pageviews: DataFrame, orders: DataFrame, compact_after: int = COMPACT_AFTER) -> bool:
    """Merge one batch of raw sessions, pageviews and orders into the stored
    session fact.  Returns False when the batch was already applied."""
    state = VersionedState(spark, root)
    if not state.is_next(batch):
        return False
    folder = state.begin(batch)
    new_sessions = state.write(folder, "sessions", staging.stage_sessions(sessions), batch)
    new_pages = state.write(folder, "pages", _page_summary(staging.stage_pageviews(pageviews)), batch)
    new_orders = state.write(folder, "orders", staging.stage_orders(orders), batch)
    all_orders = state.with_earlier(folder, "orders")

    # An order delivered again may have left another session.
    order_sessions = all_orders.join(new_orders.select("order_id"), "order_id", "left_semi")
    affected = (
        new_sessions.select("website_session_id")
        .unionByName(new_pages.select("website_session_id"))
        .unionByName(order_sessions.select("website_session_id"))
        .where(F.col("website_session_id").isNotNull())
        .distinct()
    )
    touched = newest(state.with_earlier(folder, "sessions").join(affected, "website_session_id", "left_semi"),
                     "website_session_id")
    pages = merged_pages(state.with_earlier(folder, "pages").join(affected, "website_session_id", "left_semi")).select(
        "website_session_id", F.col("first_view.pageview_url").alias("landing_page"),
        F.col("last_view.pageview_url").alias("exit_page"), "pageview_count")
    order_rows = newest(all_orders, "order_id").join(affected, "website_session_id", "left_semi").select(
        "website_session_id", "order_id", F.col("price_usd").alias("revenue_usd"))
    rebuilt = (
        touched.join(pages, "website_session_id", "left")
        .join(order_rows, "website_session_id", "left")
        .withColumn("session_started_at", F.col("created_at"))
        .withColumn("pageview_count", F.coalesce("pageview_count", F.lit(0).cast("long")))
        .withColumn("is_converted_session", F.col("order_id").isNotNull())
    )
    state.write(folder, "fct_sessions", rebuilt.select(*FCT_SESSIONS_COLUMNS), batch)
    counts = state.commit(folder, batch)
    state.compact(compact_after)
    return counts


def apply_order_batch(spark: SparkSession, root: str, batch: int, orders: DataFrame,
                      sessions: DataFrame, products: DataFrame, compact_after: int = COMPACT_AFTER) -> bool:
    """Upsert one batch of raw orders and sessions into the stored order
    fact; orders whose session arrives later get their channel then.
    Returns False when the batch was already applied."""
    state = VersionedState(spark, root)
    if not state.is_next(batch):
        return False
    folder = state.begin(batch)
    new_sessions = state.write(folder, "sessions", staging.stage_sessions(sessions), batch)
    new_orders = state.write(folder, "orders", staging.stage_orders(orders), batch)
    all_orders = state.with_earlier(folder, "orders")
    arrived = new_sessions.select("website_session_id")
    affected = (
        new_orders.select("order_id")
        .unionByName(all_orders.join(arrived, "website_session_id", "left_semi").select("order_id"))
        .distinct()
    )
    touched = newest(all_orders.join(affected, "order_id", "left_semi"), "order_id")
    their_sessions = newest(
        state.with_earlier(folder, "sessions").join(
            touched.select("website_session_id"), "website_session_id", "left_semi"),
        "website_session_id")
    state.write(folder, "fct_orders",
                marts.fct_orders(touched, their_sessions, staging.stage_products(products)), batch)
    counts = state.commit(folder, batch)
    state.compact(compact_after)
    return counts
