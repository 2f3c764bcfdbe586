"""An idempotent, epoch-keyed sink for ``foreachBatch``.

Each micro-batch writes its output under its own batch id and then a commit
marker.  A batch that Spark re-runs after a failure carries the same id and
the same rows: it is left as it is if its marker stands, and written anew if
not.  A batch without marker is ignored by readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcart.sources import storage


class EpochSink:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _folder(self, epoch: int) -> str:
        return f"{self.root}/epochs/{epoch:012d}"

    def write(self, df: DataFrame, epoch: int) -> None:
        folder = self._folder(epoch)
        if storage.exists(df.sparkSession, f"{folder}/{storage.MARKER}"):
            return
        df.write.mode("overwrite").parquet(f"{folder}/data")
        storage.write_marker(df.sparkSession, f"{folder}/{storage.MARKER}", str(epoch))

    def committed(self, spark: SparkSession) -> list[str]:
        names = storage.subfolders(spark, f"{self.root}/epochs")
        return [f"{self.root}/epochs/{n}" for n in names
                if storage.exists(spark, f"{self.root}/epochs/{n}/{storage.MARKER}")]

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        folders = self.committed(spark)
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{f}/data" for f in folders])

    def read_latest(self, spark: SparkSession, schema: str) -> DataFrame:
        folders = self.committed(spark)
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{folders[-1]}/data")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A child session for stateful streams, sharing the application.

    A stream's state is split into ``spark.sql.shuffle.partitions`` parts,
    fixed at its first start; that should follow the size of the state, not
    the batch jobs' setting.  The child session gets its own value (the
    cluster's default parallelism unless given) and keeps state in RocksDB,
    leaving the caller's session unchanged.
    """
    child = spark.newSession()
    parts = state_partitions or spark.sparkContext.defaultParallelism
    child.conf.set("spark.sql.shuffle.partitions", str(int(parts)))
    child.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return child
