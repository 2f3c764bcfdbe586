"""Publishing written tables atomically as numbered runs.

Each run of a job writes its tables into a fresh folder ``<root>/runs/<id>``
and, only after every table is complete, writes a ``_COMMITTED`` marker
there.  Readers take the newest run with a marker, so a run stopped midway
is never visible and a rerun simply publishes a new run: nothing is
overwritten in place.  File-system access goes through Hadoop's
``FileSystem`` of the session, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from clickcart.session import new_run_id

MARKER = "_COMMITTED"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_once(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Create a small file, whole, unless there is one of that name.  Returns
    False when there is; of several writers at a time, one succeeds.  The
    folder must be on a file system that renames without replacing."""
    draft = f"{folder}/_{name}-{new_run_id()}"
    write_marker(spark, draft, text)
    fs, source = _fs_and_path(spark, draft)
    _, target = _fs_and_path(spark, f"{folder}/{name}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(source), fs.makeQualified(target), no_options)
    except Py4JJavaError as error:
        fs.delete(source, False)
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def start_run(root: str) -> str:
    """A new, not yet visible run folder under ``root``."""
    return f"{root.rstrip('/')}/runs/{new_run_id()}"


def commit_run(spark: SparkSession, run: str, note: str = "") -> None:
    """Make a run visible; call only after all of its tables are written."""
    write_marker(spark, f"{run}/{MARKER}", note)


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run under ``root``, or None."""
    runs_folder = f"{root.rstrip('/')}/runs"
    for name in reversed(subfolders(spark, runs_folder)):
        run = f"{runs_folder}/{name}"
        if exists(spark, f"{run}/{MARKER}"):
            return run
    return None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest committed run under ``root``."""
    run = latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return spark.read.parquet(f"{run}/{name}")
