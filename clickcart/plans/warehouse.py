"""Building, checking and publishing the warehouse in one run.

Models are built layer by layer.  Marts are written as tables in the run's
folder and every later model and check reads the written copy, so the
expensive session fact is computed once.  After each model is built its data
checks run (on a small thread pool, overlapping the next model's build) and
their results are written with the run.  The run is committed only
when every mart and check result is written, so readers never see a mix of
old and new marts; a rerun publishes a new, identical run.  Failing checks
are reported, not repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.operators import quality
from clickcart.plans.models import INTERMEDIATE_MODELS, MART_MODELS, STAGING_MODELS, ShopModels
from clickcart.sources import storage

SAME_ROWS = {"sequence_pageviews": "stage_pageviews", "sequence_user_orders": "stage_orders"}

LAYERS = [("staging", STAGING_MODELS), ("intermediate", INTERMEDIATE_MODELS), ("mart", MART_MODELS)]


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                    rows_per_chunk: int | None = None, check_threads: int = 4) -> DataFrame:
    """Build all models from ``raw``, publish the marts under ``root`` and
    return one row per model: model, layer and row_count.

    Models are built in dependency order on the calling thread.  Each
    model's checks are submitted to a small thread pool as soon as the model
    (and so every model it refers to) is built; Spark runs those small jobs
    alongside the next model's build.  The run is committed after every
    check result is written.
    """
    from concurrent.futures import ThreadPoolExecutor

    run = storage.start_run(root)
    models = ShopModels(raw, rows_per_chunk=rows_per_chunk)
    models.funnel_steps.write.parquet(f"{run}/funnel_steps")
    log = []

    def run_checks(name: str) -> None:
        quality.quality_report(models, only_models={name}).write.parquet(f"{run}/checks/{name}")

    with ThreadPoolExecutor(max_workers=max(1, check_threads)) as pool:
        pending = []
        for layer, names in LAYERS:
            for name in names:
                df = models.model(name)
                if layer == "mart":
                    df.write.parquet(f"{run}/{name}")
                    df = spark.read.parquet(f"{run}/{name}")
                    models.__dict__[name] = df
                # Sequencing keeps every staged row, so the staged table is counted.
                log.append((name, layer, models.model(SAME_ROWS.get(name, name)).count()))
                if quality_checked(name):
                    pending.append(pool.submit(run_checks, name))
        for job in pending:
            job.result()
    spark.read.parquet(*[f"{run}/checks/{n}" for _, names in LAYERS for n in names
                         if quality_checked(n)]).write.parquet(f"{run}/quality_report")
    spark.createDataFrame(log, "model string, layer string, row_count long") \
        .coalesce(1).write.parquet(f"{run}/build_log")
    storage.commit_run(spark, run, "warehouse")
    return spark.read.parquet(f"{run}/build_log")


def quality_checked(model: str) -> bool:
    return model in quality.CHECKED_MODELS


def publish_table(table: DataFrame, root: str, name: str) -> DataFrame:
    """Write one table as a committed run of its own under ``root`` and return
    it read back; ``published_mart`` finds the newest such run by name."""
    run = storage.start_run(root)
    table.write.parquet(f"{run}/{name}")
    storage.commit_run(table.sparkSession, run, name)
    return table.sparkSession.read.parquet(f"{run}/{name}")


def register_published(spark: SparkSession, roots: dict[str, str]) -> None:
    """Make published tables readable in SQL: each name becomes a view of the
    newest committed run under its root."""
    for name, root in roots.items():
        published_mart(spark, root, name).createOrReplaceTempView(name)


def published_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart of the newest committed build under ``root``."""
    return storage.read_published(spark, root, name)


def published_checks(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_published(spark, root, "quality_report").orderBy(F.col("check_name"))


def _warehouse_build_sql() -> str:
    from clickcart.operators.marts import with_marts

    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS model, '{layer}' AS layer, count(*) AS row_count FROM {name}"
        for layer, names in LAYERS for name in names)
    return with_marts(f"{counts}")


# Reference SQL (DuckDB): rows of every model.
WAREHOUSE_BUILD_SQL = _warehouse_build_sql()
