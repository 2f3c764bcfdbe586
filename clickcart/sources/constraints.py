"""Loading only rows that keep the source's declared constraints.

Tables are loaded in the order of their references.  A row is rejected for a
missing value, else for a reference to a row that was not accepted, else as a
further copy of its key, so a rejected order takes its items and refunds with
it.  Accepted and rejected rows are written as tables of one run.

Keys that break a constraint are found first, on key columns alone and counted
per value before they are shuffled.  They are usually few, so Spark can then
broadcast them and split the rows without moving those that are fine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.schemas import SOURCE_FOREIGN_KEYS, SOURCE_SCHEMAS, primary_key, required_columns
from clickcart.sources import storage

REASONS = ("null", "foreign_key", "duplicate")


def enforce_constraints(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> str:
    """Write the accepted rows of every source table, unchanged, and the
    rejected ones with their reason (in ``rejected/<table>``) as a new run of
    ``root``.  Of rows with the same key the one whose values come first
    stays.  Returns the run's folder."""
    run = storage.start_run(root)

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{run}/{name}")

    accepted: dict[str, DataFrame] = {}
    for table in SOURCE_SCHEMAS:
        key, columns = primary_key(table), raw[table].columns
        incomplete = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in [key, *required_columns(table)]))
        flagged, orphan = raw[table], F.lit(False)
        for child, column, parent in SOURCE_FOREIGN_KEYS:
            if child == table:
                known = accepted[parent].select(F.col(primary_key(parent)).alias("known_key"))
                values = raw[table].where(F.col(column).isNotNull()).select(F.col(column).alias(f"no_{column}")).distinct()
                unknown = written(values.join(known, F.col(f"no_{column}") == F.col("known_key"), "left_anti"),
                                  f"unknown_keys/{table}-{column}")
                flagged = flagged.join(unknown, F.col(column) == F.col(f"no_{column}"), "left")
                orphan |= F.col(f"no_{column}").isNotNull()
        flagged = flagged.select(*columns, F.when(incomplete, "null").when(orphan, "foreign_key").alias("reason"))
        sound = flagged.where("reason is null").select(*columns)
        repeated = written(sound.groupBy(F.col(key).alias("repeated_key")).count().where("count > 1").select("repeated_key"),
                           f"repeated_keys/{table}")
        is_repeated = F.col(key) == F.col("repeated_key")
        copies = sound.join(repeated, is_repeated, "left_semi")
        first = copies.groupBy(F.col(key).alias("repeated_key")).agg(
            F.min(F.struct(*columns)).alias("row")).select("row.*")
        accepted[table] = written(sound.join(repeated, is_repeated, "left_anti").union(first), table)
        written(flagged.where("reason is not null").union(
            copies.exceptAll(first).withColumn("reason", F.lit("duplicate"))), f"rejected/{table}")
    storage.commit_run(spark, run, "constraints")
    return run


def constraint_enforced_load(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Load the source tables under their constraints and report, for each,
    the rows read, accepted, and rejected for each reason."""
    run = enforce_constraints(spark, raw, root)
    reports = []
    for table in SOURCE_SCHEMAS:
        outcomes = (raw[table].select(F.lit("read").alias("outcome"))
                    .union(spark.read.parquet(f"{run}/{table}").select(F.lit("accepted")))
                    .union(spark.read.parquet(f"{run}/rejected/{table}").select("reason")))
        reports.append(outcomes.agg(
            F.count_if(F.col("outcome") == "read").alias("rows_read"),
            F.count_if(F.col("outcome") == "accepted").alias("accepted"),
            *(F.count_if(F.col("outcome") == reason).alias(f"rejected_{reason}") for reason in REASONS),
        ).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.union, reports)


def _enforced_sql() -> str:
    steps, reports = [], []
    for table in SOURCE_SCHEMAS:
        key = primary_key(table)
        complete = " AND ".join(f"{c} IS NOT NULL" for c in [key, *required_columns(table)])
        known = " AND ".join([f"{column} IN (SELECT {primary_key(parent)} FROM {parent}_sound)"
                              for child, column, parent in SOURCE_FOREIGN_KEYS if child == table] or ["true"])
        steps.append(f"{table}_complete AS (SELECT * FROM {table} WHERE {complete}), "
                     f"{table}_sound AS (SELECT * FROM {table}_complete WHERE {known})")
        rows, whole, sound = (f"(SELECT count(*) FROM {table}{part})" for part in ("", "_complete", "_sound"))
        keys = f"(SELECT count(DISTINCT {key}) FROM {table}_sound)"
        reports.append(f"SELECT '{table}' AS table_name, {rows} AS rows_read, {keys} AS accepted, "
                       f"{rows} - {whole} AS rejected_null, {whole} - {sound} AS rejected_foreign_key, "
                       f"{sound} - {keys} AS rejected_duplicate")
    return f"WITH {', '.join(steps)} {' UNION ALL '.join(reports)}"


# Reference SQL (DuckDB): rows read, accepted and rejected of every table.
CONSTRAINT_ENFORCED_LOAD_SQL = _enforced_sql()
