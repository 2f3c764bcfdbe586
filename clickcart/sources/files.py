"""Loading source tables from files with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickcart.schemas import ALL_SCHEMAS
from clickcart.sources.tables import table_path


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header, by column position, with the given schema.

    Values that do not fit the schema fail the read (FAILFAST) instead of
    turning into NULLs.  Doubled quotes inside quoted fields are quotes, an
    unquoted empty field is NULL and a quoted empty field is ''.  Blanks
    around values are kept.  Records are one line each, which keeps large
    files splittable across tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("enforceSchema", True)
        .csv(path)
    )


def load_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with the given column names, order and types.

    The files' own columns are compared with the declared ones first: a
    missing column, or one whose values may not fit the declared type, fails
    the load instead of turning into NULLs or other numbers.
    """
    found = {field.name: field.dataType for field in
             spark.read.option("mergeSchema", "true").parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in found:
            raise ValueError(f"{path} has no column {field.name}")
        if not fits(found[field.name], field.dataType):
            raise ValueError(f"{path}: {field.name} is {found[field.name].simpleString()}, "
                             f"which may not fit {field.dataType.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def fits(found: T.DataType, declared: T.DataType) -> bool:
    """Whether every value of one type can be read as the other."""
    whole = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if found in whole and declared in whole:
        return whole.index(found) <= whole.index(declared)
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    times = (T.TimestampType, T.TimestampNTZType)
    return found == declared or isinstance(found, times) and isinstance(declared, times)


def load_source_files(spark: SparkSession, folder: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    out = {}
    for name in names:
        schema = ALL_SCHEMAS[name]
        if fmt == "csv":
            out[name] = load_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema)
        else:
            out[name] = load_parquet(spark, table_path(folder, name), schema)
    return out
