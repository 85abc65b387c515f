"""Typed reads of the raw trading tables.

Each table is read from ``<source_dir>/<name>.parquet`` and checked against its
declared schema: a missing, extra, renamed or retyped column fails the read.
The tables may also arrive as headed CSV files; ``import_csv`` turns a folder of
them into typed Parquet tables that every job can read. NaN in a double column is turned into null on entry, so every later step sees
one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schemas import BATCH_TABLES, RAW_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column names and types."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise unless ``actual`` has exactly the declared names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected columns {want}, found {got}")


def nan_to_null(column: str) -> Column:
    """The column with NaN replaced by null."""
    c = F.col(column)
    return F.when(~F.isnan(c), c)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every double column with NaN replaced by null; other columns untouched."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table as stored, after the schema check, NaN left as it is."""
    declared = RAW_TABLES[name]
    df = spark.read.parquet(table_path(source_dir, name))
    check_schema(df.schema, declared, name)
    return df


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The checked table with NaN turned into null."""
    return nan_as_null(read_stored(spark, source_dir, name))


def read_csv_table(spark: SparkSession, csv_dir: str, name: str, multi_line: bool = False) -> DataFrame:
    """The table in ``<csv_dir>/<name>.csv`` (a file or folder) with its declared types.

    A header other than the declared names fails at once, a value that does not fit its column's type fails the job
    that reads it. Text is kept as it is; an empty field is null, quoted or not. A large file is read by many tasks.
    That isn't possible if fields have line breaks in quotes: then the job fails, unless ``multi_line`` is set, which
    reads such files, each by one task.
    """
    declared, path = RAW_TABLES[name], f"{csv_dir.rstrip('/')}/{name}.csv"
    reader = spark.read.options(multiLine=multi_line, escape='"', mode="FAILFAST", dateFormat="yyyy-MM-dd", encoding="UTF-8")
    header = reader.csv(path, schema=", ".join(f"c{i} string" for i in range(len(declared)))).first()
    if header is None or list(header) != declared.fieldNames():
        raise SchemaMismatch(f"{name}: expected the header {declared.fieldNames()}, found {header and list(header)}")
    df = reader.csv(path, schema=declared, header=True, enforceSchema=False)
    texts = [f.name for f in declared.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in texts})


def import_csv(
    spark: SparkSession, csv_dir: str, target: str, names: list[str] = BATCH_TABLES, multi_line: bool = False
) -> str:
    """Store the CSV tables of ``csv_dir`` as Parquet below ``target``, a new folder for jobs to read; returns it."""
    for name in names:
        read_csv_table(spark, csv_dir, name, multi_line).write.parquet(table_path(target, name))
    return target


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over at least ``min_partitions`` tasks (default: the session's parallelism).

    A table read from few files may arrive as a single partition; written as it is,
    every job reading the copy would run on one core. Only then is it repartitioned (round-robin, which Spark makes deterministic on retry); a
    large table already has many partitions and is returned unchanged, without
    a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < target:
        return df.repartition(target)
    return df


def count_nan_cells(df: DataFrame) -> Column:
    """Aggregate counting the NaN cells over all double columns of ``df``."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return F.lit(0).cast("bigint")
    return sum((F.count_if(F.isnan(F.col(c))) for c in doubles), F.lit(0)).cast("bigint")
