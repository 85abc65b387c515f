"""Writers and readers for stage outputs: Parquet tables, CSV exports and JDBC tables.

Every writer runs on the executors; nothing is pulled to the driver to be
written. A stored table is a folder of versions: each write adds one and never
touches the earlier ones, so a DataFrame read from the table stays readable
while later jobs replace it. Old versions are left to the storage's own
clean-up rules, except that a running stream query removes those it has replaced
itself (``Replaced``). A database target is optional: jobs replace a database table only
when the caller names a JDBC URL (session setting ``spark.tickflow.jdbc.url``
or an argument), and always keep a Parquet copy in the shared warehouse.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import deque
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JDBC_URL_KEY = "spark.tickflow.jdbc.url"
JDBC_USER_KEY = "spark.tickflow.jdbc.user"
JDBC_PASSWORD_KEY = "spark.tickflow.jdbc.password"
JDBC_DRIVER_KEY = "spark.tickflow.jdbc.driver"


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``; later ones sort last."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}"


def _store(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes them."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def complete_folders(spark: SparkSession, path: str, prefix: str) -> Iterator[str]:
    """Names of completely written folders in ``path`` that start with ``prefix``, the last name first."""
    store, folder = _store(spark, path)
    if not store.exists(folder):
        return
    for name in sorted((f.getPath().getName() for f in store.listStatus(folder)), reverse=True):
        if name.startswith(prefix) and store.exists(_store(spark, f"{path}/{name}/_SUCCESS")[1]):
            yield name


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest completely written version of the table at ``path``, or None."""
    name = next(complete_folders(spark, path, "v"), None)
    return None if name is None else f"{path}/{name}"


#: Seconds for which a replaced result of a running query stays readable.
READABLE_SECONDS = 3600


class Replaced:
    """Removes the results of a running query some time after newer ones have replaced them.

    It only knows folders that the query has written since it was started; those of earlier runs stay.
    """

    def __init__(self, readable_seconds: float = READABLE_SECONDS):
        self.readable_seconds = readable_seconds
        self._written: deque[tuple[float, str]] = deque()

    def add(self, spark: SparkSession, folder: str) -> None:
        """Note a folder that was just written; it replaces the one before."""
        now = time.monotonic()
        self._written.append((now, folder))
        while len(self._written) > 1 and now - self._written[1][0] >= self.readable_seconds:
            store, old = _store(spark, self._written.popleft()[1])
            store.delete(old, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Make the rows of ``df`` the current version of the Parquet table at ``path``; returns its folder."""
    folder = new_version(path)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(folder)
    return folder


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the stored copy, which also cuts the lineage."""
    return df.sparkSession.read.parquet(write_table(df, path))


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current version of the table at ``path``; with a ``schema``, no rows when it has none yet."""
    folder = current_version(spark, path)
    if folder is None:
        if schema is None:
            raise FileNotFoundError(f"no table has been written to {path}")
        return spark.createDataFrame([], schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(folder)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stream output at ``path`` read with ``schema``; no rows when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def export_csv(df: DataFrame, path: str, skip_empty: bool = True, stamp: bool = False) -> str | None:
    """Export rows as a headed CSV folder; an empty result writes nothing when ``skip_empty``.

    With ``stamp`` the folder name gets the UTC time (``<path>_YYYYmmdd_HHMMSSffffff``),
    so repeated exports are kept side by side and nothing existing is replaced;
    without it the folder is replaced. Returns the folder written, or None.
    """
    if skip_empty and df.isEmpty():
        return None
    mode = "overwrite"
    if stamp:
        path = f"{path}_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S%f}"
        mode = "errorifexists"
    df.write.mode(mode).option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headed CSV; with a schema the types are declared, without one they are inferred."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_csv_projected(
    spark: SparkSession, path: str, columns: list[str], as_text: list[str] = (), schema=None
) -> DataFrame:
    """Read only the named columns of a headed CSV, forcing ``as_text`` columns to strings.

    With a declared schema the other columns keep their declared types; without
    one they are inferred. Only the named columns are selected, so later stages
    never see the rest.
    """
    df = read_csv(spark, path, schema)
    return df.select(*[F.col(c).cast("string").alias(c) if c in as_text else F.col(c) for c in columns])


def jdbc_options(spark: SparkSession, url: str | None = None) -> dict | None:
    """Connection options from the argument or the session, or None when no database is named."""
    url = url or spark.conf.get(JDBC_URL_KEY, None)
    if not url:
        return None
    options = {"url": url}
    for key, name in ((JDBC_USER_KEY, "user"), (JDBC_PASSWORD_KEY, "password"), (JDBC_DRIVER_KEY, "driver")):
        value = spark.conf.get(key, None)
        if value:
            options[name] = value
    return options


def replace_jdbc_table(df: DataFrame, table: str, options: dict, batch_size: int = 10000) -> None:
    """Replace a database table with the rows of ``df``, written in batches from the executors."""
    (
        df.write.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .mode("overwrite")
        .save()
    )


def read_jdbc_table(
    spark: SparkSession,
    table: str,
    options: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table, split on a numeric column when one is given."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def read_published(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A published table: from the database when one is named, else its current Parquet version."""
    options = jdbc_options(spark)
    return read_current(spark, path) if options is None else read_jdbc_table(spark, table, options)


def publish(df: DataFrame, path: str, table: str | None = None, jdbc_url: str | None = None) -> DataFrame:
    """Store ``df`` as a Parquet table and, when a database is named, replace its table too.

    Returns the stored Parquet copy.
    """
    stored = write_and_reload(df, path)
    options = jdbc_options(df.sparkSession, jdbc_url)
    if options is not None and table is not None:
        replace_jdbc_table(stored, table, options)
    return stored
