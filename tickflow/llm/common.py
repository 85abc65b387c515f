"""Helpers shared by the corpus operators: text functions over Arrow batches, stored stages, bounded broadcasts."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Functions travel to the executors with their code, so these don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

#: A table is broadcast only when its stored files are at most this large.
BROADCAST_BYTES = 32 * 1024 * 1024

#: Bytes that separate words: space and the controls from tab to carriage return.
WHITESPACE = b" \t\n\x0b\x0c\r"

#: Continuation bytes of UTF-8; a text has as many code points as other bytes.
CONTINUATION = bytes(range(0x80, 0xC0))


def text_function(function: Callable[[list], Iterable], returns: str) -> Callable[..., Column]:
    """A column function that applies ``function`` to whole batches of UTF-8 texts.

    ``function`` receives one list per argument, texts as bytes and nulls as None, and returns one value per row.
    Other columns stay on the JVM side. The result is marked nondeterministic so that Spark evaluates it once, even
    where a filter on its fields could be pushed below it; the functions themselves are deterministic, so a task
    that is run again gives the same rows.
    """

    def plain(values: pa.Array) -> list:
        if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
            values = values.cast(pa.large_binary())
        return values.to_pylist()

    def apply(*columns: Column) -> Column:
        schema = T._parse_datatype_string(returns)
        arrow_type = to_arrow_type(schema)

        def one(values: pa.Array) -> pa.Array:
            return pa.array(function(plain(values)), type=arrow_type)

        def two(values: pa.Array, more: pa.Array) -> pa.Array:
            return pa.array(function(plain(values), plain(more)), type=arrow_type)

        return F.arrow_udf(one if len(columns) == 1 else two, schema).asNondeterministic()(*columns)

    return apply


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet, whatever extra columns it brings."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``; a temporary one in local mode only."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that nothing uses yet."""
    return f"{shared_folder(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    This cuts the lineage: an executor lost later costs only the tasks that it ran, not the stages before.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_bytes(df: DataFrame) -> int:
    """Size of the files behind a table from ``stored``."""
    spark = df.sparkSession
    jvm = spark._jvm
    total = 0
    for file in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(file)
        total += path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if its files are small; else joined by shuffle, which gives the same rows."""
    return F.broadcast(df) if stored_bytes(df) <= BROADCAST_BYTES else df


def hex_digest(parts: Column) -> Column:
    """Lowercase hex SHA-256 of the comma-joined strings of an array column."""
    return F.sha2(F.concat_ws(",", parts).cast("binary"), 256)


def in_code_points(text: bytes, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) spans with byte positions turned into code points of the UTF-8 text, in one walk over it."""
    if not spans or text.isascii():
        return spans
    place, done, points = {}, 0, 0
    for at in sorted({x for _, start, end in spans for x in (start, end)}):
        points += len(text[done:at].translate(None, CONTINUATION))
        place[at], done = points, at
    return [(kind, place[start], place[end]) for kind, start, end in spans]
