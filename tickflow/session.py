"""Where jobs keep their written tables, and the session settings they rely on.

Jobs write every stage's output (lookups, cleaned tables, stream sinks and
their checkpoints) below one shared folder. It is taken from the session:
``spark.tickflow.warehouse`` when set, else a ``tickflow`` folder inside the
cluster's ``spark.checkpoint.dir``. Each must name storage that every executor
can reach. Only a local session may leave both unset; it gets a temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "spark.tickflow.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder below which jobs write their tables."""
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/tickflow"
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {WAREHOUSE_KEY} or spark.checkpoint.dir to a folder that all executors share")
    spark.conf.set(WAREHOUSE_KEY, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return spark.conf.get(WAREHOUSE_KEY)


def dataset_tag(source_dir: str) -> str:
    """A short, stable folder name for one input folder, so runs on different inputs never mix."""
    path = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    name = os.path.basename(path.rstrip("/")) or "input"
    digest = hashlib.sha1(path.encode()).hexdigest()[:10]
    return f"{name}-{digest}"


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for one written table of the job that reads ``source_dir``."""
    return "/".join([warehouse_root(spark), dataset_tag(source_dir), *parts])


# Settings the plans are designed for: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones. A
# task that writes a table in a few folders keeps a file open for each, where it
# would else sort all its rows by folder first.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended settings that the session leaves at their defaults."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
