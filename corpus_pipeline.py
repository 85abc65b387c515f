"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder of tables) that works on all documents its predecessor kept. Stages
are written to the shared folder and read back, so a lost executor never costs more than the stage that runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import decontamination, lines, neardup, packing, quality
from tickflow.llm.common import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source, which also say how short a text may be.

    Texts without words go. Null languages and sources have rules of their own; repeated rows share their fate.
    """
    return quality.keep_good(docs, min_words=1)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them share; ``n_chars`` follows the new text."""
    cleaned = lines.drop_shared_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


#: Documents that share at least this percentage of their shingles would teach a model the same text twice.
NEAR_PERCENT = 80


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs, percent=NEAR_PERCENT)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of all documents, one row for each piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
