"""Runnable corpus jobs: each applies one operator to its whole table and returns a digest of the result.

All are functions of (spark, folder of tables). Digests are SHA-256 sums in lowercase hex, so results of two runs or
two systems can be compared without moving texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import decontamination, language, lines, manifest, neardup, packing, pii, quality, search, secrets, sharding, simhash
from tickflow.llm.common import hex_digest, new_path

SHARDS = 24


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def span_strings(spans: Column) -> Column:
    """kind:start:end of each span."""
    return F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whether they contaminate it."""
    found = decontamination.find_benchmark_text(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        hex_digest(F.col("items")).alias("items_sha256"),
        "contaminated",
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    found = secrets.scan_secrets(read(spark, folder, "documents")).select("doc_id", "secrets")
    spans = F.col("secrets")
    base = F.filter(spans, lambda x: x["kind"] != "checked")
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        hex_digest(span_strings(base)).alias("base_sha256"),
        F.concat_ws(",", span_strings(spans)).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is worth keeping."""
    judged = quality.judge_quality(read(spark, folder, "documents"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and place in it; shards have near-equal bytes."""
    docs = sharding.with_slots(read(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "virtual_slot",
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
    )
    placed = sharding.balance(docs, SHARDS, new_path(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, by a model that never sees a quarter of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    kept = lines.drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card numbers and phone numbers in each document."""
    found = pii.find_personal_data(read(spark, folder, "documents")).select("doc_id", "personal")
    base = F.col("personal")["base"]
    order = F.array(*[F.lit(k) for k in pii.KINDS])
    everything = F.array_sort(
        F.transform(
            F.concat(base, F.col("personal")["added"]),
            lambda x: F.struct(F.array_position(order, x["kind"]).alias("k"), x["start"], x["end"], x["kind"]),
        )
    )
    return found.select(
        "doc_id",
        *[count_kind(base, kind).alias(f"n_{kind}") for kind in pii.KINDS],
        hex_digest(span_strings(base)).alias("base_sha256"),
        F.concat_ws(",", span_strings(everything)).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one of each group to keep."""
    return neardup.near_duplicates(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences, one row for each piece."""
    return packing.pack_documents(read(spark, folder, "documents"))


def near_fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in few bits."""
    found = simhash.near_fingerprints(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def manifest_check(docs: DataFrame, now: DataFrame) -> DataFrame:
    """How each document of ``now`` stands against the manifest of ``docs``, with digests as lowercase hex text."""
    checked = manifest.check_documents(manifest.build_manifest(docs), now)
    digests = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "folded_root")}
    proof = F.lower(F.hex(manifest.digest_of(F.col("neighbours"))))
    return checked.withColumns(digests | {"proof_sha256": proof}).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )
