"""Removal of lines that many documents share.

Each document's normalised lines are exploded as hashes, the documents of each hash are counted, and lines over the
threshold are dropped from all documents but the last one that holds them. The other lines keep their positions.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import CONTINUATION, small_or_shuffled, stored, text_function

#: Shorter lines (in code points, after stripping) are never dropped.
MIN_LENGTH = 20

#: Lines of at least this many documents are dropped.
MIN_DOCS = 3


def line_keys(text: bytes, min_length: int) -> list[bytes | None]:
    """A 128-bit hash of each line that is long enough, None for the others.

    A line is compared without whitespace at its ends and with A-Z in lower case.
    """
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        line = line.strip()
        long_enough = len(line) >= min_length and len(line.translate(None, CONTINUATION)) >= min_length
        keys.append(hashlib.blake2b(line.lower(), digest_size=16).digest() if long_enough else None)
    return keys


def lost_lines(docs: DataFrame, *, min_docs: int, min_length: int) -> DataFrame:
    """(``line_doc``, ``line_keys``): for each document that loses lines, their hashes.

    Counting combines within each task before its shuffle, so a line that a third of all documents hold costs no
    task more than others. Only the lines over the threshold are joined back, by broadcast if they are few.
    """
    keys_of = text_function(
        lambda texts: [sorted({k for k in line_keys(x, min_length) if k}) if x else [] for x in texts], "array<binary>"
    )
    pairs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(keys_of(F.col("text"))).alias("key"))
    repeated_ids = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    holders = F.count_distinct("doc_id") if repeated_ids else F.count("*")
    shared = pairs.groupBy("key").agg(holders.alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= min_docs)
    shared = small_or_shuffled(stored(shared.select("key", "last"), "shared-lines"))
    lost = pairs.join(shared, "key").where(F.col("doc_id") < F.col("last"))
    return stored(
        lost.groupBy(F.col("doc_id").alias("line_doc")).agg(F.collect_set("key").alias("line_keys")), "lost-lines"
    )


def drop_shared_lines(docs: DataFrame, *, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, except in the largest ``doc_id``.

    ``text`` is the remaining lines in their order; ``n_lines`` (before) and ``n_dropped`` are added and replace
    columns of these names. A document loses every repetition of such a line; if it loses all lines, its text is
    empty. A null text stays null and counts as one empty line. Rows with one ``doc_id`` are one document: they are
    counted once and lose the same lines. Rows without ``doc_id`` are left whole.
    """

    def without(texts: list, lost: list) -> list:
        out = []
        for text, keys in zip(texts, lost, strict=True):
            if not keys or text is None:
                out.append(None)
                continue
            gone = set(keys)
            lines = text.split(b"\n")
            kept = [x for x, key in zip(lines, line_keys(text, min_length), strict=True) if key not in gone]
            out.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
        return out

    lost = small_or_shuffled(lost_lines(docs, min_docs=min_docs, min_length=min_length))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text")
    joined = rows.join(lost, F.col("id") == F.col("line_doc"), "left")
    cleaned = text_function(without, "struct<text:string,n_dropped:bigint>")(
        F.when(F.col("line_keys").isNotNull(), F.col("text")), F.col("line_keys")
    )
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    added = {
        "n_lines": F.coalesce(n_lines, F.lit(1)).cast("bigint"),
        "n_dropped": F.coalesce(F.col("cleaned")["n_dropped"], F.lit(0).cast("bigint")),
    }
    text = F.when(F.col("cleaned").isNotNull(), F.col("cleaned")["text"]).otherwise(F.col("text"))
    own = [
        text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added
    ]
    return joined.withColumn("cleaned", cleaned).select(*own, *[x.alias(c) for c, x in added.items()])
