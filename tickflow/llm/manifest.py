"""A Merkle manifest of a data set, and a recursive query that checks documents against it.

Each document is a leaf: the digest of its fields. The leaves of a language are in the order of ``doc_id``, and runs of
eight neighbours are digested to one node, level by level, up to one node for the language; the nodes of the languages
are digested to the root in the same way. Every run is stored as a row that names the run above it. To check a document,
a recursive query climbs from its leaf to the root: at each level it puts the digest so far among its stored neighbours
and digests the run again. All documents climb together, so there are as many steps as levels.
"""

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.common import small_or_shuffled, stored

#: Fields that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Nodes that are digested to one node above them.
RUN = 8

#: The tree that joins the languages; their own trees are numbered from 0.
TOP = -1

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# The climb of all documents. A digest has 32 bytes; ``neighbours`` is the run without the document's own place.
_CLIMB = """
WITH RECURSIVE climb (row, depth, up, at, digest, neighbours, subroot) AS (
    SELECT row, 0, up, at, claimed, CAST(NULL AS BINARY), CAST(NULL AS BINARY) FROM {leaves}
    UNION ALL
    SELECT c.row, c.depth + 1, r.up, r.at,
        unhex(sha2(lower(hex(concat(substring(r.run, 1, 32 * c.at), c.digest, substring(r.run, 32 * c.at + 33)))), 256)),
        concat(substring(r.run, 1, 32 * c.at), substring(r.run, 32 * c.at + 33)), r.subroot
    FROM climb c JOIN {runs} r ON c.up = r.node
)
SELECT * FROM climb
"""


@dataclass
class Manifest:
    """The stored manifest of a data set; ``root`` is None for an empty one."""

    leaves: DataFrame  # doc_id, leaf, the run that holds it (up) and the place there (at)
    runs: DataFrame  # node, run (digests of its members), up, at, and subroot if it is a language's last node
    root: bytes | None


def digest_of(data: Column) -> Column:
    """SHA-256 of joined binary digests, taken over their lowercase hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(data)), 256))


def leaf_digest() -> Column:
    """Digest of a document: each field as its length in bytes, a colon and its text, or as - if null."""
    fields = [F.col(c).cast("string") for c in FIELDS]
    marked = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in fields]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def numbered_leaves(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``digest``, ``tree``, ``trees``, ``place``, ``n``) of each document.

    ``tree`` numbers the languages, null first; ``place`` counts a tree's leaves from 0 and ``n`` is their number. The
    leaves are sorted by range over all tasks. Only one row for each range and language is numbered in one place.
    """
    lang = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-"))
    leaves = docs.select("doc_id", leaf_digest().alias("digest"), lang.alias("lang"))
    leaves = stored(leaves.orderBy("lang", "doc_id", "digest").withColumn("id", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("id", 33)
    spans = leaves.groupBy("lang", part.alias("part")).agg(F.count("*").alias("rows"), F.min("id").alias("first"))
    tree = Window.partitionBy("lang")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    spans = spans.select("lang", "part", before.alias("shift"), F.sum("rows").over(tree).alias("n"))
    spans = spans.withColumn("tree", (F.dense_rank().over(Window.orderBy("lang")) - 1).cast("bigint"))
    spans = stored(spans.withColumn("trees", F.max("tree").over(Window.partitionBy()) + 1), "leaf-ranges")
    joined = leaves.withColumn("part", part).join(small_or_shuffled(spans), ["lang", "part"])
    return joined.select("doc_id", "digest", "tree", "trees", (F.col("id") + F.col("shift")).alias("place"), "n")


def linked_up(level: int) -> list[Column]:
    """``up`` and ``at`` of nodes of a level: the run above, and the place in it. A tree's last node is in the top tree."""
    inside = F.concat_ws(".", "tree", F.lit(level + 1), F.floor(F.col("place") / RUN))
    across = F.when((F.col("tree") != TOP) & (F.col("trees") > 1), F.concat_ws(".", F.lit(TOP), F.lit(1), F.floor(F.col("tree") / RUN)))
    last = F.col("n") == 1
    at = F.when(last, F.col("tree")).otherwise(F.col("place")) % RUN
    return [F.when(last, across).otherwise(inside).alias("up"), at.cast("int").alias("at")]


def runs_above(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """All runs above the leaves ``nodes`` of one or more trees, level by level, and the last node of each tree."""
    columns = ["tree", "trees", "n", "place", "digest"]
    runs, level = [], 0
    lasts = nodes.where("n = 1").select(*columns)
    while most > 1:
        level, most = level + 1, -(-most // RUN)
        members = F.sort_array(F.collect_list(F.struct("place", "digest")))
        joined = F.aggregate(members, F.lit(b""), lambda run, x: F.concat(run, x["digest"]))
        above = nodes.where("n > 1").groupBy("tree", "trees", "n", F.floor(F.col("place") / RUN).alias("above")).agg(joined.alias("run"))
        above = above.select("tree", "trees", F.ceil(F.col("n") / RUN).alias("n"), F.col("above").alias("place"), "run", digest_of(F.col("run")).alias("digest"))
        nodes = stored(above, "manifest-level")
        subroot = F.when((F.col("n") == 1) & (F.col("tree") != TOP), F.col("digest")).alias("subroot")
        runs.append(nodes.select(F.concat_ws(".", "tree", F.lit(level), "place").alias("node"), "run", *linked_up(level), subroot))
        lasts = lasts.unionByName(nodes.where("n = 1").select(*columns))
    return runs, lasts


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, stored in the shared folder.

    Null fields have a mark of their own, so null and empty differ. Documents without language are a tree of their own.
    Rows that share a ``doc_id`` are leaves next to each other, in the order of their digests; repeated rows are
    leaves each. Columns other than ``FIELDS`` aren't covered. An empty table has a manifest without root.
    """
    leaves = stored(numbered_leaves(docs), "numbered-leaves")
    most = leaves.agg(F.max("n"), F.max("trees")).first()
    known = leaves.select("doc_id", F.col("digest").alias("leaf"), *linked_up(0))
    runs, subroots = runs_above(leaves, most[0] or 0)
    top = subroots.select(F.lit(TOP).alias("tree"), "trees", F.col("trees").alias("n"), F.col("tree").alias("place"), "digest")
    more, last = runs_above(stored(top, "subroots"), most[1] or 0)
    root = last.first()
    empty = known.select(F.lit("").alias("node"), F.col("leaf").alias("run"), "up", "at", F.col("leaf").alias("subroot")).limit(0)
    for run in runs + more:
        empty = empty.unionByName(run)
    return Manifest(known, stored(empty, "manifest"), bytes(root["digest"]) if root else None)


@contextmanager
def recursion_over_all_rows(spark: SparkSession):
    """Lift the session's limit on the rows of a recursive query, and set it back afterwards."""
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def check_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """How each row of ``docs``, as it is now, stands against the manifest.

    Columns: ``doc_id``; ``leaf`` and ``subroot``, the stored digests of the document and its language; ``root``;
    ``neighbours``, the stored digests beside its path, joined from the leaf upwards; ``folded_root``, the root that
    follows from the row as it is now; ``verified``, whether that is the stored root. All digests are binary.

    A row is checked at the place of an equal leaf; if there is none, at the first place of its ``doc_id``, where it
    fails. A document that the manifest doesn't know has null digests and fails. Documents missing from ``docs`` are
    not listed; they show in the root of a new manifest.
    """
    spark = docs.sparkSession
    known = manifest.leaves
    equal = known.groupBy("leaf").agg(F.min(F.struct("up", "at")).alias("equal"))
    same_id = known.groupBy("doc_id").agg(F.min(F.struct("leaf", "up", "at")).alias("same_id")).withColumnRenamed("doc_id", "known_id")
    claimed = docs.select("doc_id", leaf_digest().alias("claimed"))
    claimed = claimed.join(equal, F.col("claimed") == F.col("leaf"), "left")
    claimed = claimed.join(same_id, F.col("doc_id").eqNullSafe(F.col("known_id")), "left")
    place = F.coalesce("equal", F.when(F.col("same_id").isNotNull(), F.struct("same_id.up", "same_id.at")))
    leaf = F.coalesce("leaf", "same_id.leaf")
    claimed = claimed.select("doc_id", "claimed", leaf.alias("leaf"), place["up"].alias("up"), place["at"].alias("at"))
    claimed = stored(claimed.withColumn("row", F.monotonically_increasing_id()), "claimed")
    with recursion_over_all_rows(spark):
        climbed = stored(spark.sql(_CLIMB, leaves=claimed.where("leaf is not null"), runs=manifest.runs), "climb")
    path = F.sort_array(F.collect_list(F.when(F.col("depth") > 0, F.struct("depth", "neighbours"))))
    paths = climbed.groupBy("row").agg(
        F.aggregate(path, F.lit(b""), lambda before, x: F.concat(before, x["neighbours"])).alias("neighbours"),
        F.max_by("digest", "depth").alias("folded_root"),
        F.max("subroot").alias("subroot"),
    )
    root = F.lit(manifest.root).cast("binary")
    return claimed.join(paths, "row", "left").select(
        "doc_id",
        "leaf",
        F.coalesce("subroot", "leaf").alias("subroot"),
        root.alias("root"),
        "neighbours",
        "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )
