"""Packing of documents into training sequences of fixed length: best fit under conflicts.

Documents are dealt evenly over groups, and each group is packed by one task, longest pieces first. Open sequences are
ordered by the room they have left. A piece goes to the tightest one that it fits in and that may take it: the search
starts at the smallest sufficient room and goes on to the next larger one until the bitmaps of sources and of
duplicate clusters allow it. So copies never meet in a sequence, and no source fills one alone.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of a sequence; about 2,000 tokens.
CAPACITY = 8_192

#: Characters that end a document inside a sequence.
SEPARATOR = 1

#: Pieces of one source that a sequence may hold.
SOURCE_PIECES = 4

#: Documents packed together by one task, on average.
GROUP_DOCS = 8_192


class Packer:
    """Open sequences of one group, with the bitmaps of what they hold."""

    def __init__(self, capacity: int, source_pieces: int):
        self.capacity = capacity
        self.quota = source_pieces
        self.room: list[tuple[int, int]] = []  # (room left, sequence), sorted
        self.sources: list[int] = []  # bitmap of each sequence: so many bits for each source
        self.clusters: list[int] = []  # bitmap of each sequence: one bit for each duplicate cluster
        self.pieces: list[int] = []
        self.source_bits: dict = {}
        self.cluster_bits: dict = {}

    def add(self, size: int, source: object, cluster: object) -> tuple[int, int]:
        """Place a piece; returns its sequence and its position there. Without a cluster it conflicts with none."""
        shift = self.quota * self.source_bits.setdefault(source, len(self.source_bits))
        full = (1 << self.quota) - 1
        own = 0 if cluster is None else 1 << self.cluster_bits.setdefault(cluster, len(self.cluster_bits))
        at = bisect_left(self.room, (size, -1))
        while at < len(self.room):
            left, chosen = self.room[at]
            taken = self.sources[chosen] >> shift & full
            if taken != full and not self.clusters[chosen] & own:
                del self.room[at]
                break
            at += 1
        else:
            left, chosen, taken = self.capacity, len(self.sources), 0
            self.sources.append(0)
            self.clusters.append(0)
            self.pieces.append(0)
        self.sources[chosen] |= (taken + 1) << shift  # 0, 1, 11, 111: one more bit of the source
        self.clusters[chosen] |= own
        self.pieces[chosen] += 1
        if left > size:
            insort(self.room, (left - size, chosen))
        return chosen, self.pieces[chosen] - 1


def pack_group(capacity: int, source_pieces: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function that packs one partition, sorted by size, as its rows stream by."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = Packer(capacity, source_pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = [batch.column(name).to_pylist() for name in ("size", "source_key", "cluster_key")]
            placed = [packer.add(*row) for row in zip(*keys, strict=True)]
            columns = [pa.array([first + x for x, _ in placed], pa.int64()), pa.array([x for _, x in placed], pa.int32())]
            rest = [name for name in batch.schema.names if name not in ("size", "source_key", "cluster_key")]
            yield pa.RecordBatch.from_arrays(
                columns + [batch.column(name) for name in rest], names=["sequence_id", "position", *rest]
            )

    return pack


def same_text() -> Column:
    """Default duplicate cluster: documents whose texts are equal but for case and whitespace."""
    return F.md5(F.regexp_replace(F.lower("text"), r"\s+", " ").cast("binary"))


def pack_documents(
    docs: DataFrame,
    *,
    capacity: int = CAPACITY,
    source_pieces: int = SOURCE_PIECES,
    group_docs: int = GROUP_DOCS,
    cluster: Column | None = None,
) -> DataFrame:
    """Training sequences of at most ``capacity`` characters, one row for each document piece.

    Columns: ``sequence_id``, ``position`` in the sequence, ``doc_id``, ``start`` and ``length`` of the piece in the
    document (in characters) and its ``text``. Rows of a sequence stand together, in order. A document longer than a
    sequence is cut into full pieces and a rest, so joining a document's pieces by ``start`` gives its text back.
    Pieces of a document may share a sequence with others, never with a copy (``cluster``, by default equal texts).
    Null and empty texts have nothing to train on and get one empty piece, so no document is lost. Null sources are
    one source. Repeated rows are copies. Other columns are ignored. ``sequence_id`` has gaps between groups.
    """
    usable = capacity - SEPARATOR
    groups = max(1, -(-docs.count() // group_docs))
    rows = docs.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.col("source").cast("string").alias("source_key"),
        (same_text() if cluster is None else cluster).alias("cluster_key"),
    ).repartition(groups)
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{usable}}}"), F.lit(0))
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)
    pieces = rows.select("source_key", "cluster_key", "doc_id", F.posexplode(cut).alias("piece", "text")).select(
        (F.length("text") + SEPARATOR).alias("size"),
        "source_key",
        "cluster_key",
        "doc_id",
        (F.col("piece").cast("bigint") * usable).alias("start"),
        "text",
    )
    ordered = pieces.sortWithinPartitions(F.desc("size"), "doc_id", "start")
    kept = [f for f in pieces.schema.fields if f.name not in ("size", "source_key", "cluster_key")]
    schema = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("position", T.IntegerType()), *kept])
    packed = ordered.mapInArrow(pack_group(capacity, source_pieces), schema)
    return packed.select(
        "sequence_id", "position", "doc_id", "start", F.length("text").cast("bigint").alias("length"), "text"
    ).sortWithinPartitions("sequence_id", "position")
