"""Shards of near-equal size through fixed virtual slots.

Documents are hashed into thousands of slots, whose number never changes. A small table maps each slot to its shard.
Balancing edits only this table: it moves slots from the fullest shards to the emptiest, and each edit is stored as a
new version, so readers of an older version are never disturbed.
"""


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Virtual slots; fixed for the life of a data set.
SLOTS = 4096

#: Bytes that a document takes besides its text.
OVERHEAD = 8

MAP_SCHEMA = "version int, slot int, shard int, bytes bigint, begins bigint"


def document_bytes() -> Column:
    """Stored size of a document: the UTF-8 bytes of its text, none if null, and the overhead."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("bigint")


def virtual_slot(slots: int = SLOTS) -> Column:
    """Slot of a document, from its id and text alone."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that holds documents: one entry a slot, whatever the number of documents.

    ``docs`` has the columns that ``with_slots`` adds.
    """
    sizes = docs.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    return {row["virtual_slot"]: (row["bytes"], row["n"]) for row in sizes}


def even_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The first map of a data set: slots dealt to shards in turn."""
    return [slot % shards for slot in range(slots)]


def rebalanced(shard_of: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """An edited map in which shard sizes are near equal.

    The fullest shard gives the slot that best evens out its difference to the emptiest shard, again and again,
    until no move makes the two more equal. Slots not moved keep their shard. Works for more shards than before; then
    the new ones start empty.
    """
    result = list(shard_of)
    load = [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, size in sorted(sizes.items()):
        load[result[slot]] += size
        held[result[slot]].append((size, slot))
    while True:
        full, empty = max(range(shards), key=lambda s: (load[s], -s)), min(range(shards), key=lambda s: (load[s], s))
        gap = load[full] - load[empty]
        movable = [x for x in held[full] if 0 < x[0] < gap]
        if not movable:
            return result
        size, slot = min(movable, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        held[full].remove((size, slot))
        held[empty].append((size, slot))
        load[full] -= size
        load[empty] += size
        result[slot] = empty


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int], sizes: dict[int, tuple[int, int]]) -> None:
    """Store one version of a map, with the bytes of each slot and where its documents begin in the shard.

    An existing version is never overwritten.
    """
    entries, begins = [], [0] * (max(shard_of) + 1)
    for slot, shard in enumerate(shard_of):
        size, rows = sizes.get(slot, (0, 0))
        entries.append((version, slot, shard, size, begins[shard]))
        begins[shard] += rows
    spark.createDataFrame(entries, MAP_SCHEMA).coalesce(1).write.parquet(f"{path}/v{version:06d}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of a map: a row for each slot."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/v{version:06d}")


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with its ``size`` and ``virtual_slot``; columns of these names are replaced."""
    return docs.withColumns({"size": document_bytes(), "virtual_slot": virtual_slot(slots)})


def place(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``docs`` (from ``with_slots``) with its ``shard`` and ``slot``, the document's place in the shard, from 0.

    Places have no gaps. Those of a virtual slot follow each other, so they are numbered slot by slot in parallel: each
    task orders one slot's documents by ``doc_id`` and adds where the slot begins. Rows that share an id are in the order
    of their hashes, so only rows equal in all columns can change places. Null texts and ids are placed like others;
    repeated rows get places of their own. The map has a fixed number of rows and is sent to every task.
    """
    entries = slot_map.select(F.col("slot").alias("of_slot"), F.col("shard").alias("in_shard"), "begins")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", F.xxhash64(*docs.columns))
    numbered = docs.withColumn("within", F.row_number().over(within) - 1)
    joined = numbered.join(F.broadcast(entries), F.col("virtual_slot") == F.col("of_slot"))
    added = {"slot": F.col("within") + F.col("begins"), "shard": F.col("in_shard")}
    return joined.withColumns(added).select(*[c for c in docs.columns if c not in added], *added)


def balance(docs: DataFrame, shards: int, path: str) -> DataFrame:
    """``docs`` (from ``with_slots``) placed in ``shards`` shards of near-equal bytes, with the map stored in ``path``.

    Version 1 of the map deals slots in turn, version 2 is edited by the measured sizes and is the one used. Adds
    ``shard`` and ``slot``. An empty table has no rows to place but gets its maps.
    """
    spark = docs.sparkSession
    sizes = slot_sizes(docs)
    weights = {slot: size for slot, (size, _) in sizes.items()}
    first = even_map(shards)
    save_map(spark, path, 1, first, sizes)
    save_map(spark, path, 2, rebalanced(first, weights, shards), sizes)
    return place(docs, load_map(spark, path, 2))
