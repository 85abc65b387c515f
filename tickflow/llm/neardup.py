"""Near-duplicate documents by similarity sketches, banding and exact verification.

Texts with equal shingle sets are merged first, so thousands of exact copies cost as much as one. The sketches of the
remaining texts are sorted once for each band of coordinates, starting with that band. Near-duplicates stand close
to each other in such an order, and each text is paired only with the most similar of those just before it, however
large its bucket is: the number of pairs grows with the texts, not with their square. Pairs are confirmed on the full
texts. This connects most groups but can miss links in large ones. So at the end, texts are compared with all texts of
their buckets that they aren't connected with yet, in blocks that are spread over the tasks. Only texts that can still
have such a link take part: near-duplicates always share one of their rarest shingles, so texts that merely have the same
boilerplate are left out, however many they are.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import small_or_shuffled, stored, text_function
from tickflow.llm.sketches import COORDINATES, SHINGLE, shingle_sets, sketch_sets, words_of

#: Two texts are near-duplicates if they share at least this percentage of all their shingles.
PERCENT = 85

#: Coordinates of a band.
BAND = 4

#: Texts before a text in an order that are looked at.
REACH = 64

#: Pairs that a text gets from each order in each search by neighbours. More of them only leave less to compare at the end.
PAIRS = (4, 8)

#: Texts whose shingle sets a task holds at a time, also while others of their bucket are compared with them.
BLOCK = 512

#: Texts that visit a block in one task.
VISITORS = 4096

#: Counters for how often shingles occur; a shingle's first bits choose its counter. Collisions only cost time.
COUNTER_BITS = 18
_COUNTERS = 1 << COUNTER_BITS
_PART = 1 << 12

#: A search by neighbours leaves out pairs whose sketches agree in a share this many standard deviations below the wanted
#: similarity. None is lost: the comparison at the end has no such bound.
DEVIATIONS = 4

_ROW = pa.schema(
    [
        ("edge", pa.int64()),
        ("band", pa.int32()),
        ("lane", pa.binary()),
        ("id", pa.int64()),
        ("part", pa.int64()),
        ("other", pa.int64()),
    ]
)
_ROW_DDL = "edge bigint, band int, lane binary, id bigint, part bigint, other bigint"
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``set_key``, ``sketch``) of each row; the last two are null without words."""

    def sketch(texts: list) -> list:
        out = []
        for start in range(0, len(texts), BLOCK):  # a whole batch of shingle sets would take much memory
            sets = shingle_sets(texts[start : start + BLOCK])
            keys = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            out += [(len(x), key, lane) for x, key, lane in zip(sets, keys, sketch_sets(sets), strict=True)]
        return out

    found = text_function(sketch, "struct<n:bigint,set_key:binary,sketch:binary>")(F.col("text"))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), found.alias("x")).select(
        "doc_id", F.col("x")["n"].alias("n_shingles"), "x.set_key", "x.sketch"
    )


def lowest_agreement(percent: int) -> float:
    """Share of equal coordinates below which two texts hardly reach ``percent``."""
    wanted = percent / 100
    return wanted - DEVIATIONS * (wanted * (1 - wanted) / COORDINATES) ** 0.5


def similar_neighbours(pairs: int, lowest: float, edges: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function over sorted sketches that pairs each with the most similar of those just before it.

    Only sketches of one band bucket and of different parts that agree in a share ``lowest`` are paired. With
    ``edges``, the rows of the buckets that the partition's ends cut through are also returned, numbered by the boundary that they lie at, so
    that pairs across two partitions can be found too.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        carried, head = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch]).select(_ROW.names[:5]).cast(pa.schema(list(_ROW)[:5]))
            rows = pa.concat_tables([carried, rows]).combine_chunks() if carried is not None else rows
            known = carried.num_rows if carried is not None else 0
            lanes = np.frombuffer(b"".join(rows["lane"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
            ids, parts = rows["id"].to_numpy(), rows["part"].to_numpy()
            bucket = np.ascontiguousarray(lanes[:, :BAND]).view(np.uint32)[:, 0]
            same = (bucket[1:] == bucket[:-1]) & (np.diff(rows["band"].to_numpy()) == 0)
            same &= np.diff(rows["edge"].to_numpy()) == 0
            at = np.arange(len(ids))
            first = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), at, 0))
            if edges and head is None:  # only rows of the bucket at the boundary can have pairs beyond it
                head = rows.slice(0, min(int((first == 0).sum()), REACH))
            one, two = [], []
            for k in np.nonzero((first < at) & (at >= known))[0]:
                before = slice(max(first[k], k - REACH), k)
                alike = (lanes[before] == lanes[k]).mean(1)
                alike[parts[before] == parts[k]] = 0
                best = np.argsort(-alike, kind="stable")[:pairs]
                for j in best[alike[best] >= max(lowest, 1 / COORDINATES)] + before.start:
                    one.append(min(ids[j], ids[k]))
                    two.append(max(ids[j], ids[k]))
            if one:
                empty = [pa.nulls(len(one), _ROW.field(c).type) for c in ("edge", "band", "lane")]
                found = [pa.array(one, pa.int64()), pa.nulls(len(one), pa.int64()), pa.array(two, pa.int64())]
                yield pa.RecordBatch.from_arrays([*empty, *found], schema=_ROW)
            carried = rows.slice(max(int(first[-1]), rows.num_rows - REACH))
        if edges and carried is not None:
            for side, boundary in ((head, partition), (carried, partition + 1)):
                numbered = side.set_column(0, "edge", pa.array([boundary] * side.num_rows, pa.int64()))
                numbered = numbered.append_column("other", pa.nulls(side.num_rows, pa.int64()))
                yield from numbered.cast(_ROW).combine_chunks().to_batches()

    return scan


def candidate_pairs(sketches: DataFrame, pairs: int, percent: int) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of similar ``id`` with different ``part`` from all band orders.

    The orders are split over tasks by range, so a bucket of any size is shared by as many tasks as it needs.
    """
    lowest = lowest_agreement(percent)
    band = F.explode(F.sequence(F.lit(0), F.lit(COORDINATES // BAND - 1)))
    rows = sketches.select(F.lit(0).cast("bigint").alias("edge"), band.alias("band"), "sketch", "id", "part")
    lane = F.concat(
        F.expr(f"substring(sketch, band * {BAND} + 1, {COORDINATES})"), F.expr(f"substring(sketch, 1, band * {BAND})")
    )
    rows = rows.select("edge", "band", lane.alias("lane"), "id", "part")
    order = ["edge", "band", "lane", "id"]
    scanned = rows.repartitionByRange("band", "lane", "id").sortWithinPartitions(*order)
    scanned = stored(scanned.mapInArrow(similar_neighbours(pairs, lowest, True), _ROW_DDL), "neighbours")
    across = scanned.where("other is null").select(*_ROW.names[:5]).repartition("edge").sortWithinPartitions(*order)
    across = across.mapInArrow(similar_neighbours(pairs, lowest, False), _ROW_DDL)
    both = scanned.where("other is not null").unionByName(across)
    return both.select(F.col("id").alias("a"), F.col("other").alias("b")).distinct()


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full texts share at least ``percent`` % of their shingles."""

    def shingles(text: bytes) -> set:
        words = words_of(text)
        return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}

    def alike(ones: list, others: list) -> list:
        out, last, own = [], None, set()
        for one, other in zip(ones, others, strict=True):
            if one != last:
                last, own = one, shingles(one)
            more = shingles(other)
            shared = len(own & more)
            out.append(100 * shared >= percent * (len(own) + len(more) - shared))
        return out

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(small_or_shuffled(ids), "id", "left_semi")
    texts = stored(texts.groupBy("id").agg(F.min("text").alias("text")), "paired-texts")
    one, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    checked = pairs.join(one, "a").join(other, "b").withColumn(
        "alike", text_function(alike, "boolean")(F.col("text_a"), F.col("text_b"))
    )
    return checked.where("alike").select("a", "b")


class Block:
    """Texts of one bucket, indexed by shingle, that further texts are compared with."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray, common: np.ndarray, lanes: np.ndarray, sets: list[np.ndarray]):
        self.ids, self.parts, self.common, self.lanes = ids, parts, common, lanes
        self.sizes = np.array([len(x) for x in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owner = shingles[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def links(self, key: int, part: int, band: int, lane: np.ndarray, own: np.ndarray, percent: int) -> np.ndarray:
        """One near-duplicate of a text from each other part. Pairs that an earlier band also has are left to that band."""
        wanted = (self.parts != part) & (self.common | (self.ids > key))
        wanted &= (self.lanes == lane).argmax(1) == band
        if not wanted.any():
            return self.ids[:0]
        start = np.searchsorted(self.shingles, own, "left")
        times = np.searchsorted(self.shingles, own, "right") - start
        at = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared = np.bincount(self.owner[at], minlength=len(self.ids))
        found = np.nonzero(wanted & (100 * shared >= percent * (self.sizes + len(own) - shared)))[0]
        return self.ids[found[np.unique(self.parts[found], return_index=True)[1]]]


def compare_blocks(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function over rows sorted by block, the texts that it holds first, that returns links with those that visit it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, block = None, [], None
        for batch in (whole.slice(k, BLOCK) for whole in batches for k in range(0, whole.num_rows, BLOCK)):
            places, visits, bands, common, ids, parts = (batch[c].to_numpy(zero_copy_only=False) for c in range(6))
            lanes = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint32).reshape(len(ids), -1)
            sets = shingle_sets(batch["text"].cast(pa.large_binary()).to_pylist())
            one, two = [], []
            for k in range(len(ids)):
                if places[k] != place:
                    place, held, block = places[k], [], None
                if not visits[k]:
                    held.append((ids[k], parts[k], common[k], lanes[k], sets[k]))
                    continue
                if block is None:
                    *columns, own = zip(*held, strict=True)
                    block = Block(*map(np.array, columns), list(own))
                for other in block.links(ids[k], parts[k], bands[k], lanes[k], sets[k], percent):
                    one.append(min(ids[k], other))
                    two.append(max(ids[k], other))
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], schema=_LINK)

    return scan


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many texts have a shingle that falls on each counter: a table of fixed size, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for k in range(0, len(texts), BLOCK):
                slots = np.concatenate(shingle_sets(texts[k : k + BLOCK])) >> np.uint64(64 - COUNTER_BITS)
                total += np.bincount(slots.astype(np.int64), minlength=_COUNTERS)
        parts = [total[k : k + _PART].tobytes() for k in range(0, _COUNTERS, _PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.int64)
        sums = [x.tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(sums, pa.binary())], ["part", "counts"])

    ddl = "part int, counts binary"
    summed = texts.select("text").mapInArrow(count, ddl).repartition("part").mapInArrow(add, ddl).orderBy("part").collect()
    return np.frombuffer(b"".join(row["counts"] for row in summed), np.int64)


def rarest_shingles(counts: np.ndarray, percent: int) -> Callable[[list], list]:
    """Function over texts that returns so many of the rarest shingles of each that near-duplicates have one in common.

    A near-duplicate of a text shares at least ``percent`` % of its shingles. So if both are in the same order, one of
    the shared ones comes before the last ``percent`` % of either.
    """

    def rarest(texts: list) -> list:
        out = []
        for k in range(0, len(texts), BLOCK):
            for own in shingle_sets(texts[k : k + BLOCK]):
                order = np.lexsort((own, counts[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
                out.append(own[order[: len(own) + percent * len(own) // -100 + 1]].view(np.int64))
        return out

    return rarest


def still_possible(texts: DataFrame, percent: int) -> DataFrame:
    """The ``id`` of (id, part, text) rows that share one of their rarest shingles with a text of another part."""
    rarest = text_function(rarest_shingles(shingle_counts(texts), percent), "array<bigint>")(F.col("text"))
    keys = stored(texts.select("id", "part", rarest.alias("keys")).select("id", "part", F.explode("keys").alias("key")), "rarest")
    shared = keys.groupBy("key").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a != b").select("key")
    return keys.join(small_or_shuffled(stored(shared, "shared")), "key", "left_semi").select("id").distinct()


def in_mixed_buckets(rows: DataFrame) -> DataFrame:
    """Rows of the band buckets that hold more than one part, with the bucket's size ``n`` and commonest part ``most``."""
    counts = rows.groupBy("band", "bucket", "part").agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "part"))
    mixed = counts.groupBy("band", "bucket").agg(
        F.sum("n").alias("n"), F.count("*").alias("parts"), most["part"].alias("most"), most["n"].alias("n_most")
    )
    mixed = stored(mixed.where("parts > 1").drop("parts"), "mixed-buckets")
    return rows.join(small_or_shuffled(mixed), ["band", "bucket"])


def remaining_links(sketches: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (``a`` < ``b``) between all ``part`` that hold near-duplicates with a common band bucket.

    Every text of a bucket is held by one block. Those outside the bucket's most common part visit all its blocks, so
    each pair of different parts meets, and a large group that is already connected isn't compared with itself. The
    visitors of a block are split over tasks, each of which holds the block.
    """
    band = F.explode(F.sequence(F.lit(0), F.lit(COORDINATES // BAND - 1)))
    rows = sketches.select(band.alias("band"), "id", "part", "sketch")
    rows = rows.withColumn("bucket", F.expr(f"substring(sketch, band * {BAND} + 1, {BAND})"))
    ids = stored(in_mixed_buckets(rows).select("id", "part").distinct(), "visiting")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(small_or_shuffled(ids), "id")
    texts = stored(texts.groupBy("id", "part").agg(F.min("text").alias("text")), "visiting-texts")
    able = small_or_shuffled(stored(still_possible(texts, percent), "still-possible"))

    rows = in_mixed_buckets(rows.join(able, "id", "left_semi")).withColumn("common", F.col("part") == F.col("most"))
    zero, blocks, tasks = F.lit(0).cast("bigint"), F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("n_most")) / VISITORS)
    number = F.xxhash64("id")

    def places(numbers, place, visits: bool):
        return F.transform(numbers, lambda x: F.struct(*place(x), F.lit(visits).alias("visits")))

    own = places(F.sequence(zero, tasks - 1), lambda x: (F.pmod(number, blocks).alias("block"), x.alias("task")), False)
    visits = places(F.sequence(zero, blocks - 1), lambda x: (x.alias("block"), F.pmod(number, tasks).alias("task")), True)
    rows = rows.withColumn("x", F.explode(F.when(F.col("common"), own).otherwise(F.concat(own, visits))))
    place = F.xxhash64("band", "bucket", "x.block", "x.task").alias("place")
    rows = stored(rows.select(place, "x.visits", "band", "common", "id", "part", "sketch"), "visits")
    rows = rows.join(texts.select("id", "text").join(able, "id", "left_semi"), "id").select(*rows.columns, "text")
    rows = rows.repartition("place").sortWithinPartitions("place", "visits")
    return rows.mapInArrow(compare_blocks(percent), "a bigint, b bigint").distinct()


def connect(links: DataFrame) -> DataFrame:
    """(``id``, ``part``) of every linked id, ``part`` being the smallest id that links lead to.

    Alternates two steps until nothing changes: each id hands its larger neighbours to its smallest, then its
    smaller neighbours. Paths shrink by half or more in each turn, so long chains take few turns.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m"))

    edges = stored(links.select(F.col("b").alias("u"), F.col("a").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = smallest(both).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = smallest(large)
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    parts = edges.select(F.col("u").alias("id"), F.col("v").alias("part"))
    return parts.unionByName(parts.select(F.col("part").alias("id"), "part").distinct())


def near_duplicates(docs: DataFrame, *, percent: int = PERCENT) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links between near-duplicates lead to, and only that document
    is kept. A text of fewer than five words is one shingle; a null or empty text has none and is linked with
    nothing. Rows that share a ``doc_id`` are one document, whose smallest text counts. Rows without ``doc_id`` are
    linked with nothing and kept. An empty table gives an empty result.
    """
    rows = stored(sketch_documents(docs), "sketches")
    texts = rows.where("set_key is not null and doc_id is not null").groupBy("set_key")
    texts = stored(texts.agg(F.min("doc_id").alias("id"), F.count("*").alias("n"), F.first("sketch").alias("sketch")), "texts")
    parts, links = texts.select("id", F.col("id").alias("part")).limit(0), None
    for pairs in (*PAIRS, None):
        nodes = texts.join(small_or_shuffled(stored(parts, "parts")), "id", "left")
        nodes = nodes.select("id", "sketch", F.coalesce("part", "id").alias("part"))
        if pairs:
            found = confirm(stored(candidate_pairs(nodes, pairs, percent), "pairs"), docs, percent)
        else:
            found = remaining_links(stored(nodes, "nodes"), docs, percent)
        found = stored(found, "confirmed")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            parts = connect(links)
    moved = texts.join(small_or_shuffled(stored(parts, "parts")), "id", "left").where("n > 1 or part != id")
    moved = moved.select("set_key", F.coalesce("part", "id").alias("part"))
    joined = rows.join(small_or_shuffled(stored(moved, "moved")), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", kept)


def drop_near_duplicates(docs: DataFrame, *, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest ``doc_id``."""
    gone = near_duplicates(docs, percent=percent).where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    gone = small_or_shuffled(stored(gone, "near-duplicates"))
    return docs.join(gone, docs["doc_id"] == F.col("gone"), "left_anti")
