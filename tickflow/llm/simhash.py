"""Near-duplicates by 64-bit fingerprints that differ in few bits, found by a self-join of binary tries.

Equal fingerprints are merged first. Two fingerprints that differ in at most four bits agree in two of six segments, so
fingerprints are grouped by each pair of segments, and only those of a group are compared. A group, sorted, is a binary
trie: a node is a range of fingerprints with a common beginning. The join starts with the trie's root beside itself and
goes down both sides at once. Each step adds the bits in which the two nodes differ, and a pair of nodes is left as soon
as it has more than allowed. Pairs of nodes that are connected already are left too, so thousands of close variants of
one text don't cost the square of their number.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import small_or_shuffled, stored, text_function
from tickflow.llm.neardup import connect
from tickflow.llm.sketches import words_of

#: Words of a shingle.
SHINGLE = 4

#: Fingerprints that differ in at most so many bits are linked. The segments below are made for this number.
DISTANCE = 4

BITS = 64
SEED = 42

#: First bits of the six segments, and the end of the last.
_SEGMENTS = (0, 11, 22, 33, 44, 54, 64)

#: Fingerprints of a group that a task holds at a time; each two blocks of a larger group are joined by themselves.
BLOCK = 1 << 14

#: Pairs of nodes that are taken down the tries together.
FRONT = 1 << 18

#: Shingles whose bits are counted together.
_PIECE = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of a UTF-8 text as a signed number: the bits that over half of its shingle hashes have."""
    words = words_of(text or b"")
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(SHINGLE, len(words))
    bounds = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in bounds], ">u8")
    times = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), _PIECE):
        piece = hashes[k : k + _PIECE].view(np.uint8).reshape(-1, 8)
        times += np.unpackbits(piece, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * times > len(hashes)).view(">i8")[0])


def united(part: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``part`` (the smallest member of each member's part) after the parts of ``one`` and ``two`` are joined."""
    while True:
        a, b = part[one], part[two]
        if (a == b).all():
            return part
        np.minimum.at(part, np.maximum(a, b), np.minimum(a, b))
        while (part != part[part]).any():
            part = part[part]


class Tries:
    """The tries of sorted fingerprints, one for each place."""

    def __init__(self, places: np.ndarray, prints: np.ndarray):
        self.prints, n = prints, len(prints)
        self.part = np.arange(n)
        first = np.nonzero(np.concatenate([[True], places[1:] != places[:-1]]))[0]
        last = np.concatenate([first[1:], [n]])
        self.roots = first[last - first > 1], last[last - first > 1]
        self.ones: dict[int, np.ndarray] = {}

    def split(self, bit: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the second child of each node begins: the fingerprints that have the bit come last."""
        if bit not in self.ones:
            has = (self.prints >> np.uint64(BITS - 1 - bit)) & np.uint64(1)
            self.ones[bit] = np.concatenate([[0], np.cumsum(has, dtype=np.int64)])
        return end - (self.ones[bit][end] - self.ones[bit][start])

    def open_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """The pairs of nodes that aren't connected throughout."""
        changes = np.concatenate([[0], np.cumsum(self.part[1:] != self.part[:-1])])
        a, a_end, b, b_end, _ = pairs
        mixed = (changes[a] != changes[a_end - 1]) | (changes[b] != changes[b_end - 1])
        return pairs[:, mixed | (self.part[a] != self.part[b])]

    def join(self, distance: int) -> None:
        """Connect all fingerprints of a place that differ in at most ``distance`` bits."""
        start, end = self.roots
        fronts = [(0, np.array([start, end, start, end, np.zeros(len(start), np.int64)]))]
        while fronts:
            bit, pairs = fronts.pop()
            pairs = self.open_pairs(pairs)
            if pairs.shape[1] > FRONT:
                half = pairs.shape[1] // 2
                fronts += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
                continue
            a, a_end, b, b_end, differing = pairs
            leaves = (a_end - a == 1) & (b_end - b == 1)
            one, two = a[leaves], b[leaves]
            near = np.bitwise_count(self.prints[one] ^ self.prints[two]) <= distance
            self.part = united(self.part, one[near], two[near])
            a, a_end, b, b_end, differing = pairs[:, ~leaves]
            if not len(a):
                continue
            a_mid, b_mid, itself = self.split(bit, a, a_end), self.split(bit, b, b_end), a == b
            below = np.concatenate(
                [
                    np.array([a, a_mid, b, b_mid, differing]),
                    np.array([a_mid, a_end, b_mid, b_end, differing]),
                    np.array([a, a_mid, b_mid, b_end, differing + 1]),
                    np.array([a_mid, a_end, b, b_mid, differing + 1])[:, ~itself],
                ],
                axis=1,
            )
            a, a_end, b, b_end, differing = below
            fronts.append((bit + 1, below[:, (a < a_end) & (b < b_end) & (differing <= distance)]))


def connected(places: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect near fingerprints of a place: one fewer than each connected part has members."""
    order = np.lexsort((prints, places))
    tries = Tries(places[order], prints[order])
    for distance in range(1, DISTANCE + 1):  # the closest first: they connect most of a large group at little cost
        tries.join(distance)
    linked = np.nonzero(tries.part != np.arange(len(order)))[0]
    return tries.prints[linked], tries.prints[tries.part[linked]]


def join_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (``a`` < ``b``) within the places of (place, print) rows sorted by place."""
    held = [np.empty(0, np.int64)] * 2

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        one, two = (x.view(np.int64) for x in connected(rows[0], rows[1].view(np.uint64)))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([x, y.to_numpy(zero_copy_only=False)]) for x, y in zip(held, batch.columns, strict=True)]
        whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last place may go on
        if whole:
            yield links([x[:whole] for x in rows])
        held = [x[whole:] for x in rows]
    if len(held[0]):
        yield links(held)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (``a`` < ``b``) that connect all ``print`` that differ in at most four bits; they are distinct."""
    masks = []
    for pair in combinations(range(len(_SEGMENTS) - 1), 2):
        mask = sum((1 << (BITS - _SEGMENTS[k])) - (1 << (BITS - _SEGMENTS[k + 1])) for k in pair)
        masks.append(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("bigint"))
    rows = prints.select(F.posexplode(F.array(*masks)).alias("pair", "mask"), "print")
    rows = rows.select(F.xxhash64("pair", F.col("print").bitwiseAND(F.col("mask"))).alias("place"), "print")
    rows = stored(rows, "segments")
    large = stored(rows.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "large-groups")
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / BLOCK)
    rows = rows.join(small_or_shuffled(large), "place", "left").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("print"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda x: x != own)
    both = F.transform(others, lambda x: F.xxhash64("place", F.least(x, own), F.greatest(x, own)))
    place = F.explode(F.when(F.col("blocks") > 1, both).otherwise(F.array("place")))
    rows = rows.select(place.alias("place"), "print").repartition("place").sortWithinPartitions("place")
    return rows.mapInArrow(join_places, "a bigint, b bigint").distinct()


def near_fingerprints(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for each row of ``docs``.

    ``fingerprint`` is a signed 64-bit number and ``component_id`` the smallest ``doc_id`` that links lead to. A text
    of fewer than four words is one shingle; a null or empty text has fingerprint 0 and is linked like any other. Rows
    that share a ``doc_id`` are linked by their own texts only. Rows without ``doc_id`` get no component and link
    nothing. An empty table gives an empty result.
    """
    prints = text_function(lambda texts: [fingerprint(x) for x in texts], "bigint")(F.col("text"))
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), prints.alias("print")), "fingerprints")
    known = rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    known = stored(known, "distinct-fingerprints")
    parts = connect(stored(near_links(known.select("print")), "near-fingerprints"))
    parts = stored(known.join(parts.withColumnRenamed("id", "print"), "print"), "parts")
    least = stored(parts.groupBy("part").agg(F.min("id").alias("component")), "components")
    linked = stored(parts.join(small_or_shuffled(least), "part").select("print", "component"), "linked")
    moved = known.join(small_or_shuffled(linked), "print", "left").where("n > 1 or component != id")
    moved = stored(moved.select("print", F.coalesce("component", "id").alias("component")), "moved")
    joined = rows.join(small_or_shuffled(moved), "print", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return joined.select("doc_id", F.col("print").alias("fingerprint"), component.alias("component_id"))
