"""Shingle sets of texts and their fast similarity sketches, computed in numpy for whole batches.

A text's set holds its distinct runs of five words. Its sketch has a fixed number of coordinates. In each round every
shingle is hashed to one coordinate and a value, and a coordinate keeps the smallest value of the first round that
reaches it. After as many rounds as there are coordinates, each later round is for one coordinate that is still empty,
so that every coordinate is filled. Two texts agree in a coordinate with the probability of their Jaccard similarity,
and the share that agrees stays close to it.
"""

import numpy as np

#: Words of a shingle.
SHINGLE = 5

#: Coordinates of a sketch, one byte each.
COORDINATES = 64

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_PIECE = 1 << 20

_rng = np.random.default_rng(11)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_ROUND = _rng.integers(1, 1 << 63, 2 * COORDINATES, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(0x9E3779B97F4A7C15, _PIECE)
_DOWN = _powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), _PIECE)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(_LOWER).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, from differences of prefix sums over the joined bytes."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(lengths)
    hashes = np.empty(len(words), np.uint64)
    start = 0
    while start < len(words):
        offset = last[start] - lengths[start]
        end = max(int(np.searchsorted(last, offset + _PIECE, "right")), start + 1)
        data = np.frombuffer(b"".join(words[start:end]), np.uint8)
        up, down = (_UP, _DOWN) if len(data) <= _PIECE else (_powers(int(_UP[1]), len(data)), _powers(int(_DOWN[1]), len(data)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
        ends = last[start:end] - offset
        starts = ends - lengths[start:end]
        hashes[start:end] = (sums[ends] - sums[starts]) * down[starts] + lengths[start:end].astype(np.uint64)
        start = end
    return mixed(hashes)


def _sets_of(docs: list[list[bytes]]) -> list[np.ndarray]:
    """Shingle sets of a few documents, given their words."""
    hashes = word_hashes([word for words in docs for word in words])
    padded = np.concatenate([hashes, np.zeros(SHINGLE - 1, np.uint64)])
    total = np.full(len(hashes), SHINGLE, np.uint64)
    for k in range(SHINGLE):
        total += padded[k : k + len(hashes)] * _PLACE[k]
    total = mixed(total)
    sets, start = [], 0
    for words in docs:
        n = len(words)
        if 0 < n < SHINGLE:  # the whole text is one shingle
            own = hashes[start : start + n]
            found = mixed(np.array([n], np.uint64) + (own * _PLACE[:n]).sum(dtype=np.uint64))
        else:
            found = np.sort(total[start : start + max(0, n - SHINGLE + 1)])
            if n:
                found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        sets.append(found)
        start += n
    return sets


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the distinct shingles of each text; a null or empty text has none."""
    sets: list[np.ndarray] = []
    held: list[list[bytes]] = []
    size = 0
    for text in texts:
        held.append(words_of(text or b""))
        size += len(held[-1])
        if size >= _PIECE // 4:
            sets += _sets_of(held)
            held, size = [], 0
    return sets + _sets_of(held)


def sketch_sets(sets: list[np.ndarray]) -> list[bytes | None]:
    """Sketch of each shingle set; None for an empty one."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shingles = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = np.full((len(sets), COORDINATES), empty)
    filled = np.zeros(least.size, bool)
    for turn in range(2 * COORDINATES):
        if not len(shingles):
            break
        x = mixed(shingles ^ _ROUND[turn])
        if turn < COORDINATES:
            at = (x >> np.uint64(58)).astype(np.int64)  # the top bits choose one of the 64 coordinates
        else:
            at = np.full(len(x), turn - COORDINATES)
        flat, values = owner * COORDINATES + at, x & np.uint64(0x3FFFFFFFFFFFFFF)
        if turn:  # coordinates that an earlier round reached stay as they are
            wanted = filled[flat]
            flat, values = flat[~wanted], values[~wanted]
        np.minimum.at(least.reshape(-1), flat, values)
        filled = least.reshape(-1) != empty
        unfilled = ~filled.reshape(least.shape).all(1)[owner]
        owner, shingles = owner[unfilled], shingles[unfilled]
    lanes = (mixed(least) & np.uint64(0xFF)).astype(np.uint8)
    return [lane.tobytes() if len(own) else None for lane, own in zip(lanes, sets, strict=True)]
