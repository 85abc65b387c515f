"""Plain readings, in a few lines each, of what the corpus operators return."""

import hashlib
import math
import random
import re
from collections import Counter

import xxhash

SPACE = " \t\n\x0b\x0c\r"


def prose(seed, n, words=400):
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["ka", "lo", "mi", "ter", "san"]) + str(rng.randrange(words)) for _ in range(n))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def benchmark_hits(text, items, window=13):
    """Words, words inside occurrences, and the items found."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    own, hit, found = re.findall(pattern, lower(text or "")), set(), set()
    for item, passage in items:
        test = re.findall(pattern, lower(passage or ""))
        n = min(window, len(test))
        for i in range(len(test) - n + 1 if n else 0):
            for k in range(len(own) - n + 1):
                if own[k : k + n] == test[i : i + n]:
                    hit.update(range(k, k + n))
                    found.add(item)
    return len(own), len(hit), sorted(str(x) for x in found)


def quality_counts(text):
    own = words(text)
    runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    times = Counter(runs)
    repeated = {j for i, x in enumerate(runs) if times[x] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def secrets(text):
    text, found = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def check_digit_holds(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def personal(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", m.start(), m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and check_digit_holds(digits):
            found.append(("card", m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def shingles(text):
    own = words(lower(text or ""))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def fingerprint(text):
    """The bits that over half of the hashes of a text's four-word runs have."""
    own = words(lower(text or ""))
    runs = [" ".join(own[i : i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out
