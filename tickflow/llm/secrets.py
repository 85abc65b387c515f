"""Secret scans: a keyword automaton finds where a secret could start, anchored patterns look only there.

One pass of an Aho-Corasick automaton over the text reports every keyword that opens a secret. Runs of hexadecimal
digits have no keyword; on an image of the text in which all those digits are one letter, a long enough run is itself
a keyword. Each hit is then matched by the pattern of its kind at exactly that position. Tokens of formats that embed
a checksum count only if the checksum is right.
"""

import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import free_name, in_code_points, text_function

#: Shortest secret of each kind, in bytes of what the pattern captures.
SHORTEST = {"assign": 12, "access": 18, "hex": 16}

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked")

_ASSIGN = re.compile(
    rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
# A prefix, 30 random characters and their CRC-32 as six base-62 digits.
_CHECKED = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_HEX_IMAGE = bytes(0x68 if c in b"0123456789abcdef" else 0x20 for c in range(256))
_HEX_RUN = b"h" * SHORTEST["hex"]

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}

RESULT = "array<struct<kind:string,start:bigint,end:bigint>>"


def automaton() -> ahocorasick.Automaton:
    """The automaton over all keywords; each reports its kind and length."""
    words = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def checksum_holds(random: bytes, check: bytes) -> bool:
    """Whether ``check`` is the CRC-32 of ``random`` in six base-62 digits."""
    value, digits = zlib.crc32(random), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(_BASE62[digit])
    return bytes(reversed(digits)) == check


def find_secrets(text: bytes, words: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """The (kind, start, end) of all secrets of a UTF-8 text, in code points, by start and then kind."""
    spans = []
    free = dict.fromkeys(KINDS, 0)  # matches of a kind don't overlap
    # Latin-1 gives one character for each byte, so the automaton's positions are byte positions.
    for last, (kind, length) in words.iter(text.lower().decode("latin-1")):
        start = last + 1 - length
        if start < free[kind]:
            continue
        if kind == "assign":
            match = _ASSIGN.match(text, start)
            good = match and len(match[2]) >= SHORTEST[kind]
        elif kind == "access":
            match = _ACCESS.match(text, start)
            good = match and len(match[0]) >= SHORTEST[kind]
        else:
            match = _CHECKED.match(text, start)
            good = match and checksum_holds(match[1], match[2])
        if match:
            free[kind] = match.end()
        if good:
            spans.append((kind, start, match.end()))
    image = text.translate(_HEX_IMAGE)
    start = image.find(_HEX_RUN)
    while start >= 0:
        end = _HEX.match(text, start).end()
        spans.append(("hex", start, end))
        start = image.find(_HEX_RUN, end)
    return in_code_points(text, sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]))))


def _find_all(texts: list) -> list:
    words = automaton()
    return [find_secrets(x or b"", words) for x in texts]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``secrets``: (kind, start, end) of each secret in ``text``, replacing one of that name.

    Kinds are ``assign`` (a value given to a password, secret, token or key), ``access`` (an access key id), ``hex``
    (a long run of hexadecimal digits) and ``checked`` (a token whose embedded checksum is right). Spans of one kind
    don't overlap. A null or empty text has none. Texts of any length are read whole; repeated rows stay.
    """
    return docs.withColumn("secrets", text_function(_find_all, RESULT)(F.col("text")))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans are replaced once."""
    hidden = mask.encode()

    def redact(texts: list) -> list:
        words = automaton()
        out = []
        for text in texts:
            spans = find_secrets(text, words) if text else []
            if spans:
                shown, parts, done = text.decode(), [], 0
                for _, start, end in spans:
                    if start >= done:
                        parts += [shown[done:start].encode(), hidden]
                    done = max(done, end)
                text = b"".join([*parts, shown[done:].encode()])
            out.append(text if text is None else text.decode())
        return out

    name = free_name(docs, "redacted")
    return docs.withColumn(name, text_function(redact, "string")(F.col("text"))).withColumn("text", F.col(name)).drop(name)
