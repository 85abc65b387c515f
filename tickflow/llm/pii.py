"""Personal data: exact patterns, and a conditional random field for forms that the patterns don't cover.

The random field labels words that hold a digit or an at sign, and those around a spelled-out dot, as in an address that
is written to be heard; all others are outside by definition, so each run of such words is decoded by itself, with its
neighbours as features. It is trained on the small labelled table below and
decoded by Viterbi's algorithm for whole batches of runs at once. What it proposes must still look like its kind: a
card number needs a right check digit, an address valid parts, a phone number 7 to 15 digits.
"""

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import in_code_points, text_function

KINDS = ("email", "ip", "card", "phone")
LABELS = ("outside", *KINDS)

#: Training lines, made up. Words of personal data are marked as kind{...}.
LABELLED = """
call me at phone{(555) 201-4477} after lunch
phone phone{555-201-3344} or write
my number is phone{555 310 2299} thanks
tel phone{030 5550 1988} office
telephone phone{(030) 555-01-77} ask for details
fax phone{0221/555013} only
mobile phone{0171-5550199} in the evening
ring phone{(212) 555-0143} today
reach us on phone{212.555.0187} any time
the desk phone{(44) 5550-1122} is open
from phone{+1 (415) 555-0101} this morning
dial phone{+49 30 5550122} now
mail email{ann.lee@mail.example.org} please
write to email{b.roy77@post.example.com} soon
contact email{info@example.net} for help
and email{sales-9@shop.example.com} again
server ip{10.20.30.41} is down
from ip{192.0.2.17} to ip{198.51.100.9} blocked
host ip{203.0.113.77} answered
card card{4111 1111 1111 1111} was charged
visa card{4111-1111-1111-1111} ends soon
paid with card{4012888888881881} online
number card{5500005555555559} on file
write to email{ann at example dot org} please
my mail is email{b.roy (at) post (dot) example (dot) com} thanks
or email{carla [at] shop [dot] example [dot] net} for prices
reach email{dana77 AT mail DOT example DOT org} any time
send it to email{erik dot lund at example dot com} today
she looked at the red dot on the map
a polka dot dress at the shop
they met at noon on the dot and left
the dot at the end of a line
call phone{+1 (415) 555-0133} card{4111111111111111} ip{192.0.2.44} all mine
in 2019 there were 12 cases
on 2024-05-17 at 10:45 we met
version 2.0. of the licence
release 10.4.2 and 11.0 came out
page 118 of 240 shows 35% less
it cost 1,299.00 or $45.50 then
order 20240517-0042 was sent
chapter 3 section 4.1 item 12
the 1990s and 2000s were fine
scores 3-1 and 2-2 in 1998
password=8f3c01d9a2b47e55 is set
token = "b1946ac92492d2347c6235b4d2611184" was kept
key 9e107d9d372bb6826bd81d3542a419d6 too
id 123456789012 and 98765432 are not numbers to call
invoice 4471-2231-09 total 310.20
4040 4041 4042 4043 were listed
isbn 978-3-16-148410-0 in print
between 100 and 200 or 300-400 items
"""

_MARK = re.compile(r"(\w+)\{([^}]*)\}")
_VALUE = re.compile(rb"[0-9@]+")
_DOT = re.compile(rb"(?<![^\s(\[{<])dot(?![^\s)\]}>])", re.I)
_BRACKETS = b"()[]{}<>"
_SPOKEN = {b"at": b"@", b"dot": b"."}
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_SPACE = frozenset(b" \t\n\x0b\x0c\r")
_EDGES = b".,;:!?\"'<>[]{}"
_SHAPE = bytes(0x64 if 0x30 <= c <= 0x39 else 0x61 if c >= 0x80 or bytes([c]).isalpha() else c for c in range(256))

RESULT = "struct<base:array<struct<kind:string,start:bigint,end:bigint>>,added:array<struct<kind:string,start:bigint,end:bigint>>>"


def digits_of(text: bytes) -> bytes:
    return bytes(c for c in text if 0x30 <= c <= 0x39)


def valid_part(digits: bytes) -> bool:
    """Whether digits are a number up to 255."""
    short = digits.lstrip(b"0") or b"0"
    return len(short) <= 3 and int(short) <= 255


def luhn(digits: bytes) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = (c - 48) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def pattern_spans(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) in bytes of all pattern matches, by kind and start. Linear in the text, whatever it holds."""
    spans = []
    at, free = text.find(b"@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append(("email", start, free))
        at = text.find(b"@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(valid_part(p) for p in m[0].split(b".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def word_around(text: bytes, at: int) -> tuple[int, int]:
    """Start and end of the word that holds a position; both are the same on white space."""
    start = end = at
    while start and text[start - 1] not in _SPACE and text[at] not in _SPACE:
        start -= 1
    while end < len(text) and text[end] not in _SPACE:
        end += 1
    return start, end


def value_runs(text: bytes) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that may be personal data, as (start, end) of each word.

    These are words that hold a digit or an at sign, and a spelled-out dot with three words before and one after it.
    """
    words, done = set(), -1
    for m in _VALUE.finditer(text):
        if m.start() >= done:
            start, done = word_around(text, m.start())
            words.add((start, done))
    for m in _DOT.finditer(text):
        around = [word_around(text, m.start())]
        for _ in range(3):
            if around[0][0] > 1:
                around.insert(0, word_around(text, around[0][0] - 2))
        if around[-1][1] + 1 < len(text):
            around.append(word_around(text, around[-1][1] + 1))
        words.update(x for x in around if x[0] < x[1])
    runs: list[list[tuple[int, int]]] = []
    for start, done in sorted(words):
        if runs and start - runs[-1][-1][1] == 1:
            runs[-1].append((start, done))
        else:
            runs.append([(start, done)])
    return runs


def word_before(text: bytes, start: int) -> str:
    """The last word before a position, in lower case and without punctuation."""
    while start and text[start - 1] in _SPACE:
        start -= 1
    begin, end = word_around(text, start - 1) if start else (0, 0)
    return text[begin:end].strip(_EDGES).lower().decode("latin-1")


def run_features(text: bytes, run: list[tuple[int, int]]) -> list[list[str]]:
    """Names of the features that each word of a run has."""
    out, cue = [], word_before(text, run[0][0])
    for i, (start, end) in enumerate(run):
        word = text[start:end].strip(_EDGES)
        shape = word.translate(_SHAPE).decode("latin-1")
        short = re.sub(r"(.)\1+", r"\1", shape)
        digits = sum(c == "d" for c in shape)
        before = "" if not i else "+"
        out.append(["", f"shape {shape}", f"short {short}", f"digits {digits}", f"short {short} {before}"])
        if not i:
            out[-1].append(f"cue {cue}")
    spoken = [text[start:end].strip(_BRACKETS).lower() for start, end in run]
    for i, own in enumerate(out):
        for step in (-3, -2, -1, 0, 1, 2):
            if 0 <= i + step < len(run) and spoken[i + step] in _SPOKEN:
                own.append(f"{spoken[i + step].decode()} {step}")
    return out


def labelled_runs(table: str = LABELLED) -> list[tuple[list[list[str]], list[int]]]:
    """Features and labels of the runs of a labelled table."""
    out = []
    for line in table.strip().split("\n"):
        plain, labels, done = "", {}, 0
        for m in _MARK.finditer(line):
            plain += line[done : m.start()]
            labels.update({i: LABELS.index(m[1]) for i in range(len(plain), len(plain) + len(m[2]))})
            plain, done = plain + m[2], m.end()
        text = (plain + line[done:]).encode()
        for run in value_runs(text):
            out.append((run_features(text, run), [labels.get(start, 0) for start, _ in run]))
    return out


class RandomField:
    """A linear-chain conditional random field over runs of words."""

    def __init__(self, runs: list[tuple[list[list[str]], list[int]]], *, steps: int = 150, rate: float = 0.5):
        names = sorted({f for features, _ in runs for word in features for f in word})
        self.index = {name: i for i, name in enumerate(names)}
        self.emit = np.zeros((len(names) + 1, len(LABELS)))  # the last row is for features never seen
        self.step = np.zeros((len(LABELS), len(LABELS)))
        for _ in range(steps):
            emit, step = -0.01 * self.emit, -0.01 * self.step
            for features, labels in runs:
                self._gradient(features, labels, emit, step)
            self.emit += rate * emit / len(runs) ** 0.5
            self.step += rate * step / len(runs) ** 0.5
            self.emit[-1] = 0

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[[self.index.get(f, -1) for f in word]].sum(0) for word in features])

    def _gradient(self, features: list, labels: list, emit: np.ndarray, step: np.ndarray) -> None:
        """Add what was observed less what the model expects, from the forward and backward sums of one run."""
        scores = self.scores(features)
        forward, backward = [scores[0]], [np.zeros(len(LABELS))]
        for x in scores[1:]:
            forward.append(x + np.logaddexp.reduce(forward[-1][:, None] + self.step, axis=0))
        for x in scores[:0:-1]:
            backward.append(np.logaddexp.reduce(self.step + x + backward[-1], axis=1))
        backward.reverse()
        total = np.logaddexp.reduce(forward[-1])
        for i, word in enumerate(features):
            miss = -np.exp(forward[i] + backward[i] - total)
            miss[labels[i]] += 1
            np.add.at(emit, [self.index[f] for f in word], miss)
            if i:
                pair = forward[i - 1][:, None] + self.step + scores[i] + backward[i] - total
                step -= np.exp(pair)
                step[labels[i - 1], labels[i]] += 1

    def decode(self, runs: list[list[list[str]]]) -> list[np.ndarray]:
        """Best labels of each run; runs of one length are decoded together."""
        by_length = defaultdict(list)
        for i, run in enumerate(runs):
            by_length[len(run)].append(i)
        out: list = [None] * len(runs)
        for length, members in by_length.items():
            scores = np.array([self.scores(runs[i]) for i in members])
            best, back = scores[:, 0], []
            for t in range(1, length):
                through = best[:, :, None] + self.step
                back.append(through.argmax(1))
                best = through.max(1) + scores[:, t]
            path = [best.argmax(1)]
            for choice in reversed(back):
                path.append(choice[np.arange(len(members)), path[-1]])
            for i, labels in zip(members, np.array(path[::-1]).T, strict=True):
                out[i] = labels
        return out


def plausible(kind: str, value: bytes) -> bool:
    """Whether a proposed value can be of its kind."""
    digits = digits_of(value)
    if kind == "email":
        parts = [_SPOKEN.get(x.strip(_BRACKETS).lower(), x) for x in value.split()]
        return _EMAIL.fullmatch(b"".join(parts)) is not None
    if kind == "ip":
        parts = value.split(b".")
        return len(parts) == 4 and all(p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits) and not value.strip(b"0123456789 -./")
    return 7 <= len(digits) <= 15 and len(value) <= 2 * len(digits) and not value.strip(b"0123456789 ()+-./")


def proposed_spans(text: bytes, runs: list, labels: list, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Plausible spans of equal neighbouring labels that touch no pattern match."""
    out = []
    for run, found in zip(runs, labels, strict=True):
        i = 0
        while i < len(run):
            j = i + 1
            while j < len(run) and found[j] == found[i]:
                j += 1
            if found[i]:
                start, end = run[i][0], run[j - 1][1]
                value = text[start:end]
                start, end = start + len(value) - len(value.lstrip(_EDGES)), end - len(value) + len(value.rstrip(_EDGES))
                free = all(end <= s or e <= start for _, s, e in known)
                if free and plausible(LABELS[found[i]], text[start:end]):
                    out.append((LABELS[found[i]], start, end))
            i = j
    return sorted(out, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal``: the spans that patterns find (``base``) and those that only the model finds (``added``).

    Each is a list of (kind, start, end) in code points, by kind (email, ip, card, phone) and start; a column of this
    name is replaced. A null or empty text has no spans. Whole texts are read, and repeated rows stay.
    """
    model = RandomField(labelled_runs())

    def find(texts: list) -> list:
        texts = [x or b"" for x in texts]
        runs = [value_runs(x) for x in texts]
        labels = iter(model.decode([run_features(x, run) for x, own in zip(texts, runs, strict=True) for run in own]))
        out = []
        for text, own in zip(texts, runs, strict=True):
            base = pattern_spans(text)
            added = proposed_spans(text, own, [next(labels) for _ in own], base)
            out.append((in_code_points(text, base), in_code_points(text, added)))
        return out

    return docs.withColumn("personal", text_function(find, RESULT)(F.col("text")))
