"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a test string (a shorter item is one test string by
itself). The search looks at the last three words below its position: a shift table says how far it can jump when no
test string could end there, so most words of a clean document are never looked at. Where a test string may end, the
bucket of that three-word suffix holds the candidates, and a comparison of all words confirms an occurrence.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import free_name, stored, text_function

#: Words of a test string.
WINDOW = 13

#: Words that the shift table looks at.
BLOCK = 3

#: Benchmark text searched for in one pass; a larger benchmark takes more passes over the documents.
PASS_BYTES = 2 * 1024 * 1024

#: A document is contaminated if at least one word in this many lies in an occurrence.
CONTAMINATED_SHARE = 20

# A-Z become lower-case; digits, letters and all bytes of non-ASCII characters stay; the rest separates words.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)

RESULT = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


def words_of(text: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class TestStrings:
    """Shift table and suffix buckets of test strings of one length."""

    __test__ = False

    def __init__(self, length: int):
        self.length = length
        self.block = min(BLOCK, length)
        self.shift: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, window: tuple, item: str | None) -> None:
        block = self.block
        bucket = self.buckets[window[-block:]]
        if window not in bucket:
            bucket[window] = set()
            for end in range(block, self.length + 1):
                key = window[end - block : end]
                self.shift[key] = min(self.shift.get(key, self.length), self.length - end)
        bucket[window].add(item)

    def search(self, words: list[bytes], spans: list, items: set) -> None:
        """Append the occurrences in ``words`` to ``spans`` and their items to ``items``."""
        length, block, shift, buckets = self.length, self.block, self.shift, self.buckets
        longest, end, n = length - block + 1, length, len(words)
        while end <= n:
            suffix = tuple(words[end - block : end])
            jump = shift.get(suffix, longest)
            if jump:
                end += jump
                continue
            found = buckets[suffix].get(tuple(words[end - length : end]))
            if found is not None:
                items.update(found)
                if spans and spans[-1][0] <= end - length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - length, end])
            end += 1


def index_items(items: list[tuple], window: int = WINDOW) -> list[TestStrings]:
    """Search tables over (item id, text) pairs, one for each length of test string."""
    tables: dict[int, TestStrings] = {}
    for item, text in items:
        words = words_of(text or b"")
        length = min(window, len(words))
        if length:
            table = tables.setdefault(length, TestStrings(length))
            for start in range(len(words) - length + 1):
                table.add(tuple(words[start : start + length]), item)
    return list(tables.values())


def merged(spans: list) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def search_batch(items: list[tuple], window: int):
    """Function over batches of texts that adds the occurrences of ``items`` to what earlier passes found."""
    tables: list[TestStrings] = []

    def search(texts: list, before: list) -> list:
        if not tables:
            tables.extend(index_items(items, window))
        out = []
        for text, earlier in zip(texts, before, strict=True):
            words = words_of(text or b"")
            spans, found = [], set()
            for table in tables:
                own: list = []
                table.search(words, own, found)
                spans += own
            if earlier:
                spans += [[x["start"], x["end"]] for x in earlier["spans"]]
                found.update(earlier["items"])
            out.append((len(words), merged(spans), sorted(x for x in found if x is not None)))
        return out

    return search


def benchmark_passes(benchmark: DataFrame, pass_bytes: int):
    """The (item id as text, UTF-8 text) pairs of ``benchmark`` in lists of bounded size."""
    batch, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator()
    for item, text in rows:
        batch.append((item, bytes(text or b"")))
        size += len(text or b"")
        if size >= pass_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``spans`` (merged word ranges that lie in occurrences, end exclusive), ``n_hit`` (words in
    them), ``items`` (sorted ids of the items found) and ``contaminated``; columns of these names are replaced.
    A null or empty text has no words and is never contaminated. Rows are never merged or dropped, so repeated rows
    each get their result. Items without words are never found, and an item without id counts its words but is not
    listed. An empty benchmark finds nothing. The benchmark may have any size: it is searched for in passes.
    """
    found = free_name(docs, "found")
    out = docs.withColumn(found, F.lit(None).cast(RESULT))
    passes = 0
    for items in benchmark_passes(benchmark, pass_bytes):
        if passes:
            out = stored(out, "benchmark-pass")
        out = out.withColumn(found, text_function(search_batch(items, window), RESULT)(F.col("text"), F.col(found)))
        passes += 1
    if not passes:
        out = out.withColumn(found, text_function(search_batch([], window), RESULT)(F.col("text"), F.col(found)))
    spans = F.col(found)["spans"]
    n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    result = {"n_words": F.col(found)["n_words"], "spans": spans, "n_hit": n_hit, "items": F.col(found)["items"]}
    result["contaminated"] = (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col(found)["n_words"])
    return out.withColumns(result).drop(found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    flag = free_name(docs, "in_benchmark")
    added = find_benchmark_text(docs.select(F.struct("*").alias("row"), "text"), benchmark)
    return added.withColumn(flag, F.col("contaminated")).where(~F.col(flag)).select("row.*")
