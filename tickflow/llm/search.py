"""Ranked lexical search for many queries at once, which share the work on terms that they have in common.

Queries over one corpus repeat each other's words. So sets of terms that several queries share are mined first: pairs of
terms next to each other, then pairs of such pairs, and so on. This gives a graph in which each set is the sum of two
smaller ones. For every block of documents the scores of single terms are computed once, each shared set once from its
two parts, and each query from the few sets that are left of it.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import stored, text_function
from tickflow.llm.decontamination import PASS_BYTES, benchmark_passes, words_of

#: Documents returned for each query.
BEST = 10

#: Memory for the scores of a block of documents.
BLOCK_BYTES = 32 * 1024 * 1024

#: How much of a document's length, relative to the mean, counts against it (in percent).
LENGTH_PERCENT = 75

RESULT = "struct<n:bigint,terms:array<int>,times:array<bigint>>"


def shared_sets(queries: list[list[int]], terms: int) -> tuple[list[list[tuple[int, int]]], list[list[int]]]:
    """Sets of terms that queries share, and the queries written with them.

    Terms are numbered from 0, sets from ``terms`` on. Each round returns the pairs that its sets join; pairs are made
    of terms and of sets of earlier rounds. Terms may be repeated in a query, and each is counted once in its result.
    """
    often = Counter(term for query in queries for term in set(query))
    queries = [sorted(query, key=lambda term: (-often[term], term)) for query in queries]
    rounds, known = [], terms
    while True:
        times = Counter(pair for query in queries for pair in set(zip(query, query[1:], strict=False)))
        numbers: dict[tuple[int, int], int] = {}
        written = []
        for query in queries:
            out, i = [], 0
            while i < len(query):
                pair = tuple(query[i : i + 2])
                if times[pair] > 1:
                    out.append(numbers.setdefault(pair, known + len(numbers)))
                    i += 2
                else:
                    out.append(query[i])
                    i += 1
            written.append(out)
        if not numbers:
            return rounds, queries
        rounds.append(list(numbers))
        known, queries = known + len(numbers), written


def best_rows(item: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> list[np.ndarray]:
    """The ``most`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < most
    return [item[kept], score[kept], doc[kept]]


def score_batches(
    queries: list[list[int]], weights: np.ndarray, docs: int, words: int, most: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function over (doc_id, n, terms, times) rows that returns the best documents of each query in a partition."""
    rounds, written = shared_sets(queries, len(weights))
    nodes = len(weights) + sum(map(len, rounds))
    asked = np.array([i for i, query in enumerate(written) if query], np.int64)  # queries without terms find nothing
    parts = np.array([x for query in written for x in query], np.int64)
    bounds = np.cumsum([0, *[len(query) for query in written if query]])[:-1]
    size = max(1, BLOCK_BYTES // (8 * (nodes + len(parts))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64)] * 3
        least = np.ones(len(queries), np.int64)  # the score that a document needs to be among the best
        for batch in (whole.slice(k, size) for whole in batches for k in range(0, whole.num_rows, size)):
            ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            terms, tf = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            at = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * docs // words
            scores = np.zeros((nodes, len(ids)), np.int64)
            scores[terms, at] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[at]))
            start = len(weights)
            for pairs in rounds:
                one, two = np.array(pairs).T
                scores[start : start + len(pairs)] = scores[one] + scores[two]
                start += len(pairs)
            totals = np.add.reduceat(scores[parts], bounds, axis=0)
            item, doc = np.nonzero(totals >= least[asked][:, None])
            new = [asked[item], totals[item, doc], ids[doc]]
            best = best_rows(*[np.concatenate(x) for x in zip(best, new, strict=True)], most)
            full = np.bincount(best[0], minlength=len(queries)) == most
            last = np.searchsorted(best[0], np.arange(len(queries)), "right") - 1
            least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item", "score", "doc_id"])

    return scan


def search_pass(docs: DataFrame, items: list[tuple], most: int) -> DataFrame:
    """(``item``, ``score``, ``doc_id``) of the best documents, for queries of bounded size; ``item`` is their place."""
    words = [words_of(text) for _, text in items]
    number = {word: i for i, word in enumerate(sorted({x for query in words for x in query}))}

    def count(texts: list) -> list:
        out = []
        for text in texts:
            own = words_of(text or b"")
            found = Counter(filter(number.__contains__, own))
            out.append((len(own), [number[word] for word in found], list(found.values())))
        return out

    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_function(count, RESULT)(F.col("text")).alias("x"))
    counted = stored(counted.select("doc_id", "x.*"), "query-terms")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    n = total["docs"]
    weights = np.full(len(number), math.floor(1000 * math.log(2 * n + 2)), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    scan = score_batches([[number[x] for x in query] for query in words], weights, n, total["words"] or 1, most)
    wanted = counted.where("doc_id is not null and size(terms) > 0")
    return wanted.mapInArrow(scan, "item bigint, score bigint, doc_id bigint")


def rank_documents(docs: DataFrame, queries: DataFrame, *, most: int = BEST, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The ``most`` best documents of each query: (``item_id``, ``rank``, ``doc_id``, ``score``), rank 1 the highest.

    ``queries`` has ``item_id`` and ``text``. Rare terms and repeated ones score higher, long documents lower; only
    documents that share a term are listed, equal scores by ascending ``doc_id``. Rows of ``queries`` that share an id
    are one query with the terms of all their different texts. Rows of ``docs`` that share a ``doc_id`` are ranked each
    by itself, and those without one count for the statistics but are not listed. Null and empty texts have no terms.
    Queries may have any size: they are asked in passes.
    """
    spark = docs.sparkSession
    texts = F.array_join(F.sort_array(F.collect_set(F.col("text").cast("string"))), " ")
    asked = queries.groupBy("item_id").agg(texts.alias("text"))
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = spark.createDataFrame([], "item_id string, rank int, doc_id bigint, score bigint")
    for items in benchmark_passes(asked, pass_bytes):
        best = search_pass(docs, items, most).withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "item bigint, item_id string")
        named = best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = found.unionByName(stored(named, "ranked"))
    return found.withColumn("item_id", F.col("item_id").cast(queries.schema["item_id"].dataType))
