"""Language identification by error-correcting output codes over hashed letter trigrams.

Each language has a codeword of bits, and one binary classifier per bit predicts it from the trigrams of a text. A
text gets the language whose codeword has the smallest loss, each bit weighted by how well it is predicted on rows
that its classifier didn't see. Codewords differ in several bits, so a wrong bit or two doesn't change the answer.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.common import free_name, text_function

#: Trigram buckets.
BUCKETS = 1 << 14

#: Labelled rows that the classifiers learn from at most (on average), the same number for each language.
SAMPLE_ROWS = 2000

#: Ridge penalty of the binary classifiers.
PENALTY = 1.0

#: Loss difference between the two best languages below which a text is flagged as ambiguous.
AMBIGUOUS = 0.1

#: Answer for texts without letters.
UNKNOWN = "und"

# Letters count in lower case, bytes of non-ASCII characters as they are, all else as space.
_LETTERS = np.array(
    [c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)], np.uint32
)
_PIECE = 1 << 20


def trigram_counts(text: bytes) -> np.ndarray:
    """Trigrams of a UTF-8 text by bucket, scaled to length 1; long texts are counted piece by piece."""
    counts = np.zeros(BUCKETS)
    padded = b" " + text + b" "
    for start in range(0, len(padded) - 2, _PIECE):
        x = _LETTERS[np.frombuffer(padded, np.uint8, min(_PIECE + 2, len(padded) - start), start)]
        grams = x[:-2] | x[1:-1] << 8 | x[2:] << 16
        counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
    return counts / max(np.sqrt(counts @ counts), 1.0)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages; of many seeded draws, the one with the largest distance."""
    bits = max(7, int(np.ceil(4 * np.log2(max(n, 2)))))
    rng, best, best_distance = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = np.where(rng.random((n, bits)) < 0.5, -1.0, 1.0)
        apart = (bits - code @ code.T) / 2 + np.eye(n) * bits
        distance = apart.min() - (np.abs(code.sum(0)) == n).sum()  # a bit that is the same for all tells nothing
        if distance > best_distance:
            best, best_distance = code, distance
    return best


@dataclass
class LanguageModel:
    """Codewords, classifier weights by bucket and bit, and the trust in each bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the next language is about as near."""
        bits = trigram_counts(text) @ self.weights
        losses = np.maximum(0, 1 - self.code * bits) @ self.trust
        order = np.argsort(losses, kind="stable")
        chance = np.exp(-8 * (losses - losses[order[0]]))
        close = len(order) > 1 and losses[order[1]] - losses[order[0]] < AMBIGUOUS
        return self.languages[order[0]], float(1 / chance.sum()), bool(close)


def fit_language_model(labelled: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model learned from ``text`` and ``lang`` of ``labelled``; None if no row has both.

    The sample is drawn by a hash of the text, so it is the same in every run, and holds each text once for a language,
    however many copies there are. What reaches the driver is its
    trigram counts: ``sample_rows`` rows of bounded size, whatever the size of the table or of a text.
    """
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, sample_rows / len(languages) / sizes[k])])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    packed = text_function(lambda texts: [trigram_counts(x).astype(np.float16).tobytes() for x in texts], "binary")
    sample = rows.where(chance < share[F.col("lang")]).distinct().select("lang", packed(F.col("text")).alias("x")).collect()
    if not sample:
        return None
    x = np.empty((len(sample), BUCKETS), np.float32)
    for i, row in enumerate(sample):
        x[i] = np.frombuffer(row["x"], np.float16)
    code = codewords(len(languages))
    wanted = code[[languages.index(row["lang"]) for row in sample]]
    inverse = np.linalg.inv((x @ x.T).astype(np.float64) + PENALTY * np.eye(len(x)))
    dual = inverse @ wanted
    unseen = wanted - dual / np.diag(inverse)[:, None]  # prediction for each row by a model fitted without it
    right = (np.sign(unseen) == wanted).mean(0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(languages, code, x.T @ dual.astype(np.float32), trust / trust.sum())


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; columns of these names are replaced.

    Only ``text`` is looked at, all of it. A null text, one without letters, and any text if there is no model, gets
    ``und``, score 0 and isn't ambiguous.
    """

    def predict(texts: list) -> list:
        return [(UNKNOWN, 0.0, False) if x is None or model is None else model.predict(x) for x in texts]

    guess = text_function(predict, "struct<lang_pred:string,score:double,ambiguous:boolean>")
    name = free_name(docs, "guess")
    has_letter: Column = F.col("text").rlike(r"\p{L}")
    found = docs.withColumn(name, guess(F.when(has_letter, F.col("text"))))
    return found.withColumns({c: F.col(name)[c] for c in ("lang_pred", "score", "ambiguous")}).drop(name)
