"""Quality rules whose limits adapt to each language and source.

Five counts describe a text. Its length and four ratios of them are summarised per language and source by quantile
sketches: counts of documents per narrow value band, which merge by addition, in any order and after any retry, to the
same sketch. A document fails if a value lies far outside what the middle of its own group shows. The fewer documents a
group has, the more the sketch of its language, and of the whole corpus, counts.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import CONTINUATION, WHITESPACE, free_name, small_or_shuffled, stored, text_function

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rules that hold for every text, whatever its group: at least so many words, at most such a share (%) repeated.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Value bands to a unit of a ratio; a quantile is exact to one band.
BANDS = 1000

#: Documents that a wider group's sketch counts for in a group.
WIDER = 10

#: A limit lies this many times the median distance from the median away from the median. Both stay close to what good
#: texts show as long as these are the majority of a group; outer quantiles would follow a smaller share of junk.
REACH = 8.0

#: Distance that is allowed on top, so that a group of near-identical texts doesn't reject small differences. Where most
#: texts of a group have no symbol or no repeated line at all, the group shows no spread, and this alone decides.
TOLERANCE = {"word_length": 0.5, "symbol_share": 0.03, "dup_lines_per_word": 0.03, "repeat_share": 0.4, "doublings": 1.0}

#: Ratios of short texts vary more: with this many words the allowed distance is 1.4 times as large, with fewer more.
SHORT = 50

_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total, covered = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def count_text(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The five counts of one UTF-8 text, in the order of ``COUNTS``."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, WHITESPACE + CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


_count_texts = text_function(
    lambda texts: [count_text(x) for x in texts], f"struct<{','.join(f'{c}:bigint' for c in COUNTS)}>"
)


def ratios(counts: Column) -> dict[str, Column]:
    """The values that limits are set for; null without words. ``doublings`` is the binary logarithm of the words."""
    words = F.when(counts["n_words"] > 0, counts["n_words"])
    return {
        "word_length": counts["word_chars"] / words,
        "symbol_share": counts["n_symbols"] / F.when(words.isNotNull(), counts["word_chars"]),
        "dup_lines_per_word": counts["n_dup_lines"] / words,
        "repeat_share": counts["n_repeat_words"] / words,
        "doublings": F.log2(words),
    }


def _group_keys() -> list[Column]:
    return [F.coalesce(F.col("lang").cast("string"), F.lit("")), F.coalesce(F.col("source").cast("string"), F.lit(""))]


def middles(bands: DataFrame, keys: list[str]) -> DataFrame:
    """Median ``mid`` of each ratio, the median distance ``away`` from it and the texts ``n``, by ``keys``."""
    by = [*keys, "ratio"]
    merged = bands.groupBy(*by, "band").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by)

    def upper_half(value: str) -> Column:
        below = group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        return F.when(2 * F.sum("n").over(below) >= F.sum("n").over(group), F.col(value))

    out = merged.withColumn("half", upper_half("band")).withColumn("mid", F.min("half").over(group))
    out = out.withColumn("away", F.abs(F.col("band") - F.col("mid"))).withColumn("half", upper_half("away"))
    return out.groupBy(*by).agg(F.sum("n").alias("n"), (F.first("mid") / BANDS).alias("mid"), (F.min("half") / BANDS).alias("away"))


def fit_limits(docs: DataFrame, counts: Column, *, min_words: int = MIN_WORDS) -> DataFrame:
    """For every language and source of ``docs``, the middle of each ratio and the distance from it that is allowed.

    One row per (``g_lang``, ``g_source``), null keys as ''. Only texts that pass the rules for every text count, so
    junk doesn't move the limits. A group's sketch is blended with that of its language, and this with that of the
    corpus, as if the wider one added ``WIDER`` texts: it sets the limits of a tiny group and hardly touches a large one.
    """
    lang, source = _group_keys()
    found = free_name(docs, "counts")
    values = [F.struct(F.lit(name).alias("ratio"), F.floor(x * BANDS).cast("bigint").alias("band")) for name, x in ratios(F.col(found)).items()]
    bands = docs.select(lang.alias("g_lang"), source.alias("g_source"), counts.alias(found))
    bands = bands.where(~base_failed(F.col(found), min_words)).select("g_lang", "g_source", F.explode(F.array(*values)).alias("x"))
    bands = stored(bands.groupBy("g_lang", "g_source", "x.ratio", "x.band").agg(F.count("*").alias("n")), "quality-sketches")

    def blended(own: DataFrame, wider: DataFrame, keys: list[str]) -> DataFrame:
        wider = wider.select(*keys, F.col("mid").alias("wider_mid"), F.col("away").alias("wider_away"))
        share = F.col("n") / (F.col("n") + WIDER)
        both = {c: share * F.col(c) + (1 - share) * F.col(f"wider_{c}") for c in ("mid", "away")}
        return own.join(wider, keys).withColumns(both).drop("wider_mid", "wider_away")

    languages = blended(middles(bands, ["g_lang"]), middles(bands, []), ["ratio"])
    groups = blended(middles(bands, ["g_lang", "g_source"]), languages, ["g_lang", "ratio"])
    tolerance = F.create_map(*[F.lit(x) for pair in TOLERANCE.items() for x in pair])[F.col("ratio")]
    limit = F.struct("mid", (REACH * F.col("away") + tolerance).alias("distance"))
    return groups.groupBy("g_lang", "g_source").agg(F.map_from_entries(F.collect_list(F.struct("ratio", limit))).alias("limits"))


def base_failed(counts: Column, min_words: int = MIN_WORDS) -> Column:
    """Whether a text fails the rules that hold for every group."""
    return (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )


def judge_quality(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the five counts of each text, ``base_failed`` and the verdict ``kept``.

    Columns of these names are replaced. A null or empty text has no words and fails. Null languages and sources
    form groups of their own. A group in which no text passes the rules for every text has no limits, and needs
    none. Repeated rows get the same verdict; an empty table stays empty.
    """
    limits = small_or_shuffled(stored(fit_limits(docs, _count_texts(F.col("text")), min_words=min_words), "limits"))
    lang, source = _group_keys()
    measured = docs.select(
        F.struct("*").alias("row"), lang.alias("k_lang"), source.alias("k_source"), _count_texts(F.col("text")).alias("c")
    )
    joined = measured.join(
        limits, (F.col("k_lang") == F.col("g_lang")) & (F.col("k_source") == F.col("g_source")), "left"
    )
    inside, wider = F.lit(True), F.sqrt(1 + SHORT / F.greatest(F.col("c.n_words"), F.lit(1)))
    for name, value in ratios(F.col("c")).items():
        limit = F.col("limits")[name]
        inside = inside & F.coalesce(F.abs(value - limit["mid"]) <= wider * limit["distance"], F.lit(True))
    failed = base_failed(F.col("c"), min_words)
    added = {c: F.col("c")[c] for c in COUNTS} | {"base_failed": failed, "kept": ~failed & inside}
    names = {c.lower() for c in added}
    rest = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in names]
    return joined.select(*rest, *[x.alias(c) for c, x in added.items()])


def keep_good(docs: DataFrame, *, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    judged = judge_quality(docs.select(F.struct("*").alias("doc"), "text", "lang", "source"), min_words=min_words)
    return judged.where("kept").select("doc.*")
