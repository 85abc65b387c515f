"""Reproducible exact-size sampling: the split of merged trades into streamed and batch shares.

Every row gets a seeded 53-bit hash of its whole content. The streamed share
is the ``m = round_half_even(fraction * N)`` rows with the smallest hashes, so
the choice depends only on the data and the seed, never on partitioning or
on the run. The cut-off hash is found with the distributed rank search, so no
global sort or single-task limit is needed.

Rows whose hash equals the cut-off are almost always one row. When several
identical rows share it (a repeated row may be a large share of the table),
they are counted per content and exactly the missing number of copies is
marked; which identical copies are marked cannot be told apart in the result.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.quantiles import kth_smallest
from tickflow.operators.rows import COPY_CHUNK, replicate

HASH_BITS = 53  # integers below 2**53 are exact as doubles


def sample_size(n: int, fraction: float) -> int:
    """round(fraction * n) with halves to even, computed exactly."""
    x = Fraction(str(fraction)) * n
    floor = x.numerator // x.denominator
    rest = x - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        return floor + 1
    return floor


def row_hash(columns: list[str], seed: int) -> F.Column:
    """Seeded content hash of the row as a non-negative integer-valued double."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(h, F.lit(2**HASH_BITS)).cast("double")


def split_sample(
    df: DataFrame, fraction: float = 0.05, seed: int = 42, flag: str = "streamed", hashes: DataFrame | None = None
) -> DataFrame:
    """Every row of ``df`` once, plus a boolean ``flag`` set on exactly round(fraction * N) rows.

    The search for the cut-off reads the hash of every row several times. ``hashes`` may give them as a stored table
    of one column ``__h`` (``row_hashes``), which is then all that those passes read.
    """
    columns = df.columns
    hashed = df.withColumn("__h", row_hash(columns, seed))
    hashes = hashed.select("__h") if hashes is None else hashes
    n = hashes.count()
    m = sample_size(n, fraction)
    if m == 0:
        return df.withColumn(flag, F.lit(False))
    if m == n:
        return df.withColumn(flag, F.lit(True))
    cut = kth_smallest(hashes, "__h", [m - 1], count=n)[m - 1]
    counts = hashes.agg(
        F.count_if(F.col("__h") < F.lit(cut)).alias("below"), F.count_if(F.col("__h") == F.lit(cut)).alias("tied")
    ).first()
    need = m - counts["below"]
    if need == counts["tied"]:
        return hashed.select(*columns, (F.col("__h") <= F.lit(cut)).alias(flag))
    rest = hashed.where(F.col("__h") != F.lit(cut)).select(*columns, (F.col("__h") < F.lit(cut)).alias(flag))
    return rest.unionByName(_mark_ties(hashed.where(F.col("__h") == F.lit(cut)), columns, need, seed, flag))


def row_hashes(df: DataFrame, seed: int = 42) -> DataFrame:
    """The content hash of every row as the one column ``__h``, to be stored before splitting a large table."""
    return df.select(row_hash(df.columns, seed).alias("__h"))


def _mark_ties(ties: DataFrame, columns: list[str], need: int, seed: int, flag: str) -> DataFrame:
    """Exactly ``need`` of the rows sharing the cut-off hash marked, by counts of identical rows.

    Rows sharing a 53-bit content hash are, but for a rare collision, copies of
    one row, so only how many copies of each content are marked matters. The
    copies are counted per content (pre-aggregated per task, so a content held
    by a third of the table costs little), the marked number is assigned in the
    order of a second seeded hash, and the copies are emitted again in chunks
    spread over tasks. The result is the same on every run and retry.
    """
    second = F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in columns])
    variants = ties.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")).withColumn("__h2", second)
    # The window holds one row for each different content with the same 53-bit hash: one, but for collisions.
    earlier = Window.partitionBy(F.lit(0)).orderBy("__h2", *columns).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(need) - F.coalesce(F.sum("__n").over(earlier), F.lit(0))
    taken = variants.withColumn("__take", F.greatest(F.lit(0), F.least("__n", left)))
    shares = F.array(
        F.struct(F.lit(True).alias(flag), F.col("__take").alias("__copies")),
        F.struct(F.lit(False).alias(flag), (F.col("__n") - F.col("__take")).alias("__copies")),
    )
    counted = taken.select(*columns, F.explode(shares).alias("__share")).select(*columns, "__share.*")
    return replicate(counted, "__copies", COPY_CHUNK)
