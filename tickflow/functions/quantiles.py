"""Exact and approximate percentiles that stay distributed at any column size.

Spark's exact ``percentile`` keeps every distinct value of a group in one task,
which does not hold up when a column, or one group of it, has billions of
values. ``exact_percentiles`` instead finds the needed order statistics by
narrowing:

1. one aggregation counts the non-null values of each column (and group);
2. while the candidate range of a wanted rank holds more than
   ``collect_limit`` values, an approximate percentile (rank error at most
   1/accuracy of the range) proposes a tighter range around it, and one
   counting pass checks that the rank really lies inside it;
3. once the range is small, its values are sorted inside one aggregation and
   the wanted elements are picked out.

Every pass is an ordinary partial/final aggregation, so memory per task is
bounded by ``accuracy`` and ``collect_limit``, and only a handful of numbers
per column reach the driver. Percentiles interpolate linearly between order
statistics, like pandas' default and SQL ``percentile_cont``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
DEFAULT_COLLECT_LIMIT = 1_000_000  # values sorted in one task once a range is this small
GROUPS_AT_ONCE = 64  # groups searched together, so the query text stays short


@dataclass
class _Target:
    """One wanted order statistic of one (group, column)."""

    group: object
    column: str
    rank: int  # 0-based rank among the non-null values
    lo: float | None = None  # values considered: lo <= v <= hi
    hi: float | None = None
    below: int = 0  # values strictly below the range
    inside: int = 0  # values within the range
    value: float | None = None
    done: bool = False
    misses: int = 0  # proposals that didn't hold the rank; each doubles the margin of the next


def _value(column: str) -> Column:
    c = F.col(column).cast("double")
    return F.when(~F.isnan(c), c)


def _in_group(group_col: str | None, group) -> Column:
    if group_col is None:
        return F.lit(True)
    return F.col(group_col).eqNullSafe(F.lit(group))


def _in_range(t: _Target) -> Column:
    v = _value(t.column)
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def _counts(df: DataFrame, columns: list[str], group_col: str | None) -> list[tuple[object, str, int]]:
    aggs = [F.count(_value(c)).alias(f"n{i}") for i, c in enumerate(columns)]
    if group_col is None:
        row = df.agg(*aggs).first()
        return [(None, c, int(row[f"n{i}"])) for i, c in enumerate(columns)]
    rows = df.groupBy(group_col).agg(*aggs).collect()
    return [(r[group_col], c, int(r[f"n{i}"])) for r in rows for i, c in enumerate(columns)]


GRID = 256  # proposal percentiles per range: 0, 1/GRID, ..., 1


def _ranges(targets: list[_Target]) -> dict[tuple, list[_Target]]:
    """Targets grouped by the (group, column, range) they search, so each range is read once."""
    out: dict[tuple, list[_Target]] = {}
    for t in targets:
        out.setdefault((t.group, t.column, t.lo, t.hi), []).append(t)
    return out


WIDE_RANGES = 32  # up to this many ranges are sketched as separate aggregates


def _long_form(df: DataFrame, ranges: dict[tuple, list[_Target]], group_col: str | None) -> DataFrame:
    """(rid, v): each value once per searched range that holds it.

    Rows outside every range are dropped first, so once the ranges are narrow
    only their few values are expanded.
    """
    entries, held_by_any = [], F.lit(False)
    for rid, ts in enumerate(ranges.values()):
        t = ts[0]
        cond = _in_group(group_col, t.group) & _in_range(t)
        held_by_any = held_by_any | cond
        entries.append(F.when(cond, F.struct(F.lit(rid).alias("rid"), _value(t.column).alias("v"))))
    held = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.where(held_by_any).select(F.explode(held).alias("e")).select("e.rid", "e.v")


def _sketch(df: DataFrame, ranges: dict[tuple, list[_Target]], group_col: str | None, grid, accuracy: int):
    """Approximate grid percentiles of every range, keyed by range number."""
    if len(ranges) <= WIDE_RANGES:
        aggs = []
        for rid, ts in enumerate(ranges.values()):
            t = ts[0]
            v = F.when(_in_group(group_col, t.group) & _in_range(t), _value(t.column))
            aggs.append(F.percentile_approx(v, grid, accuracy).alias(f"q{rid}"))
        row = df.agg(*aggs).first()
        return {rid: row[f"q{rid}"] for rid in range(len(ranges))}
    rows = (
        _long_form(df, ranges, group_col)
        .groupBy("rid")
        .agg(F.percentile_approx("v", grid, accuracy).alias("q"))
        .collect()
    )
    return {r["rid"]: r["q"] for r in rows}


def _narrow(df: DataFrame, targets: list[_Target], group_col: str | None, accuracy: int) -> None:
    """One proposal pass and one counting pass, shrinking each target's range.

    The proposal pass sketches every searched range at a fixed grid of
    percentiles (one grouped aggregation over a long (range, value) form); for
    each target the grid points just outside its rank, widened by the sketch's
    rank error, give values a <= b. Counting values below and up to each of a
    and b either settles the rank on a or b (which peels off a heavily repeated
    value) or leaves the open range between them.
    """
    ranges = _ranges(targets)
    grid = [i / GRID for i in range(GRID + 1)]
    by_rid = _sketch(df, ranges, group_col, grid, accuracy)
    slack = GRID / accuracy
    bounds = {}
    for rid, ts in enumerate(ranges.values()):
        q = by_rid[rid]
        for t in ts:
            x = (t.rank - t.below) / t.inside * GRID
            margin = (slack + 1) * 2**t.misses
            i_a = max(0, math.floor(x - margin))
            i_b = min(GRID, math.ceil(x + margin))
            bounds[id(t)] = (float(q[i_a]), float(q[i_b]))

    checks = []
    for i, t in enumerate(targets):
        a, b = bounds[id(t)]
        v = _value(t.column)
        in_g = _in_group(group_col, t.group) & v.isNotNull()
        checks += [
            F.count_if(in_g & (v < F.lit(a))).alias(f"lta{i}"),
            F.count_if(in_g & (v <= F.lit(a))).alias(f"lea{i}"),
            F.count_if(in_g & (v < F.lit(b))).alias(f"ltb{i}"),
            F.count_if(in_g & (v <= F.lit(b))).alias(f"leb{i}"),
        ]
    row = df.agg(*checks).first()
    for i, t in enumerate(targets):
        a, b = bounds[id(t)]
        lta, lea, ltb, leb = (int(row[f"{k}{i}"]) for k in ("lta", "lea", "ltb", "leb"))
        if lta <= t.rank < lea:
            t.value, t.done = a, True
        elif ltb <= t.rank < leb:
            t.value, t.done = b, True
        elif lea <= t.rank < ltb:
            t.lo, t.hi = math.nextafter(a, math.inf), math.nextafter(b, -math.inf)
            t.below, t.inside = lea, ltb - lea
        else:  # proposed again with a wider margin, in the end from the smallest to the largest value
            t.misses += 1


def _pick(df: DataFrame, targets: list[_Target], group_col: str | None) -> None:
    """Sort each small range once, in one grouped aggregation, and read the wanted ranks."""
    ranges = _ranges(targets)
    offsets = F.create_map(
        *[
            x
            for rid, ts in enumerate(ranges.values())
            for x in (F.lit(rid), F.array(*[F.lit(t.rank - t.below) for t in ts]))
        ]
    )
    picked = (
        _long_form(df, ranges, group_col)
        .groupBy("rid")
        .agg(F.sort_array(F.collect_list("v")).alias("vals"))
        .select("rid", F.transform(F.element_at(offsets, F.col("rid")), lambda o: F.get(F.col("vals"), o)).alias("p"))
        .collect()
    )
    by_rid = {r["rid"]: r["p"] for r in picked}
    for rid, ts in enumerate(ranges.values()):
        values = by_rid.get(rid) or [None] * len(ts)
        for t, v in zip(ts, values):
            t.value, t.done = v, True


def _search(df: DataFrame, targets: list[_Target], group_col: str | None, accuracy: int, collect_limit: int) -> None:
    """Narrow every target until its range is small, then pick all of them in one pass."""
    while wide := [t for t in targets if not t.done and t.inside > collect_limit]:
        _narrow(df, wide, group_col, accuracy)
    small = [t for t in targets if not t.done]
    if small:
        _pick(df, small, group_col)


def order_statistics(
    df: DataFrame,
    columns: list[str],
    probabilities: list[float],
    group_col: str | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    collect_limit: int = DEFAULT_COLLECT_LIMIT,
    counts: dict | None = None,
) -> dict[tuple[object, str], list[float | None]]:
    """Exact interpolated percentiles of each column (per group), keyed by (group, column).

    NaN counts as null; nulls are ignored. A column (or group) without values
    gives None for every probability. ``counts`` may give the non-null counts
    when they are already known, saving one pass: by column name, or by
    (group, column) when grouped. The result of a grouped search is held by the
    caller, so it is for few groups; ``grouped_percentiles`` takes any number.
    """
    result: dict[tuple[object, str], list[float | None]] = {}
    targets: dict[tuple[object, str, int], _Target] = {}
    plans = []
    if counts is not None and group_col is None:
        known = [(None, c, int(counts[c])) for c in columns]
    elif counts is not None:
        known = [(g, c, int(n)) for (g, c), n in counts.items() if c in columns]
    else:
        known = _counts(df, columns, group_col)
    for group, column, n in known:
        if n == 0:
            result[(group, column)] = [None] * len(probabilities)
            continue
        positions = [Fraction(p) * (n - 1) for p in probabilities]
        for x in positions:
            for r in (math.floor(x), math.ceil(x)):
                targets.setdefault((group, column, r), _Target(group, column, r, inside=n))
        plans.append((group, column, positions))

    _search(df, list(targets.values()), group_col, accuracy, collect_limit)

    for group, column, positions in plans:
        out = []
        for x in positions:
            low = targets[(group, column, math.floor(x))].value
            high = targets[(group, column, math.ceil(x))].value
            frac = float(x - math.floor(x))
            out.append(low if frac == 0 else low + frac * (high - low))
        result[(group, column)] = out
    return result


def grouped_percentiles(
    df: DataFrame,
    group_col: str,
    column: str,
    probabilities: list[float],
    accuracy: int = DEFAULT_ACCURACY,
    collect_limit: int = DEFAULT_COLLECT_LIMIT,
) -> DataFrame:
    """(``group_col``, ``lo``, ``percentiles``, ``hi``): smallest value, exact percentiles and largest value per group.

    Groups of at most ``collect_limit`` values, however many there are, take one aggregation. The larger ones, few by
    their size, are searched by narrowing. A group without values has nulls.
    """
    value = _value(column)
    ends = [F.min(value).alias("lo"), F.max(value).alias("hi")]
    large = df.groupBy(group_col).agg(F.count(value).alias("n"), *ends).where(F.col("n") > collect_limit).collect()
    if not large:
        return _small_groups(df, group_col, value, probabilities, ends)
    rows = []
    for start in range(0, len(large), GROUPS_AT_ONCE):
        some = large[start : start + GROUPS_AT_ONCE]
        counts = {(r[group_col], column): r["n"] for r in some}
        found = order_statistics(df, [column], probabilities, group_col, accuracy, collect_limit, counts)
        rows += [(r[group_col], r["lo"], found[(r[group_col], column)], r["hi"]) for r in some]
    kind = df.schema[group_col].dataType.simpleString()
    searched = df.sparkSession.createDataFrame(rows, f"`{group_col}` {kind}, lo double, percentiles array<double>, hi double")
    names = F.broadcast(searched.select(F.col(group_col).alias("__large")))
    rest = df.join(names, F.col(group_col).eqNullSafe(F.col("__large")), "left_anti")
    return _small_groups(rest, group_col, value, probabilities, ends).unionByName(searched)


def _small_groups(df: DataFrame, group_col: str, value: Column, probabilities: list[float], ends: list) -> DataFrame:
    exact = F.percentile(value, F.array(*[F.lit(float(p)) for p in probabilities]))
    return df.groupBy(group_col).agg(ends[0], exact.alias("percentiles"), ends[1])


def kth_smallest(df: DataFrame, column: str, ranks: list[int], count: int | None = None,
                 accuracy: int = DEFAULT_ACCURACY, collect_limit: int = DEFAULT_COLLECT_LIMIT) -> dict[int, float]:
    """Values at the given 0-based ranks among the column's non-null values, keyed by rank."""
    if count is None:
        _, counts = value_counts(df, [column])
        count = counts[column]
    targets = {r: _Target(None, column, r, inside=count) for r in ranks if 0 <= r < count}
    _search(df, list(targets.values()), None, accuracy, collect_limit)
    return {r: t.value for r, t in targets.items()}


def exact_percentiles(
    df: DataFrame,
    columns: list[str],
    probabilities: list[float],
    accuracy: int = DEFAULT_ACCURACY,
    collect_limit: int = DEFAULT_COLLECT_LIMIT,
    counts: dict[str, int] | None = None,
) -> dict[str, list[float | None]]:
    """Exact interpolated percentiles of whole columns, keyed by column name."""
    stats = order_statistics(df, columns, probabilities, None, accuracy, collect_limit, counts)
    return {c: stats[(None, c)] for c in columns}


def value_counts(df: DataFrame, columns: list[str]) -> tuple[int, dict[str, int]]:
    """Row count and the non-null (and non-NaN) count of each column, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(_value(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    return int(row["rows"]), {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


def approx_percentiles(
    df: DataFrame, columns: list[str], probabilities: list[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float | None]]:
    """Percentiles with rank error at most 1/accuracy of the count, in one aggregation."""
    row = df.agg(
        *[F.percentile_approx(_value(c), probabilities, accuracy).alias(f"p{i}") for i, c in enumerate(columns)]
    ).first()
    out = {}
    for i, c in enumerate(columns):
        values = row[f"p{i}"]
        out[c] = [None] * len(probabilities) if values is None else [float(v) for v in values]
    return out
