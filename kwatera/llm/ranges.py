"""Key ranges of near-equal weight, cut at sampled splitters; DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def splitters(rows: DataFrame, key: str, weight: Column, total: float, ranges: int, draws_per_range: int = 32) -> list[int]:
    """At most ``ranges - 1`` sorted values of the long column ``key`` that cut ``rows`` into ranges of similar weight.

    Rows are drawn with a chance in proportion to ``weight`` (a heavy row may
    count several times), and the splitters are quantiles of the draws.  About
    ``ranges * draws_per_range`` keys reach the driver, whatever the input size.
    """
    if total <= 0 or ranges < 2:
        return []
    draws = F.floor(weight * F.lit(ranges * draws_per_range / total) + F.rand(7))
    sample = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), draws.alias("n")).where("n > 0").collect()
    step = sum(r.n for r in sample) / ranges
    found, seen = [], 0
    for r in sorted(sample, key=lambda r: r.key):
        seen += r.n
        if seen >= step * (len(found) + 1) and len(found) < ranges - 1:
            found.extend([r.key] * (min(int(seen / step), ranges - 1) - len(found)))
    return sorted(set(found))


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` that are at most ``key``, by binary search; null keys are in range 0."""
    if not bounds:
        return F.lit(0)
    values = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(F.get(values, low + step - F.lit(1)) <= key, low + step).otherwise(low),
    )


def even_parts(rows: DataFrame, key: str, size: str, tie: str, total: float, parts: int, most_ranges: int = 4096) -> DataFrame:
    """``rows`` with ``range`` and ``part``: about ``parts`` groups of similar size that follow the order of ``key``.

    Splitters cut the order into at most ``most_ranges`` ranges.  A range that
    holds over twice the share of one part, as that of a hot key may, is
    subdivided by a hash of ``tie``.
    """
    share = max(total / max(parts, 1), 1.0)
    ranged = rows.withColumn("range", range_of(F.col(key), splitters(rows, key, F.col(size), total, min(parts, most_ranges))))
    held = ranged.groupBy("range").agg(F.sum(size).alias("held"))
    held = held.select("range", F.when(F.col("held") > 2 * share, F.ceil(F.col("held") / share)).otherwise(1).alias("parts"))
    return ranged.join(F.broadcast(held), "range").withColumn("part", F.pmod(F.xxhash64(tie), F.col("parts")).cast("int")).drop("parts")
