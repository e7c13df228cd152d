"""Range buckets for partitioned table layouts and banded reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.presets import RangeLayout


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_bucket(c: Column | str, layout: RangeLayout, as_type: str = "bigint") -> Column:
    """Lower bound of the half-open bucket [start + k*step, start + (k+1)*step) holding the value,
    for start <= value < end. Any other non-NULL value gets the overflow label; NULL stays NULL.
    No value is dropped."""
    v = _col(c).cast("bigint")
    inside = (v >= layout.start) & (v < layout.end)
    lower = F.lit(layout.start) + F.floor((v - F.lit(layout.start)) / F.lit(layout.step)) * F.lit(layout.step)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(inside, lower)
        .otherwise(F.lit(layout.overflow_label))
        .cast(as_type)
    )


def buckets_for_range(layout: RangeLayout, low: int | None, high: int | None) -> tuple[list[int], bool]:
    """Bucket labels that can hold values in [low, high], and whether the overflow bucket can too.
    Used to turn a value range into a partition filter that Spark prunes on."""
    lo = layout.start if low is None else low
    hi = layout.end - 1 if high is None else high
    overflow = low is None or high is None or lo < layout.start or hi >= layout.end
    first = max(lo, layout.start)
    last = min(hi, layout.end - 1)
    labels: list[int] = []
    if first <= last:
        b = layout.start + (first - layout.start) // layout.step * layout.step
        while b <= last:
            labels.append(b)
            b += layout.step
    return labels, overflow
