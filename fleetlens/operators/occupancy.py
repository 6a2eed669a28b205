"""Counting vehicles or trips in progress at regular sampling instants.

A time spine starts at the earliest start and steps by a fixed interval while
strictly before the second-latest start (ties count as separate rows). Vehicles are
counted by events: the intervals of a vehicle are cut to what its earlier ones don't
cover, each adds one at its first instant and takes one off after its last, and a
running sum gives the number at every instant. Work grows with the intervals, not
with vehicles times instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.calendar import calendar_keys, micros_between, ntz_literal

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def spine_bounds(df: DataFrame, start: str = "start_ts"):
    """``(t0, t_stop)``: the earliest start and the second-latest start counting
    ties (``None`` with fewer than two rows).

    Both are scalars: a global ``min`` and a distributed top-2
    (``TakeOrderedAndProject`` keeps two rows per partition).
    """
    t0 = df.select(F.min(start)).first()[0]
    top2 = df.select(start).filter(F.col(start).isNotNull()).orderBy(F.desc(start)).limit(2).collect()
    t_stop = top2[1][0] if len(top2) == 2 else None
    return t0, t_stop


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _ceil_div(a: Column, b: int) -> Column:
    return -_floor_div(-a, b)


def tick_count(t0, t_stop, step_us: int) -> int:
    """Number of ticks ``t0 + k*step < t_stop``; 0 without a spine."""
    if t0 is None or t_stop is None or t_stop <= t0:
        return 0
    delta = t_stop - t0
    span = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return -(-span // step_us)


def tick_ts(t0, k: Column, step_us: int) -> Column:
    """Time of tick ``k``; NULL without a first tick."""
    if t0 is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", k * F.lit(step_us), ntz_literal(t0))


def _tick_range(t0, n_ticks: int, step_us: int, closed_end: bool, start: str, end: str) -> tuple[Column, Column, Column]:
    """First and last tick number that a row covers, and whether it covers any."""
    origin = ntz_literal(t0)
    a = micros_between(origin, F.col(start))
    b = micros_between(origin, F.col(end))
    first = F.greatest(_ceil_div(a, step_us), F.lit(0).cast("long"))
    last = _floor_div(b, step_us) if closed_end else _ceil_div(b, step_us) - 1
    last = F.least(last, F.lit(n_ticks - 1).cast("long"))
    # least/greatest skip NULLs, so a missing start or end must be excluded explicitly.
    return first, last, F.col(start).isNotNull() & F.col(end).isNotNull() & (first <= last)


def tick_spans(df: DataFrame, t0, n_ticks: int, step_us: int, closed_end: bool) -> DataFrame:
    """The rows that cover a tick, with the numbers of the ``first`` and the ``last`` one."""
    first, last, ok = _tick_range(t0, n_ticks, step_us, closed_end, "start_ts", "end_ts")
    return df.where(ok).withColumns({"first": first, "last": last})


def fleet_changes(intervals: DataFrame, t0, n_ticks: int, step_us: int, closed_end: bool,
                  key: tuple[str, ...], group: list[str]) -> DataFrame:
    """``(group..., k, change)``: by how much the number of active ``key`` differs from the tick before."""
    first, last, ok = _tick_range(t0, n_ticks, step_us, closed_end, "start_ts", "end_ts")
    # One row per first tick: however many intervals a vehicle has, its window holds no more rows than there are ticks.
    spans = intervals.where(ok).select(*key, first.alias("first"), last.alias("last")).groupBy(*key, "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(*key).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("first", F.greatest("first", F.max("last").over(earlier) + 1)).where("first <= last")
    ends = F.array(F.struct(F.col("first").alias("k"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("k"), F.lit(-1).alias("change")))
    return spans.select(*group, F.inline(ends)).groupBy(*group, "k").agg(F.sum("change").alias("change"))


def fleet_at_ticks(intervals: DataFrame, step_us: int, closed_end: bool,
                   key: tuple[str, ...] = ("provider_id", "vehicle_id"), by_provider: bool = True,
                   bounds_from: DataFrame | None = None) -> DataFrame:
    """``(tick_ts, [provider_id,] n)``: distinct ``key`` active at each tick.

    The spine comes from ``bounds_from`` (default: the intervals). With
    ``by_provider`` there is one row per provider present there and tick, zeros
    included, plus a total row with ``provider_id`` NULL.
    """
    src = bounds_from if bounds_from is not None else intervals
    t0, t_stop = spine_bounds(src)
    n_ticks = tick_count(t0, t_stop, step_us)
    # The spine: tick numbers 0..n-1 (its size is the period over the step).
    grid = intervals.sparkSession.range(0, n_ticks).withColumnRenamed("id", "k")
    group = ["provider_id"] if by_provider else []
    if by_provider:
        ticks = F.sequence(F.lit(0).cast("long"), F.lit(max(n_ticks, 1) - 1).cast("long"))
        grid = src.select("provider_id").distinct().withColumn("k", F.explode(ticks)).where(F.col("k") < n_ticks)
    if n_ticks == 0:
        out = grid.withColumn("n", F.lit(0).cast("long"))
    else:
        changes = fleet_changes(intervals, t0, n_ticks, step_us, closed_end, key, group)
        so_far = Window.partitionBy(*group).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
        out = grid.join(changes, [*group, "k"], "left").select(*group, "k", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("n"))
    if by_provider:
        total = out.groupBy("k").agg(F.sum("n").alias("n")).select(F.lit(None).cast("int").alias("provider_id"), "k", "n")
        out = out.unionByName(total)
    return out.withColumn("tick_ts", tick_ts(t0, F.col("k"), step_us)).drop("k")


def with_tick_calendar(df: DataFrame) -> DataFrame:
    keys = calendar_keys("tick_ts")
    return df.withColumns({k: keys[k] for k in ["year", "yday", "dhour", "yhour", "dweek", "whour", "calweek"]})
