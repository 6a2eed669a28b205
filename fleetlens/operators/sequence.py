"""Previous and next row of each vehicle, without one task per vehicle.

A plain ``lag``/``lead`` over ``Window.partitionBy(vehicle)`` puts a vehicle's
whole history in one task. Feeds report placeholder ids (depot bikes under one
id), so a single key can hold a large share of all rows. We therefore window
over ``(vehicle, chunk)``, where a chunk is a fixed span of wall-clock hours.
Only the first and last row of each chunk can miss a neighbour; those boundary
rows (at most two per vehicle and chunk) are windowed again over the vehicle
alone, where the row before a chunk's first row is the previous chunk's last
row and the row after a chunk's last row is the next chunk's first row. No
join is needed, and the second window only sees boundary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.calendar import day_hour_index

CHUNK = "_chunk"


def with_neighbors(df: DataFrame, key: list[str], order: list[str], carry: list[str],
                   ts: str = "ts", chunk_hours: int | None = 72, prev: str | None = "_prev",
                   next: str | None = "_next") -> DataFrame:
    """Add struct columns ``prev`` and ``next`` holding ``order + carry`` of the
    neighbouring rows of the same ``key`` in ``order``; NULL at the ends.

    ``order`` must start with ``ts`` (chunks are spans of ``ts``) and be unique per key.
    Chunks should be long enough to hold many rows of a usual vehicle, as boundary rows are
    shuffled twice. ``None`` does without them, for a ``key`` that bounds the time itself.
    """
    fields = list(dict.fromkeys(order + carry))

    def neighbor(shift, over) -> Column:
        # Field by field: a struct given to the window would be shuffled and sorted beside the columns that it copies.
        return F.when(shift(F.lit(True)).over(over), F.struct(*[shift(c).over(over).alias(c) for c in fields]))

    wk = Window.partitionBy(*key).orderBy(*order)
    if chunk_hours is None:
        return df.select("*", *[neighbor(f, wk).alias(name) for f, name in ((F.lag, prev), (F.lead, next)) if name])
    rows = df.withColumn(CHUNK, F.floor(day_hour_index(ts) / F.lit(chunk_hours)))
    w = Window.partitionBy(*key, CHUNK).orderBy(*order)
    p = prev or "_p_tmp"
    n = next or "_n_tmp"
    x = rows.withColumns({p: neighbor(F.lag, w), n: neighbor(F.lead, w)})
    edge = F.col(p).isNull() | F.col(n).isNull()
    inner = x.filter(~edge)
    fixed = x.filter(edge).withColumns({p: F.coalesce(F.col(p), neighbor(F.lag, wk)), n: F.coalesce(F.col(n), neighbor(F.lead, wk))})
    out = inner.unionByName(fixed).drop(CHUNK)
    if not prev:
        out = out.drop(p)
    if not next:
        out = out.drop(n)
    return out
