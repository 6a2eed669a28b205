"""Distribution summary: count, mean, sample deviation, min, quartiles, max.

Quartiles interpolate linearly between order statistics. ``summarize`` uses
Spark's exact ``percentile``, which merges per-partition value counts: its memory
grows with the number of distinct values of a group, which suits counts (trips
per day, per vehicle). ``summarize_ranked`` selects the order statistics from a
range-partitioned sort instead, for continuous measures (distances, durations,
speeds) whose groups can hold billions of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import col

SUMMARY_COLUMNS = ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def summary_aggs(value) -> list[Column]:
    v = col(value).cast("double")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    ]


def summarize(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """One summary row per group of ``by`` (or one row overall)."""
    by = by or []
    g = df.groupBy(*by) if by else df.groupBy()
    out = g.agg(*summary_aggs(value))
    return out.select(
        *by, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.get(F.col("_q"), 0).alias("p25"), F.get(F.col("_q"), 1).alias("p50"),
        F.get(F.col("_q"), 2).alias("p75"), "max",
    )


def summarize_scopes(df: DataFrame, value: str, scopes: list[tuple[str, Column | None]],
                     ranked: bool = False) -> DataFrame:
    """Summaries of several overlapping scopes in one pass.

    Each input row is tagged with every scope whose predicate it satisfies (by an
    ``explode`` of the matching labels), so one aggregation computes all scopes.
    A scope is ``(label, predicate)``; a predicate of ``None`` keeps every row, and
    a label ending in ``{}`` is formatted with the value of ``provider_id``.
    """
    labels = []
    for label, pred in scopes:
        name = F.format_string(label.replace("{}", "%d"), F.col("provider_id")) if "{}" in label else F.lit(label)
        labels.append(F.when(pred, name) if pred is not None else name)
    tagged = df.select(F.explode(F.array_compact(F.array(*labels))).alias("scope"), col(value).alias("_v"))
    return (summarize_ranked if ranked else summarize)(tagged, "_v", ["scope"])


def median(value) -> Column:
    """Exact median; the mean of the two middle values for an even count."""
    return F.percentile(col(value).cast("double"), 0.5)


def ranked_quantiles(df: DataFrame, value: str, by: list[str], qs=(0.25, 0.5, 0.75),
                     names=("p25", "p50", "p75")) -> DataFrame:
    """Exact, linearly interpolated quantiles with bounded memory per task.

    Values are range-partitioned and sorted by ``(group, value, random tie-breaker)``,
    so no task holds more than its range even when one group or one value is huge.
    Each row's rank in its group is its position within its partition plus the
    number of the group's rows in earlier partitions (a small per-partition count
    table). The sorted ranges are checkpointed to the shared folder first. The rows at the two ranks around ``(n - 1)·q`` are then picked with an
    equi-join and interpolated as Spark's ``percentile`` does.
    """
    by = list(by)
    # A non-null text key per group, so NULL group values join like any other.
    gk = F.to_json(F.struct(*[F.col(c) for c in by]), {"ignoreNullFields": "false"}) if by else F.lit("")
    v = df.select(*by, gk.alias("_g"), col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    # Sorted ranges, numbered in place: the id holds the partition and the row's
    # position in it. Written once so all uses below see the same ranges.
    s = (v.withColumn("_t", F.rand(17)).repartitionByRange("_g", "_v", "_t")
         .sortWithinPartitions("_g", "_v", "_t").withColumn("_m", F.monotonically_increasing_id()))
    s = s.withColumn("_part", F.shiftright("_m", 33)) \
        .withColumn("_idx", F.col("_m") - F.shiftleft(F.col("_part"), 33)).checkpoint(eager=True)
    counts = s.groupBy("_part", "_g").agg(F.count(F.lit(1)).alias("_c"), F.min("_idx").alias("_first"))
    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_g", "_first", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy("_g")).alias("_n"))
    ranked = s.join(offsets, on=["_part", "_g"]).select(
        "_g", "_v", (F.col("_off") + F.col("_idx") - F.col("_first")).alias("_r"))
    sizes = offsets.select("_g", "_n").distinct()
    want = sizes.select("_g", "_n", F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_k", "_q")) \
        .withColumn("_pos", (F.col("_n") - 1) * F.col("_q")) \
        .withColumn("_lo", F.floor("_pos").cast("long")).withColumn("_hi", F.ceil("_pos").cast("long"))
    ends = want.select("_g", "_k", "_pos", "_lo", "_hi",
                       F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_r"))
    picked = ends.join(ranked, on=["_g", "_r"]) \
        .groupBy("_g", "_k", "_pos", "_lo", "_hi") \
        .agg(F.max(F.when(F.col("_r") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
             F.max(F.when(F.col("_r") == F.col("_hi"), F.col("_v"))).alias("_vhi"))
    interp = F.when(F.col("_lo") == F.col("_hi"), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi"))
    per = picked.groupBy("_g").agg(*[F.max(F.when(F.col("_k") == i, interp)).alias(nm)
                                     for i, nm in enumerate(names)])
    keys = s.select("_g", *by).dropDuplicates(["_g"])
    return keys.join(per, "_g").drop("_g")


def summarize_ranked(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """``summarize`` with quartiles from ``ranked_quantiles``: for continuous
    measures whose groups can be arbitrarily large and have many distinct values."""
    by = by or []
    g = df.groupBy(*by) if by else df.groupBy()
    v = col(value).cast("double")
    moments = g.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                    F.min(v).alias("min"), F.max(v).alias("max"))
    if not by:
        # One group: key it by a constant so the quartiles join back on it.
        df = df.withColumn("_all", F.lit(0))
        moments = moments.withColumn("_all", F.lit(0))
    key = by or ["_all"]
    q = ranked_quantiles(df, value, key)
    joined = moments.join(q, on=[moments[c].eqNullSafe(q[c]) for c in key], how="left") \
        .select(*[moments[c] for c in key], "n", "mean", "std", "min", "p25", "p50", "p75", "max")
    return joined.select(*by, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                         "min", "p25", "p50", "p75", "max")
