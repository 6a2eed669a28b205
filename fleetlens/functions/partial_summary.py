"""Summaries of single days that can be merged into summaries of longer periods.

A partial summary holds the count, mean, squared deviations, extremes and a
quantile sketch of a measure. Merging needs no look at the values again: all but the quantiles
are exact, and a quantile's rank is off by well under one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the quantile sketches: ranks are off by about 0.2 percent.
SKETCH_K = 1600
PARTIAL = "measure string, n long, mean double, squares double, min double, max double, sketch binary"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def partial_summaries(rows: DataFrame, day: Column, measures: list[str]) -> DataFrame:
    """One row per day and measure with the columns of ``PARTIAL``; null values don't count."""
    parts = []
    for m in measures:
        v = F.col(m).cast("double")
        parts.append(F.struct(F.lit(m).alias("measure"), F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"),
                              F.min(v).alias("min"), F.max(v).alias("max"), F.kll_sketch_agg_double(v, F.lit(SKETCH_K)).alias("sketch")))
    return rows.groupBy(day.alias("day")).agg(F.array(*parts).alias("parts")).select("day", F.inline("parts"))


def trailing_summaries(partial: DataFrame, days: int) -> DataFrame:
    """Summary of the last ``days`` days, itself included, for each day and measure of ``partial``."""
    served = partial.withColumn("own", F.col("day")).withColumn("day", F.explode(F.sequence("own", F.date_add("own", days - 1))))
    merged = served.groupBy("day", "measure").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.max(F.col("own") == F.col("day")).alias("has_rows"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "squares"))).alias("parts"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), F.lit(SKETCH_K)).alias("sketch")).where("has_rows")
    zero = F.lit(0.0)
    merged = merged.withColumn("mean", F.when(F.col("n") > 0, F.aggregate("parts", zero, lambda s, p: s + p["mean"] * (p["n"] / F.col("n")))))
    squares = F.aggregate("parts", zero, lambda s, p: s + p["squares"] + p["n"] * F.pow(p["mean"] - F.col("mean"), F.lit(2.0)))
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()]
    return merged.select("day", "measure", "n", "mean", F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).alias("std"), "min", *quartiles, "max")
