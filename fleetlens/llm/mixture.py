"""Mixing sources to target weights by budgets that are handed down a tree.

The documents' ``levels``, for instance domain, language and source, form a tree.
A token budget is split among the children of a node by their weights. A child that
cannot use its share keeps what it can use, and its brothers and sisters get the
rest; only what a whole branch cannot use goes to the branches beside it. A leaf
repeats its documents for as many whole epochs as its budget has, and takes the rest
from the start of one more epoch, whose order is drawn from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.components import stored

BUCKETS = 4096


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """The weight of a node among its siblings; 1 if none is given."""
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None, max_epochs: float) -> DataFrame:
    """Add ``budget`` to a table of leaves with their ``available`` tokens.

    ``total`` is the budget of the whole tree, by default all available tokens.
    No leaf gets more than ``max_epochs`` times its tokens.
    """
    usable = F.lit(float(max_epochs))
    for level in levels:
        usable = F.when(_weight(level, weights) > 0, usable).otherwise(0.0)
    leaves = leaves.withColumn("most", F.col("available") * usable)
    budgets = leaves.agg(F.least(F.sum("most"), F.lit(total).cast("double") if total is not None else F.sum("available").cast("double")).alias("budget"))
    budgets = budgets.withColumn("tree", F.lit(0))
    above = ["tree"]
    leaves = leaves.withColumn("tree", F.lit(0))
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy("tree", *levels[: depth + 1]).agg(F.sum("most").alias("most")).where("most > 0").withColumn("weight", _weight(level, weights))
        nodes = nodes.join(budgets.withColumnRenamed("budget", "given"), above).withColumn("ratio", F.col("most") / F.col("weight"))
        # Siblings in the order in which they run out as all shares grow alike.
        order = Window.partitionBy(*above).orderBy("ratio", level)
        earlier, whole = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*above)
        nodes = nodes.withColumns({"used": F.coalesce(F.sum("most").over(earlier), F.lit(0.0)), "gone": F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)), "all": F.sum("weight").over(whole)})
        nodes = nodes.withColumn("full", F.col("used") + F.col("ratio") * (F.col("all") - F.col("gone")) <= F.col("given"))
        nodes = nodes.withColumns({"taken": F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(whole), "open": F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)})
        share = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * (F.col("given") - F.col("taken")) / F.col("open")))
        above = ["tree", *levels[: depth + 1]]
        budgets = nodes.select(*above, share.alias("budget"))
    return leaves.join(budgets, above, "left").select(*levels, "available", F.coalesce("budget", F.lit(0.0)).alias("budget"))


def mix(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None = None, max_epochs: float = 2, seed: int = 0, tokens: str = "n_tokens") -> DataFrame:
    """The documents of the mixture, with ``copies``, the number of epochs that hold each.

    ``weights`` gives weights of values by level. ``tokens`` names the column with the
    documents' lengths; null counts as 0. A leaf's last epoch ends with the document
    that reaches its budget. Null values of a level are a value of their own, of
    weight 1, and stay null in the result. All columns are kept; one named ``copies``
    is replaced. Rows with the same ``doc_id`` are chosen alike.
    """
    places = [f"_level{k}" for k in range(len(levels))]
    # The mark before each value tells null from any text.
    weights = {place: {f"={value}": weight for value, weight in weights.get(level, {}).items()} for place, level in zip(places, levels)}
    docs = docs.drop("copies").withColumns({place: F.coalesce(F.concat(F.lit("="), F.col(level).cast("string")), F.lit("")) for place, level in zip(places, levels)})
    sizes = stored(docs.select(*places, "doc_id", F.coalesce(F.col(tokens).cast("long"), F.lit(0)).alias("n")), "lengths")
    leaves = leaf_budgets(sizes.groupBy(*places).agg(F.sum("n").alias("available")), places, weights, total, max_epochs)
    epochs = F.when(F.col("available") > 0, F.floor(F.col("budget") / F.col("available") + 1e-9)).otherwise(0)
    leaves = stored(leaves.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("available")), "budgets")
    order = F.xxhash64(F.lit(seed), "epochs", "doc_id")
    drawn = sizes.join(leaves.where("rest >= 1").select(*places, "epochs", "rest"), places).withColumn("order", order)
    drawn = drawn.withColumn("bucket", F.shiftright("order", 52))
    # Sums of buckets find the one in which the last epoch ends; only its documents are put in order.
    sums = drawn.groupBy(*places, "bucket").agg(F.sum("n").alias("tokens"))
    sums = sums.withColumn("before", F.coalesce(F.sum("tokens").over(Window.partitionBy(*places).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    last = drawn.join(sums, [*places, "bucket"]).where("before < rest and before + tokens >= rest")
    within = Window.partitionBy(*places, "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0))).where("before < rest")
    cuts = stored(leaves.join(last.groupBy(*places).agg(F.max("order").alias("cut")), places, "left").select(*places, F.col("epochs").alias("_epochs"), F.col("cut").alias("_cut")), "cuts")
    copies = F.col("_epochs") + F.coalesce(F.xxhash64(F.lit(seed), "_epochs", "doc_id") <= F.col("_cut"), F.lit(False)).cast("int")
    return docs.join(cuts, places).withColumn("copies", copies.cast("int")).where("copies > 0").drop(*places, "_epochs", "_cut")
