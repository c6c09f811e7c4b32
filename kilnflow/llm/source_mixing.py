"""Mixing sources to target weights with budgets that flow down a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnflow.session import new_work_dir

#: Separates the names of a path in the tree.
SEPARATOR = "\x01"


def filled(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Give each node its ``budget`` out of its parent's ``available`` by ``weight``, up to its ``capacity``.

    What a node cannot take goes to its siblings in proportion to their
    weights.  With siblings in order of capacity per weight, the common level
    ``budget / weight`` of those that are not full is the largest of the levels
    that remain after filling none, one, two, ... of them.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = nodes.withColumn("level", (F.col("available") - full) / open_weight)
    share = F.col("weight") * F.max("level").over(siblings)
    return levels.withColumn("budget", F.greatest(F.lit(0.0), F.least(F.col("capacity"), share))).drop("level")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], total: float | None, max_epochs: int
) -> DataFrame:
    """Budgets of the leaves (``levels``, ``supply``), from the root down.

    A leaf can give its supply ``max_epochs`` times, an inner node what its
    leaves can.  So a shortage is shared out among the siblings first, and
    only what a whole family cannot give goes to its parent's siblings.
    """
    names = [F.lit(x) for path, weight in weights.items() for x in (SEPARATOR.join(path), float(weight))]
    weight_of = F.create_map(*names) if names else F.create_map().cast("map<string,double>")
    total = F.sum("supply").over(Window.partitionBy("root")) if total is None else F.lit(float(total))
    tree = leaves.withColumn("root", F.lit(0)).withColumn("capacity", (F.col("supply") * max_epochs).cast("double"))
    parents = tree.select("root", total.cast("double").alias("available")).distinct()
    above = ["root"]
    for depth in range(1, len(levels) + 1):
        path = ["root", *levels[:depth]]
        weight = F.coalesce(F.try_element_at(weight_of, F.concat_ws(SEPARATOR, *path[1:])), F.lit(1.0))
        nodes = tree.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumns({"weight": weight, "node": F.col(path[-1])}).where("weight > 0")
        parents = filled(nodes.join(parents, above), above).select(*path, F.col("budget").alias("available"))
        above = path
    return leaves.join(parents.withColumnRenamed("available", "budget"), list(levels)).drop("root")


def mixed_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    total_tokens: int | None = None,
    max_epochs: int = 4,
    tokens: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Select documents so that the tokens of each source match its target weight.

    ``levels`` name the tree's levels from the top, for example domain,
    language and source.  ``weights`` give nodes, by their path, a weight
    relative to their siblings; others weigh 1, and a weight of 0 leaves a
    branch out.  ``total_tokens`` (by default as many as there are) flow down
    the tree, see :func:`leaf_budgets`.

    Each leaf reads its documents in epochs, each in a seeded random order of
    its own, until its budget is used; the document in which that happens is
    still taken.  The end of the last epoch is found from the sums of ranges
    of the order, and then inside one range, so a source of any size is never
    sorted in one task.  Only ids and sizes are shuffled, not texts.

    Returns the rows of ``docs``, one for each epoch that takes them, with
    columns ``epoch`` and ``mix`` (the path in the tree); input columns with
    these names are replaced.  ``tokens`` defaults to a quarter of the UTF-8
    bytes plus one, so empty and NULL texts count 1.  NULL levels form nodes
    named "".  Repeated rows of one id and text are taken together.
    """
    spark, names = docs.sparkSession, list(levels)
    work = new_work_dir(spark, "mixing")
    if tokens is None:
        tokens = F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4) + 1
    path = F.struct(*[F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in levels.items()])
    docs = docs.withColumn("mix", path).drop("epoch")
    narrow = docs.select("mix.*", F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), tokens.alias("tokens"))
    narrow.write.parquet(f"{work}/sizes")
    narrow = spark.read.parquet(f"{work}/sizes")

    supply = narrow.groupBy(*names).agg(F.sum("tokens").alias("supply"))
    budgets = leaf_budgets(supply, names, weights, total_tokens, max_epochs)
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    leaves = budgets.select(*names, whole.alias("epochs"), (F.col("budget") - whole * F.col("supply")).alias("rest"))
    leaves.write.parquet(f"{work}/leaves")
    leaves = spark.read.parquet(f"{work}/leaves")

    def spot(id_name: str, text_hash: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("epochs"), F.col(id_name), text_hash)

    placed = narrow.join(leaves.where("rest >= 1"), names).withColumn("spot", spot("id", F.col("text")))

    def running(order: str) -> Column:
        earlier = Window.partitionBy(*names).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))

    # Narrow the end of each prefix down to one of 256 ranges, and that to one of 256 again.
    placed = placed.withColumn("before", F.lit(0).cast("bigint"))
    for bits in (56, 48):
        placed = placed.withColumn("range", F.shiftright("spot", bits))
        sums = placed.groupBy(*names, "rest", "before", "range").agg(F.sum("tokens").alias("tokens"))
        last = sums.withColumn("used", running("range")).where("used < rest").groupBy(*names)
        last = last.agg(F.max_by(F.struct("range", F.col("used").alias("before")), "range").alias("last"))
        placed = placed.drop("before").join(last.select(*names, "last.*"), [*names, "range"])
    inside = placed.groupBy(*names, "rest", "before", "spot").agg(F.sum("tokens").alias("tokens"))
    ends = inside.withColumn("used", running("spot")).where("used < rest").groupBy(*names).agg(F.max("spot").alias("end"))
    plan = leaves.join(ends, names, "left")
    plan.write.parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan").select(F.struct(*names).alias("mix"), "epochs", "end")

    taken = F.col("epochs") + F.when(spot(id_col, F.xxhash64(text_col)) <= F.col("end"), 1).otherwise(0)
    columns = [c for c in docs.columns if c != "mix"]
    held = docs.select(F.struct(*columns).alias("row"), "mix", F.col(id_col), F.col(text_col))
    chosen = held.join(plan, "mix").withColumn("taken", taken).where("taken > 0")
    return chosen.select("row.*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("taken") - 1)).alias("epoch"), "mix")
