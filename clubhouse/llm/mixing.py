"""Mix a corpus to target weights over a tree of domains, languages and sources.

A token budget flows down the tree. Siblings share their parent's budget by weight; what a full
one can't take goes to its siblings, and only if all of them are full does the parent pass the
shortage on to its own siblings. Each leaf then fills its budget in epochs: whole passes over
its documents, then the beginning of one more pass in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.llm.features import words
from clubhouse.sources.tables import settled

# A leaf's order is cut into this many hash slices, so that no task sorts a whole leaf.
_SLICE_BITS = 12


def _at(levels: Sequence[str], path: Sequence[str]) -> Column:
    """Whether a row lies at or below the node of ``path``."""
    return reduce(Column.__and__, [F.col(level) == name for level, name in zip(levels, path)])


def share_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], flatten: float, budget: int | None
) -> DataFrame:
    """``leaves`` (levels, ``tokens``, ``capacity``) with each leaf's ``budget`` in tokens.

    ``weights`` gives a node's weight among its siblings by its path from the top; other nodes
    weigh their tokens to the power of ``flatten``, scaled to their siblings' given weights. Without ``budget`` all tokens are shared out.
    """
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    # What lies below a node of weight 0 can't take any share, so it must not count as room.
    for names in (names for names, value in weights.items() if value == 0):
        leaves = leaves.where(~_at(levels, names))
    whole = float(min(budget, leaves.agg(F.sum("capacity")).first()[0] or 0))
    parents = leaves
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
        by_size, given = F.pow(F.greatest("tokens", F.lit(1)), F.lit(flatten)), F.when(F.lit(False), F.lit(0.0))
        for names, value in weights.items():
            if len(names) == depth:
                given = given.when(_at(levels, names), F.lit(float(value)))
        family = Window.partitionBy(*above)
        scale = F.sum("given").over(family) / F.sum(F.when(F.col("given") > 0, by_size)).over(family)
        weight = F.coalesce("given", by_size * F.coalesce(scale, F.lit(1.0)))
        earlier = family.orderBy(F.col("capacity") / F.col("weight"), *path).rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.withColumn("given", given).withColumn("weight", weight).drop("given")
        nodes = nodes.join(parents, above) if above else nodes.withColumn("budget", F.lit(whole))
        # Fill siblings in the order in which they get full: the tokens per weight that remain
        # rise while they do and fall afterwards, so their maximum is the common level.
        spare = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
        level = spare / (F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        parents = (
            nodes.withColumn("level", level)
            .withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("weight") * F.max("level").over(family)))
            .select(*path, "budget")
        )
    return leaves.join(parents, list(levels))


def mix(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float] | None = None, budget: int | None = None,
    flatten: float = 0.7, epochs: int = 4, seed: int = 17, text: str = "text", id_column: str = "doc_id",
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``mix_epoch`` from 0: one row per epoch.

    ``levels`` names the tree's levels from the top and how to read them from a row; ``budget``
    is in words, by default as many as ``docs`` holds. No row is taken more than ``epochs``
    times. A null level is a node of its own, named by the empty string; a node with weight 0
    gets nothing. Rows that repeat an id are taken or left together.
    """
    names = [f"_mix_{name}" for name in levels]
    placed = [F.coalesce(level.cast("string"), F.lit("")).alias(name) for name, level in zip(names, levels.values())]
    rows = settled(docs.select(F.col(id_column).alias("_id"), F.size(words(F.col(text))).cast("long").alias("tokens"), *placed), "mix-rows")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")).withColumn("capacity", F.col("tokens") * epochs)
    budgets = share_budgets(leaves, names, weights or {}, flatten, budget)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(0)).cast("long")
    plan = settled(
        budgets.withColumn("_passes", passes).withColumn("_rest", F.col("budget") - F.col("_passes") * F.col("tokens"))
        .select(*names, "_passes", "_rest"),
        "mix-plan",
    )

    def order(column: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("_passes"), F.col(column))

    # The last pass ends at a bound on the seeded order: the last row up to which tokens fit.
    ordered = rows.join(plan, names).withColumn("_order", order("_id")).withColumn("_slice", F.shiftright("_order", 64 - _SLICE_BITS))
    leaf = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy(*names, "_slice").agg(F.sum("tokens").alias("_held"))
    slices = slices.select(*names, "_slice", F.coalesce(F.sum("_held").over(leaf), F.lit(0)).alias("_before"))
    running = F.col("_before") + F.sum("tokens").over(Window.partitionBy(*names, "_slice").orderBy("_order"))
    ends = (
        ordered.join(slices, [*names, "_slice"]).withColumn("_running", running).where("_running <= _rest")
        .groupBy(*names).agg(F.max("_order").alias("_end"))
    )
    bounds = settled(plan.join(ends, names, "left").drop("_rest"), "mix-bounds")
    last = (order(id_column) <= F.col("_end")).cast("long")
    taken = F.col("_passes") + F.coalesce(last, F.lit(0))
    columns = [F.col(c) for c in docs.columns if c != "mix_epoch"]
    return (
        docs.select(*columns, *placed).join(bounds, names).withColumn("_taken", taken).where("_taken > 0")
        .select(*columns, F.explode(F.sequence(F.lit(0), F.col("_taken").cast("int") - 1)).alias("mix_epoch"))
    )
