"""Prefix computations over a total order without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. The operators
here range-partition the rows along the whole order instead, number the partitions as buckets,
run the window inside each bucket, and add the totals of the earlier buckets. As the order is
total, a value that many rows share is split like any other, and no task gets more than its
share. There are as many buckets as ``spark.sql.shuffle.partitions`` says, fewer where adaptive
execution merges small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.sources.tables import settled

BUCKET = "_bucket"
PLACE = "_place"
_BLOCK_BITS = 10


def range_buckets(df: DataFrame, order_by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """``df`` with a ``_bucket`` number that never falls along ``order_by``.

    The result is written once, so that all later steps see the same buckets.
    """
    count = [] if buckets is None else [buckets]
    return settled(df.repartitionByRange(*count, *order_by).withColumn(BUCKET, F.spark_partition_id()), "buckets")


def in_places(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """``df``, already partitioned by range along ``order_by``, with a ``_place`` that rises along it.

    A partition's places follow each other without a gap, so that :func:`row_positions` can number
    the rows later without moving them again, even if other steps have dealt them anew since.
    """
    return df.sortWithinPartitions(*order_by).withColumn(PLACE, F.monotonically_increasing_id())


def prefix_aggregate(
    df: DataFrame,
    order_by: Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    partition_by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` along ``order_by``.

    The order must be total (make the last column a unique key). ``inclusive`` counts the
    current row; otherwise only rows strictly before it (an exclusive sum starts at 0, an
    exclusive max at NULL). With ``partition_by`` the running value restarts per group; the
    buckets still split a group that holds a large share of all rows across tasks.

    A table that :func:`range_buckets` gave is used, and returned, with its buckets.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    given = BUCKET in df.columns
    agg = F.sum if how == "sum" else F.max
    rows = (df if given else range_buckets(df, order_by, buckets)).withColumn("_value", value)
    keys = [*partition_by, BUCKET]
    within = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    before = Window.partitionBy(*partition_by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(agg("_value").alias("_total"))
    offsets = totals.select(*[F.col(c).alias(f"_of_{c}") for c in keys], agg("_total").over(before).alias("_offset"))
    same = F.col(BUCKET) == F.col(f"_of_{BUCKET}")
    for c in partition_by:  # a null group is a group like any other
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    joined = rows.withColumn("_local", agg("_value").over(within)).join(offsets, same, "left")
    if how == "sum":
        result = F.coalesce("_offset", F.lit(0)) + F.coalesce("_local", F.lit(0))
    else:
        result = F.greatest("_offset", "_local")
    return joined.withColumn(out, result).select(*df.columns, out)


def row_positions(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "position",
    start_after: int = 0,
    buckets: int | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Dense 1-based positions along a total order, plus ``start_after``.

    Independent of how the input is partitioned, unlike ``monotonically_increasing_id``. With
    ``among``, a condition that is never null, only the rows that meet it are numbered and
    returned. Rows ordered by the ``_place`` that :func:`in_places` gave stay where they are, if
    all of them are handed in.
    """
    if list(order_by) == [PLACE]:
        return _positions_by_place(df, out, start_after, F.lit(True) if among is None else among)
    df = df if among is None else df.where(among)
    counted = prefix_aggregate(df, order_by, F.lit(1).cast("long"), "_running", "sum", True, (), buckets)
    return counted.withColumn(out, (F.col("_running") + F.lit(start_after)).cast("long")).drop("_running")


def _positions_by_place(df: DataFrame, out: str, start_after: int, among: Column) -> DataFrame:
    """Blocks of neighbouring places know how many rows count before them and which of their own do not."""
    block = F.shiftright(PLACE, _BLOCK_BITS).alias("_block")
    within = F.col(PLACE).bitwiseAND(F.lit(2**_BLOCK_BITS - 1)).cast("short")
    sizes = df.groupBy(block).agg(F.count_if(among).alias("_n"))
    starts = prefix_aggregate(sizes, ["_block"], F.col("_n"), "_start", inclusive=False)
    gaps = df.where(~among).groupBy(block).agg(F.collect_list(within).alias("_gaps"))
    # Written first, the blocks are known to be few when the join is planned.
    blocks = settled(starts.join(gaps, "_block", "left").select("_block", "_start", "_gaps"), "blocks")
    missing = F.when(F.col("_gaps").isNull(), 0).otherwise(F.size(F.filter("_gaps", lambda gap: gap < within)))
    placed = df.where(among).withColumn("_block", block).join(blocks, "_block")
    return placed.withColumn(out, F.col("_start") + within - missing + F.lit(start_after + 1).cast("long")).select(*df.columns, out)


def competition_rank(
    df: DataFrame,
    sort_key: Column,
    out: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Rank with ties sharing a rank and leaving gaps (SQL ``RANK``), smallest key first.

    Rows are first counted per key value (a combinable aggregate, so a value held by a
    third of all rows costs nothing extra); ranks are prefix sums over the distinct values,
    joined back on the value. ``sort_key`` must be non-null and is compared ascending.
    """
    keyed = df.withColumn("_rank_key", sort_key)
    counts = keyed.groupBy("_rank_key").agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_aggregate(counts, ["_rank_key"], F.col("_n"), "_ahead", "sum", False, (), buckets)
    ranks = ranked.select("_rank_key", (F.col("_ahead") + 1).cast("int").alias(out))
    return keyed.join(ranks, "_rank_key").drop("_rank_key")


def trailing_mean(
    df: DataFrame,
    position: str,
    value: str,
    width: int,
    out: str,
) -> DataFrame:
    """Mean of ``value`` over this row and the ``width - 1`` rows before it by ``position``.

    ``position`` must be dense (1..n). Each row is sent to the positions it contributes
    to and the means are one grouped aggregate, so no window holds the whole table.
    """
    spread = df.select(
        F.col(position).alias("_from"),
        F.col(value).alias("_v"),
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_shift"),
    ).select((F.col("_from") + F.col("_shift")).alias("_target"), "_v")
    means = spread.groupBy("_target").agg(F.avg("_v").alias(out))
    return df.join(means, df[position] == means["_target"]).drop("_target")
