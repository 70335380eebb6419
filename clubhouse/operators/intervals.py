"""Time-interval operators: overlapping pairs, merged stays and peak concurrency.

None of them compares all pairs within a group. Overlap pairs are found by an equi-join
on (group, time slot), where each interval is listed under the slots it touches; merged
stays and concurrency peaks are prefix computations from :mod:`clubhouse.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions.columns import epoch_micros
from clubhouse.operators.ordered import prefix_aggregate, range_buckets
from clubhouse.sources.tables import settled

_HOUR_US = 3_600_000_000


def overlapping_pairs(
    df: DataFrame,
    group: str,
    id_col: str = "id",
    start: str = "start_time",
    end: str = "end_time",
    slot_micros: int = _HOUR_US,
) -> DataFrame:
    """Pairs of distinct rows of one ``group`` whose half-open intervals overlap.

    Output ``(group, first_id, second_id)`` with ``first_id < second_id``, each pair once.
    Rows must have ``end > start``. Every interval is listed under each time slot it
    touches; two intervals overlap only if they share a slot, and a pair is emitted only
    in the slot holding the later of the two starts, so it appears once. Work grows with
    the intervals active per (group, slot), not with the square of a group's size.
    """
    slotted = df.select(
        F.col(group).alias("g"),
        F.col(id_col).alias("id"),
        F.col(start).alias("s"),
        F.col(end).alias("e"),
        F.explode(
            F.sequence(
                F.floor(epoch_micros(start) / slot_micros),
                F.greatest(F.floor((epoch_micros(end) - 1) / slot_micros), F.floor(epoch_micros(start) / slot_micros)),
            )
        ).alias("slot"),
    )
    a = slotted.alias("a")
    b = slotted.alias("b")
    later_start_slot = F.floor(epoch_micros(F.greatest(F.col("a.s"), F.col("b.s"))) / slot_micros)
    pairs = a.join(
        b,
        (F.col("a.g") == F.col("b.g"))
        & (F.col("a.slot") == F.col("b.slot"))
        & (F.col("a.id") < F.col("b.id"))
        & (F.col("a.s") < F.col("b.e"))
        & (F.col("b.s") < F.col("a.e"))
        & (F.col("a.slot") == later_start_slot),
    )
    return pairs.select(
        F.col("a.g").alias(group),
        F.col("a.id").alias("first_id"),
        F.col("b.id").alias("second_id"),
    )


def _opening(start: str) -> Column:
    """``start`` of an interval that opens a new stay, as all before it had ended (``_prev_end``)."""
    return F.when(F.col("_prev_end").isNull() | (F.col(start) > F.col("_prev_end")), F.col(start))


def stays(
    df: DataFrame,
    group: str,
    id_col: str = "id",
    start: str = "start_time",
    end: str = "end_time",
    buckets: int | None = None,
) -> DataFrame:
    """The intervals with ``_span``, the start of the stay that each belongs to.

    Intervals of one group that overlap or touch (closed intervals) make up a stay. An interval
    opens a new one when it starts after every earlier interval of its group has ended; its
    stay is then the latest such opening at or before it. Both steps are running maxima along
    (start, end, id) within the group, computed in value-range buckets so that a group
    holding a large share of all rows is still spread over many tasks.
    """
    order = [start, end, id_col]
    ranged = range_buckets(df.select(group, *order), order, buckets)
    seen = prefix_aggregate(ranged, order, F.col(end), "_prev_end", "max", inclusive=False, partition_by=[group])
    opens = seen.withColumn("_open", _opening(start))
    return prefix_aggregate(opens, order, F.col("_open"), "_span", "max", inclusive=True, partition_by=[group])


def merge_intervals(
    df: DataFrame,
    group: str,
    id_col: str = "id",
    start: str = "start_time",
    end: str = "end_time",
    buckets: int | None = None,
) -> DataFrame:
    """Merge each group's intervals that overlap or touch into ``(group, span_start, span_end, members)``.

    Rows must have ``end >= start``. A group that fits a task is brought together there and read once
    in order. Groups that hold more than an even share of all rows are spread over tasks by :func:`stays`.
    """
    # Written once, as the large groups are looked for first.
    rows = settled(df.select(group, start, end, id_col), "intervals")
    large = _in_large_group(rows, group)
    spread = stays(rows.where(large), group, id_col, start, end, buckets).groupBy(group, "_span").agg(
        F.min(start).alias("span_start"),
        F.max(end).alias("span_end"),
        F.count(F.lit(1)).alias("members"),
    )
    return _merge_in_order(rows.where(~large), group, start, end).unionByName(spread.drop("_span"))


def _merge_in_order(df: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """One row per stay, taken from its last interval: the one after which all have ended when the next starts."""
    in_order = Window.partitionBy(group).orderBy(start, end)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    seen = df.select(
        group,
        start,
        end,
        F.max(end).over(earlier).alias("_prev_end"),
        F.max(end).over(so_far).alias("span_end"),
        F.lead(start).over(in_order).alias("_next_start"),
        F.row_number().over(in_order).alias("_place"),
    )
    opened = seen.withColumns({
        "span_start": F.max(_opening(start)).over(so_far),
        "_first_place": F.max(F.when(_opening(start).isNotNull(), F.col("_place"))).over(so_far),
    })
    last = opened.where("_next_start is null or _next_start > span_end")
    return last.select(group, "span_start", "span_end", (F.col("_place") - F.col("_first_place") + 1).cast("long").alias("members"))


def _in_large_group(df: DataFrame, group: str) -> Column:
    """Whether a row's group holds more than one shuffle partition's even share of the rows.

    The search for frequent values finds all such groups and maybe a few smaller ones, at most
    about as many as there are partitions.
    """
    share = 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = df.stat.freqItems([group], max(share, 1e-4)).first()[0] or []
    named = F.col(group).isin([value for value in large if value is not None])
    return F.when(F.col(group).isNull(), F.lit(None in large)).otherwise(named)


def daily_peak_concurrency(
    df: DataFrame,
    start: str = "start_time",
    end: str = "end_time",
    buckets: int | None = None,
) -> DataFrame:
    """Per calendar day, the most half-open intervals ``[start, end)`` in progress at once.

    A sweep: +1 at each start, -1 at each end (an interval ending when another starts does
    not overlap it), and a change of 0 at every midnight that an interval runs across, so that
    each day it covers has an event. The running sum after an instant is the level until the
    next one, and a day's peak is its highest level. Output ``(day, peak)``, only days with a
    level above 0.
    """
    instant = df.schema[start].dataType
    midnight, last_day = F.date_add(F.to_date(start), 1), F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    # sequence() counts down when start > stop, so same-day intervals get an empty list.
    crossed = F.when(midnight <= last_day, F.sequence(midnight, last_day)).otherwise(F.array().cast("array<date>"))

    def event(t: Column, delta: int) -> Column:
        return F.struct(t.cast(instant).alias("t"), F.lit(delta).alias("delta"))

    events = F.concat(F.array(event(F.col(start), 1), event(F.col(end), -1)), F.transform(crossed, lambda day: event(day, 0)))
    # Events of one instant collapse to their net change, which also makes the order total.
    per_instant = df.select(F.explode(events).alias("event")).groupBy("event.t").agg(F.sum("event.delta").alias("delta"))
    level = prefix_aggregate(per_instant, ["t"], F.col("delta"), "level", "sum", True, buckets=buckets)
    return level.groupBy(F.to_date("t").alias("day")).agg(F.max("level").cast("long").alias("peak")).where("peak > 0")
