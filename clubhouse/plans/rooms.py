"""Resolve double-booked rooms by moving sessions to rooms that are free and large enough."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions.columns import epoch_micros
from clubhouse.operators.intervals import overlapping_pairs, stays
from clubhouse.sources.tables import distinct_rows, settled

_HOUR_US = 3_600_000_000


def _slotted(sessions: DataFrame) -> DataFrame:
    """``sessions`` once for every clock hour they touch."""
    first, last = F.floor(epoch_micros("start_time") / _HOUR_US), F.floor((epoch_micros("end_time") - 1) / _HOUR_US)
    return sessions.withColumn("_hour", F.explode(F.sequence(first, last)))


def sessions_to_move(sessions: DataFrame) -> DataFrame:
    """Ids of the sessions that must leave their room so that as many as possible stay.

    In the order of their ends, a session stays unless it overlaps one that stays. Sessions
    of a room that follow each other without a gap are judged together, each such stretch
    on its own, so that a room with very many sessions is spread over tasks.
    """
    stretches = stays(sessions, "room_id").groupBy("room_id", "_span")
    in_order = F.array_sort(F.collect_list(F.struct("end_time", "id", "start_time")))
    nothing = F.struct(F.lit(None).cast("timestamp_ntz").alias("until"), F.array().cast("array<bigint>").alias("moved"))

    def judge(state, session):
        stays_here = F.coalesce(session["start_time"] >= state["until"], F.lit(True))
        return F.when(stays_here, F.struct(session["end_time"].alias("until"), state["moved"].alias("moved"))).otherwise(
            F.struct(state["until"].alias("until"), F.concat(state["moved"], F.array(session["id"])).alias("moved"))
        )

    return stretches.agg(F.aggregate(in_order, nothing, judge)["moved"].alias("moved")).select(F.explode("moved").alias("id"))


def _not_overlapping(wishes: DataFrame, taken: DataFrame) -> DataFrame:
    """``wishes`` (session and room) for which no session of ``taken`` in that room overlaps."""
    held = _slotted(taken).select(F.col("room_id").alias("wish"), "_hour", F.col("start_time").alias("_from"), F.col("end_time").alias("_to"))
    clash = _slotted(wishes).join(held, ["wish", "_hour"]).where("start_time < _to and _from < end_time").select("id", "wish").distinct()
    return wishes.join(clash, ["id", "wish"], "left_anti")


def reassign_rooms(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``id``, ``room_id`` and ``new_room_id`` of every session that must leave its room.

    A session may move to any room in which its class meets and that holds its confirmed
    bookings. Free rooms are given out in rounds: each waiting session names one of its free
    rooms, overlapping wishes for a room go to the smallest id, and the others look again.
    ``new_room_id`` is null if all rooms that it may use are taken at that time. Sessions that end
    before they start or name no known room are left alone.
    """
    capacity = tables["rooms"].select(F.col("id").alias("room_id"), "capacity")
    sessions = distinct_rows(tables["schedules"], "schedules").where("end_time > start_time").join(capacity, "room_id", "left_semi")
    sessions = settled(sessions, "sessions")
    moving = settled(sessions.join(sessions_to_move(sessions), "id", "left_semi"), "moving")

    confirmed = distinct_rows(tables["bookings"], "bookings").where("status = 'confirmed'")
    sizes = confirmed.join(moving.select(F.col("id").alias("schedule_id")), "schedule_id", "left_semi").groupBy("schedule_id").agg(F.count(F.lit(1)).alias("size"))
    usable = sessions.select("class_id", "room_id").distinct().join(capacity, "room_id").withColumnRenamed("room_id", "wish")
    wishes = moving.join(sizes, moving["id"] == sizes["schedule_id"], "left").join(usable, "class_id")
    wishes = wishes.where(F.col("capacity") >= F.coalesce("size", F.lit(0))).select("id", "wish", "start_time", "end_time")
    waiting = settled(_not_overlapping(wishes, sessions.join(moving.select("id"), "id", "left_anti")), "room-wishes")

    given = []
    while not waiting.isEmpty():
        # A different choice in every round keeps sessions from meeting in the same rooms again.
        choice = F.struct(F.xxhash64("id", "wish", F.lit(len(given))), "wish", "start_time", "end_time")
        asked = waiting.groupBy("id").agg(F.min(choice).alias("choice")).select("id", F.col("choice.wish").alias("room_id"), "choice.start_time", "choice.end_time")
        asked = settled(asked, "room-wishes")
        late = overlapping_pairs(asked, "room_id").select(F.col("second_id").alias("id"))
        given.append(settled(asked.join(late, "id", "left_anti"), "given-rooms"))
        waiting = settled(_not_overlapping(waiting.join(given[-1].select("id"), "id", "left_anti"), given[-1]), "room-wishes")
    new = [rooms.select("id", F.col("room_id").alias("new_room_id")) for rooms in given]
    new = reduce(DataFrame.unionByName, new) if new else moving.select("id", F.col("room_id").alias("new_room_id")).limit(0)
    return moving.select("id", "room_id").join(new, "id", "left")
