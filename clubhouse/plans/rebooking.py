"""Clear overbooked sessions: members beyond a room's capacity move to a later session of the class."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions.columns import epoch_micros
from clubhouse.operators.ordered import BUCKET, prefix_aggregate, range_buckets
from clubhouse.sources.tables import distinct_rows, settled

_SEATED = f"class_id long, {BUCKET} int, id long, user_id long, begins long, new_schedule_id long"


def seat_waiting(block: pa.Table) -> pa.Table:
    """Go through a stretch of one class's sessions and give their free places to those who wait.

    Everyone wants the earliest session, and every session prefers the smallest booking id. So
    each session in turn takes the smallest ids that started before it, one per member, and the
    result is the same as if the bookings chose one after the other. Rows with ``free`` are
    sessions, rows with an ``id`` bookings that wait, all others members whom a session has
    already. Returns every booking of the stretch, without a session if it still waits.
    """
    rows = block.select(["begins", "schedule_id", "free", "user_id", "id"]).to_pylist()
    sessions = sorted((r["begins"], r["schedule_id"], r["free"]) for r in rows if r["free"] is not None)
    arrivals = sorted(((r["begins"], r["id"], r["user_id"]) for r in rows if r["id"] is not None), reverse=True)
    booked = defaultdict(set)
    for r in rows:
        if r["free"] is None and r["id"] is None:
            booked[r["schedule_id"]].add(r["user_id"])

    begins = {booking: start for start, booking, _ in arrivals}
    of_member: dict[int, list[int]] = defaultdict(list)  # waiting bookings, smallest first
    first_of: list[tuple[int, int]] = []  # each waiting member once, by the smallest booking
    seated = []
    for start, session, free in sessions:
        while arrivals and arrivals[-1][0] < start:
            _, booking, member = arrivals.pop()
            waits = of_member[member]
            if not waits or booking < waits[0]:
                heapq.heappush(first_of, (booking, member))
            heapq.heappush(waits, booking)
        passed, met = [], set()
        while free and first_of:
            booking, member = heapq.heappop(first_of)
            waits = of_member[member]
            if member in met or not waits or waits[0] != booking:
                continue  # an older entry of a member who had a smaller booking since
            met.add(member)
            if member not in booked[session]:
                seated.append((heapq.heappop(waits), member, session))
                free -= 1
            if waits:
                passed.append((waits[0], member))
        for entry in passed:
            heapq.heappush(first_of, entry)
    left = [(booking, member, None) for member, waits in of_member.items() for booking in waits]
    left += [(booking, member, None) for _, booking, member in arrivals]
    ids, members, new = zip(*seated, *left) if seated or left else ((), (), ())
    same = {name: pa.array([block[name][0].as_py()] * len(ids), block[name].type) for name in ("class_id", BUCKET)}
    longs = {"id": ids, "user_id": members, "begins": [begins[i] for i in ids], "new_schedule_id": new}
    return pa.table({**same, **{name: pa.array(values, pa.int64()) for name, values in longs.items()}})


def _seat_all(places: DataFrame) -> DataFrame:
    """:func:`seat_waiting` over all classes; ``id`` and ``new_schedule_id`` of seated bookings.

    A class with very many sessions is cut into stretches that run in separate tasks. Who still
    waits at the end of one joins the next, which is then worked out again, until no stretch
    gets other bookings than before.
    """
    places = range_buckets(places, ["class_id", "begins", "schedule_id"])
    stretches = places.select("class_id", BUCKET).distinct()
    after = F.lead(BUCKET).over(Window.partitionBy("class_id").orderBy(BUCKET))
    following = settled(stretches.withColumn("_next", after).where("_next is not null"), "stretches")

    def run(rows: DataFrame) -> DataFrame:
        return rows.groupBy("class_id", BUCKET).applyInArrow(seat_waiting, _SEATED)

    seated = settled(run(places), "seated")
    joined = seated.drop("new_schedule_id").limit(0)
    while True:
        waiting = seated.where("new_schedule_id is null").join(following, ["class_id", BUCKET])
        waiting = settled(waiting.withColumn(BUCKET, F.col("_next")).select(*joined.columns), "still-waiting")
        other = waiting.subtract(joined).unionByName(joined.subtract(waiting))
        other = settled(other.select("class_id", BUCKET).distinct(), "stretches")
        if other.isEmpty():
            return seated.where("new_schedule_id is not null").select("id", "new_schedule_id")
        again = places.unionByName(waiting, allowMissingColumns=True).join(other, ["class_id", BUCKET], "left_semi")
        kept = seated.join(other, ["class_id", BUCKET], "left_anti")
        seated, joined = settled(kept.unionByName(run(again)), "seated"), waiting


def rebook(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """New sessions for bookings beyond capacity, and the bookings table with them applied.

    A member's confirmed bookings of one session count once, by the smallest id; the others are
    removed. The smallest ids keep their places. The rest, in id order, move to the first later
    session of the class that has a place and that the member has not booked in any status;
    ``new_schedule_id`` is null, and the booking cancelled, where none is left. Sessions that end
    before they start or name no known room take no part.
    """
    bookings = distinct_rows(tables["bookings"], "bookings")
    capacity = tables["rooms"].select(F.col("id").alias("room_id"), F.greatest("capacity", F.lit(0)).alias("places"))
    sessions = distinct_rows(tables["schedules"], "schedules").where("end_time > start_time").join(capacity, "room_id")
    sessions = sessions.select(F.col("id").alias("schedule_id"), "class_id", epoch_micros("start_time").alias("begins"), "places")

    first = F.min(F.when(F.col("status") == "confirmed", F.col("id")))
    members = settled(bookings.groupBy("schedule_id", "user_id").agg(first.alias("id")), "booked-members")
    sizes = members.groupBy("schedule_id").agg(F.count("id").alias("held"), F.count(F.lit(1)).alias("known"))
    free = F.col("places") - F.coalesce("held", F.lit(0))
    sessions = settled(sessions.join(sizes, "schedule_id", "left").withColumn("free", free), "sessions")

    crowded = members.where("id is not null").join(sessions.where("free < 0"), "schedule_id")
    placed = prefix_aggregate(crowded, ["schedule_id", "id"], F.lit(1), "place", partition_by=["schedule_id"])
    over = settled(placed.where("place > places"), "over-capacity")

    # Of one session's bookings only so many can find a place: all free places of the class, and
    # as many again as a single session can turn away because it knows the member.
    open_sessions = sessions.where("free > 0")
    known = F.coalesce("known", F.lit(0)) + F.col("free")
    reach = open_sessions.groupBy("class_id").agg((F.sum("free") + F.max(known)).alias("reach"))
    waiting = over.join(reach, "class_id").where("place - places <= reach").select("class_id", "begins", "schedule_id", "user_id", "id")
    since = waiting.groupBy("class_id").agg(F.min("begins").alias("_since"))
    useful = open_sessions.join(since, "class_id").where("begins > _since").select("class_id", "begins", "schedule_id", "free")
    turned_away = members.select("schedule_id", "user_id").join(useful.drop("free"), "schedule_id")
    turned_away = turned_away.join(waiting.select("class_id", "user_id").distinct(), ["class_id", "user_id"], "left_semi")
    places = useful.unionByName(waiting, allowMissingColumns=True).unionByName(turned_away, allowMissingColumns=True)

    moves = over.select("id", "user_id", "schedule_id").join(_seat_all(places), "id", "left")
    moves = settled(moves.select("id", "user_id", "schedule_id", "new_schedule_id"), "moves")

    counted = members.where("id is not null").join(sessions.select("schedule_id"), "schedule_id", "left_semi")
    again = bookings.where("status = 'confirmed'").join(sessions.select("schedule_id"), "schedule_id", "left_semi")
    again = again.select("id").join(counted.select("id"), "id", "left_anti")
    new = bookings.join(again, "id", "left_anti").join(moves.select("id", F.lit(True).alias("_over"), "new_schedule_id"), "id", "left")
    cancelled = F.col("_over") & F.col("new_schedule_id").isNull()
    new = new.withColumn("status", F.when(cancelled, "cancelled").otherwise(F.col("status")))
    new = new.withColumn("schedule_id", F.coalesce("new_schedule_id", "schedule_id")).select(*bookings.columns)
    return moves, new
