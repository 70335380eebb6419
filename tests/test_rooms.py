"""Room changes against a one-by-one judgement and the rules that a free room must keep."""

import datetime as dt
import random

import pytest

from clubhouse.plans import jobs, rooms
from tests.brute import rows


def _must_move(sessions):
    until, moved = {}, set()
    for s in sorted(sessions, key=lambda s: (s["end_time"], s["id"])):
        if s["start_time"] >= until.get(s["room_id"], s["start_time"]):
            until[s["room_id"]] = s["end_time"]
        else:
            moved.add(s["id"])
    return moved


def _check(found, sessions, capacity, bookings):
    sessions = [s for s in sessions if s["end_time"] > s["start_time"] and s["room_id"] in capacity]
    assert {r.id for r in found} == _must_move(sessions) and len(found) == len({r.id for r in found})
    by_id = {s["id"]: s for s in sessions}
    assert all(by_id[r.id]["room_id"] == r.room_id for r in found)
    new, moved = {r.id: r.new_room_id for r in found}, {r.id for r in found}
    used, allowed = {}, {}
    for s in sessions:
        allowed.setdefault(s["class_id"], set()).add(s["room_id"])
        room = new[s["id"]] if s["id"] in moved else s["room_id"]
        if room is not None:
            used.setdefault(room, []).append(s)
    overlaps = lambda a, b: a["start_time"] < b["end_time"] and b["start_time"] < a["end_time"]
    for held in used.values():
        held.sort(key=lambda s: s["start_time"])
        assert not any(overlaps(a, b) for a, b in zip(held, held[1:]))
    for i in moved:
        s, size = by_id[i], sum(b["schedule_id"] == i and b["status"] == "confirmed" for b in bookings)
        able = {room for room in allowed[s["class_id"]] if capacity[room] >= size}
        assert new[i] in able if new[i] is not None else all(any(overlaps(s, o) for o in used.get(room, [])) for room in able)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_no_overlap_is_left_that_a_free_room_could_end(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    capacity = {r["id"]: r["capacity"] for r in rows(root, "rooms")}
    found = jobs.room_reassignment(spark, root).collect()
    moved, bookings = {r.id for r in found}, rows(root, "bookings")
    _check(found, rows(root, "schedules"), capacity, [b for b in bookings if b["schedule_id"] in moved])


def test_crowded_rooms(spark):
    rng = random.Random(4)
    noon = dt.datetime(2024, 5, 1, 12)
    sessions = []
    for i in range(160):
        start = noon + dt.timedelta(minutes=30 * rng.randrange(20))
        sessions.append({"id": i, "class_id": i % 5, "room_id": 1 if i % 3 else rng.randrange(2, 10), "start_time": start, "end_time": start + dt.timedelta(minutes=rng.choice([0, 45, 60, 90]))})
    bookings = [{"id": i, "user_id": i, "schedule_id": rng.randrange(160), "status": rng.choice(["confirmed", "cancelled", None])} for i in range(500)]
    capacity = {i: 1 + i % 4 for i in range(1, 9)}
    times = "start_time timestamp_ntz, end_time timestamp_ntz"
    tables = {
        "schedules": spark.createDataFrame([tuple(s.values()) for s in sessions + sessions[:9]], f"id long, class_id long, room_id long, {times}"),
        "rooms": spark.createDataFrame(list(capacity.items()), "id long, capacity int"),
        "bookings": spark.createDataFrame([tuple(b.values()) for b in bookings], "id long, user_id long, schedule_id long, status string"),
    }
    found = rooms.reassign_rooms(tables).collect()
    assert len({r.new_room_id for r in found}) > 4 and any(r.new_room_id is None for r in found)
    _check(found, sessions, capacity, bookings)
    assert rooms.reassign_rooms({**tables, "schedules": tables["schedules"].limit(0)}).count() == 0
