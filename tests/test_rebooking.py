"""Rebooking against bookings that choose one after the other."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from clubhouse.plans import jobs, rebooking
from tests.brute import rows


def _one_by_one(bookings, sessions, capacity):
    """Booking id -> new session, and the ids that repeat a member's booking of a session."""
    sessions = {s["id"]: s for s in sessions if s["end_time"] > s["start_time"] and s["room_id"] in capacity}
    of_class, booked, taken = defaultdict(list), defaultdict(set), Counter()
    for s in sorted(sessions.values(), key=lambda s: (s["start_time"], s["id"])):
        of_class[s["class_id"]].append(s)
    for b in bookings:
        booked[b["schedule_id"]].add(b["user_id"])
    counted, repeats, over, new = set(), set(), [], {}
    for b in sorted(bookings, key=lambda b: b["id"]):
        session = b["schedule_id"]
        if b["status"] != "confirmed" or session not in sessions:
            continue
        if (session, b["user_id"]) in counted:
            repeats.add(b["id"])
            continue
        counted.add((session, b["user_id"]))
        if taken[session] < capacity[sessions[session]["room_id"]]:
            taken[session] += 1
        else:
            over.append(b)
    for b in over:
        own, new[b["id"]] = sessions[b["schedule_id"]], None
        for s in of_class[own["class_id"]]:
            free = taken[s["id"]] < capacity[s["room_id"]]
            if s["start_time"] > own["start_time"] and free and b["user_id"] not in booked[s["id"]]:
                new[b["id"]] = s["id"]
                taken[s["id"]] += 1
                booked[s["id"]].add(b["user_id"])
                break
    return new, repeats


def _made_up(seed, sessions=90, bookings=900):
    """Crowded classes, members with many bookings, a session that most want, and equal start times."""
    rng = random.Random(seed)
    noon = dt.datetime(2024, 5, 1, 12)
    capacity = {1: 0, 2: 3, 3: 8, 4: 15}
    held = []
    for i in range(sessions):
        start = noon + dt.timedelta(minutes=30 * rng.randrange(40))
        held.append({"id": i, "class_id": 0 if i % 3 else rng.randrange(4), "room_id": rng.randrange(1, 6), "start_time": start, "end_time": start + dt.timedelta(minutes=rng.choice([0, 45, 60]))})
    wanted = [{"id": i, "user_id": 1 if rng.random() < 0.2 else rng.randrange(60), "schedule_id": rng.choice([5, rng.randrange(sessions + 2)]), "status": rng.choice(["confirmed"] * 5 + ["cancelled", None])} for i in range(bookings)]
    return wanted, held, capacity


def _frames(spark, bookings, sessions, capacity):
    times = "start_time timestamp_ntz, end_time timestamp_ntz"
    return {
        "bookings": spark.createDataFrame([tuple(b.values()) for b in bookings + bookings[:7]], "id long, user_id long, schedule_id long, status string"),
        "schedules": spark.createDataFrame([tuple(s.values()) for s in sessions], f"id long, class_id long, room_id long, {times}"),
        "rooms": spark.createDataFrame(list(capacity.items()), "id long, capacity int"),
    }


@pytest.mark.parametrize("seed", range(4))
def test_equals_one_by_one(spark, seed):
    bookings, sessions, capacity = _made_up(seed)
    expected, repeats = _one_by_one(bookings, sessions, capacity)
    moves, table = rebooking.rebook(_frames(spark, bookings, sessions, capacity))
    assert {r.id: r.new_schedule_id for r in moves.collect()} == expected
    assert None in expected.values() and len(set(expected.values())) > 5
    changed = {b["id"]: (b["schedule_id"], b["status"]) for b in bookings if b["id"] not in repeats}
    for booking, session in expected.items():
        changed[booking] = (changed[booking][0], "cancelled") if session is None else (session, "confirmed")
    assert {r.id: (r.schedule_id, r.status) for r in table.collect()} == changed


def test_places_are_given_in_many_stretches(spark):
    """The same result where a class is cut into stretches that hand on those who wait."""
    bookings, sessions, capacity = _made_up(9, sessions=60, bookings=700)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    try:
        spark.conf.set(merging, "false")
        moves, _ = rebooking.rebook(_frames(spark, bookings, sessions, capacity))
        assert {r.id: r.new_schedule_id for r in moves.collect()} == _one_by_one(bookings, sessions, capacity)[0]
    finally:
        spark.conf.set(merging, before)


def test_many_waiting_bookings_of_few_members():
    """Members who wait with many bookings get one place in each session."""
    rng = random.Random(3)
    waiting = [{"begins": rng.randrange(30), "schedule_id": 0, "free": None, "user_id": rng.randrange(4), "id": i} for i in range(80)]
    sessions = [{"begins": b, "schedule_id": b, "free": rng.randrange(1, 4), "user_id": None, "id": None} for b in range(1, 50)]
    kinds = pa.schema([("class_id", pa.int64()), ("_bucket", pa.int32())] + [(n, pa.int64()) for n in waiting[0]])
    block = pa.Table.from_pylist([{"class_id": 1, "_bucket": 0, **r} for r in waiting + sessions], schema=kinds)
    free, users, expected = {s["begins"]: s["free"] for s in sessions}, defaultdict(set), {}
    for w in waiting:
        fits = (b for b in free if b > w["begins"] and free[b] and w["user_id"] not in users[b])
        expected[w["id"]] = place = next(fits, None)
        if place is not None:
            free[place] -= 1
            users[place].add(w["user_id"])
    assert {r["id"]: r["new_schedule_id"] for r in rebooking.seat_waiting(block).to_pylist()} == expected


def test_no_bookings(spark):
    tables = _frames(spark, *_made_up(1, sessions=5, bookings=9))
    moves, table = rebooking.rebook({**tables, "bookings": tables["bookings"].limit(0)})
    assert moves.count() == 0 and table.count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    capacity = {r["id"]: r["capacity"] for r in rows(root, "rooms")}
    expected, _ = _one_by_one(rows(root, "bookings"), rows(root, "schedules"), capacity)
    found = jobs.rebook_overbooked_sessions(spark, root).collect()
    assert len(found) == len(expected) and {r.id: r.new_schedule_id for r in found} == expected
