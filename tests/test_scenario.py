"""The club's own smoke scenario, end to end on a generated club of all twenty tables:
add a member, make them a coach, add a sport, class, room, session and booking, then
delete the booking, session, class, sport, coach and member again."""

import datetime as dt

from pyspark.sql import functions as F

from clubhouse.operators import changes, quality
from clubhouse.plans.generate import generate_tables


def _one(spark, ddl, row):
    return spark.createDataFrame([row], ddl)


def test_smoke_scenario(spark):
    club = changes.settle_tables(generate_tables(spark, scale=0.002, seed=5))
    before = {name: sorted(tuple(r) for r in df.collect()) for name, df in club.items()}
    now = dt.datetime(2025, 7, 1, 12, 0)

    def insert(name, ddl, row):
        result = changes.insert_rows(_one(spark, f"call long, {ddl}", (1, *row)), name, club, club[name], "call")
        report = result.report.first()
        assert report["accepted"], report["reason"]
        club[name] = result.table.checkpoint()
        return report["id"]

    user = insert("users", "email string", ("test78@example.com",))
    coach = changes.append_rows(_one(spark, "user_id long", (user,)), "coaches", club, club["coaches"])
    assert coach.report.first()["accepted"]
    club["coaches"] = coach.table.checkpoint()
    sport = insert("sports", "name string", ("Pilates",))
    klass = insert("classes", "sport_id long, coach_id long", (sport, user))
    room = insert("rooms", "capacity int", (20,))
    session = insert("schedules", "class_id long, room_id long, start_time timestamp_ntz, end_time timestamp_ntz",
                     (klass, room, now, now + dt.timedelta(hours=1)))
    booking_rows = changes.fill_defaults(
        _one(spark, "call long, user_id long, schedule_id long", (1, user, session)), "bookings"
    ).withColumn("call", F.lit(1).cast("long"))
    booked = changes.insert_rows(booking_rows, "bookings", club, club["bookings"], "call")
    assert booked.report.first()["accepted"]
    club["bookings"] = booked.table.checkpoint()
    booking = booked.report.first()["id"]
    assert club["bookings"].where(F.col("id") == booking).first()["status"] == "confirmed"
    assert quality.all_violations(club).count() == 0

    for name, key in [("bookings", booking), ("schedules", session), ("classes", klass), ("sports", sport),
                      ("coaches", user), ("users", user)]:
        new, log = changes.delete_rows(club, name, _one(spark, "key long", (key,)))
        assert [r["change"] for r in log.collect() if r["change"] == "blocked"] == []
        club = changes.settle_tables(new, [n for n in new if new[n] is not club[n]])

    after = {name: sorted(tuple(r) for r in df.collect()) for name, df in club.items()}
    assert {n for n in before if before[n] != after[n]} == {"rooms"}
    assert sorted(set(after["rooms"]) - set(before["rooms"])) == [(room, 20)]
