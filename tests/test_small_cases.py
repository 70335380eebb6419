"""Hand-computed cases on tiny made-up tables, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clubhouse.operators import changes, quality
from clubhouse.plans import activity, reports
from clubhouse.schema import TABLES

D = dt.datetime


def table(spark, name, data):
    """Rows typed as the table, with every column accepting NULL (for rule-breaking rows)."""
    schema = StructType([StructField(f.name, f.dataType, True) for f in TABLES[name].schema.fields])
    return spark.createDataFrame(data, schema)


def test_total_revenue_and_empty(spark):
    # Made up for the test, including an off-list status spelling.
    pays = table(spark, "payments", [
        (1, 1, Decimal("10.10"), "completed"), (2, 1, Decimal("5.00"), "failed"),
        (3, 1, Decimal("2.00"), None), (4, 1, Decimal("0.20"), "completed"),
        (4, 1, Decimal("0.20"), "completed"),  # a copy of row 4, delivered twice
        (5, 1, Decimal("7.00"), "Completed"),
    ])
    assert reports.total_revenue({"payments": pays}).first()[0] == Decimal("10.30")
    empty = table(spark, "payments", [])
    assert reports.total_revenue({"payments": empty}).first()[0] == Decimal("0.00")
    assert reports.average_rating({"reviews": table(spark, "reviews", [])}).first()[0] == 0.0
    run = [tuple(r) for r in reports.running_revenue({"payments": pays}).collect()]
    assert run == [(1, Decimal("10.10"), Decimal("10.10")), (4, Decimal("0.20"), Decimal("10.30"))]


def test_average_rating_counts_every_review(spark):
    reviews = table(spark, "reviews", [(1, 1, 7, None, 5), (2, 1, None, 3, 2)])
    assert reports.average_rating({"reviews": reviews}).first()[0] == 3.5


def _session_tables(spark):
    sports = table(spark, "sports", [(1, "Yoga"), (2, "Tennis")])
    classes = table(spark, "classes", [(1, 1, 10), (2, 2, 10), (5, 1, 11), (9, 2, 11)])
    schedules = table(spark, "schedules", [
        (1, 1, 1, D(2024, 1, 1, 9), D(2024, 1, 1, 10)),
        (2, 2, 1, D(2024, 1, 2, 9), D(2024, 1, 2, 10)),
        (3, 5, 1, D(2024, 1, 9, 9), D(2024, 1, 9, 10)),
        (4, 1, 1, D(2024, 1, 3, 9), D(2024, 1, 3, 10)),
    ])
    return sports, classes, schedules


def test_bookings_per_day_skips_empty_days(spark):
    _, _, schedules = _session_tables(spark)
    bookings = table(spark, "bookings", [(1, 1, 1, "confirmed"), (2, 2, 1, "cancelled"), (3, 1, 3, None)])
    got = [tuple(r) for r in reports.bookings_per_day({"bookings": bookings, "schedules": schedules}).collect()]
    assert got == [(dt.date(2024, 1, 9), 1), (dt.date(2024, 1, 1), 2)]


def test_top_sports_credit_visits_per_booking(spark):
    sports, classes, schedules = _session_tables(spark)
    bookings = table(spark, "bookings", [(1, 1, 1, "confirmed"), (2, 1, 4, "confirmed"), (3, 1, 2, "cancelled")])
    visits = table(spark, "attendance_logs", [(i, 1, D(2024, 1, 1), None) for i in range(3)]
                   + [(10 + i, 2, D(2024, 1, 1), D(2024, 1, 1, 1)) for i in range(4)])
    tables = {"sports": sports, "classes": classes, "schedules": schedules, "bookings": bookings,
              "attendance_logs": visits}
    assert [tuple(r) for r in reports.top_sports_by_attendance(tables).collect()] == [("Yoga", 6), ("Tennis", 3)]


def test_loyalty_rank_nulls_first_with_gaps(spark):
    points = table(spark, "loyalty_points", [(1, None), (2, 50), (3, 50), (4, 10)])
    expected = [(1, None, 1), (2, 50, 2), (3, 50, 2), (4, 10, 4)]
    assert sorted(tuple(r) for r in reports.loyalty_rank({"loyalty_points": points}).collect()) == expected
    assert sorted(tuple(r) for r in reports.loyalty_rank_all({"loyalty_points": points}).collect()) == expected
    assert reports.loyalty_rank({"loyalty_points": points}, limit=2).count() == 2


def test_class_moving_average_counts_empty_classes(spark):
    _, classes, _ = _session_tables(spark)
    schedules = table(spark, "schedules", [(s, c, 1, D(2024, 1, 1), D(2024, 1, 1, 1)) for s, c in
                                           [(1, 1), (2, 5), (3, 9)]])
    bookings = table(spark, "bookings", [(i, i, 1, "confirmed") for i in range(1, 4)]
                     + [(10 + i, i, 2, "confirmed") for i in range(6)])
    tables = {"classes": classes, "schedules": schedules, "bookings": bookings}
    want = [(1, 3, 3.0), (2, 0, 1.5), (5, 6, 3.0), (9, 0, 2.0)]
    assert sorted(tuple(r) for r in reports.class_bookings_moving_avg(tables).collect()) == want
    assert sorted(tuple(r) for r in reports.class_bookings_moving_avg_all(tables).collect()) == want


def test_coach_rating_rank_threshold_and_ties(spark):
    reviews = table(spark, "reviews", [
        (1, 1, 1, None, 2), (2, 1, 1, None, 4), (3, 1, 2, None, 3), (4, 1, 3, None, 2),
        (5, 1, 3, None, 3), (6, 1, 4, None, 5), (7, 1, None, 1, 5)])
    want = [(4, 5.0, 1), (1, 3.0, 2), (2, 3.0, 3)]
    assert [tuple(r) for r in reports.coach_rating_rank({"reviews": reviews}).orderBy("rn").collect()] == want
    assert [tuple(r) for r in reports.coach_rating_rank_all({"reviews": reviews}).orderBy("rn").collect()] == want


def test_joined_listings(spark):
    users = table(spark, "users", [(1, "a@x"), (2, "b@x")])
    plans = table(spark, "memberships", [(1, 30, Decimal("9.99"))])
    held = table(spark, "user_memberships", [
        (1, 1, 1, dt.date(2020, 1, 1), dt.date(2020, 2, 1), True),
        (2, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 2, 1), False),
        (3, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 2, 1), None)])
    tables = {"users": users, "memberships": plans, "user_memberships": held}
    assert [tuple(r) for r in reports.active_memberships(tables).collect()] == [("a@x", 30, dt.date(2020, 1, 1))]
    tables["payments"] = table(spark, "payments", [(1, 1, Decimal("1.00"), "failed"), (2, 1, Decimal("2.00"), None)])
    assert reports.payments_with_membership(tables).count() == 6
    reviews = table(spark, "reviews", [(1, 2, 7, None, 4), (2, 2, None, 3, 5)])
    got = [tuple(r) for r in reports.reviews_with_coach({"reviews": reviews, "users": users}).collect()]
    assert got == [("b@x", 4, "Coach 7")]


def test_append_rejects_then_accepts(spark):
    existing = table(spark, "users", [(1, "a")])
    batch = table(spark, "users", [(2, "a"), (3, "b"), (4, "b"), (5, "c")])
    result = changes.append_rows(batch, "users", {}, existing)
    report = {r["id"]: r["reason"] for r in result.report.collect()}
    assert report == {2: "unique:email", 3: None, 4: "unique:email", 5: None}
    assert sorted(r["id"] for r in result.table.collect()) == [1, 3, 5]


def test_fill_defaults_and_review_zero_ids(spark):
    reviews = spark.createDataFrame([(1, 1, 0, 3, 4), (2, 1, 0, 0, 4)], "id long, user_id long, coach_id long, class_id long, rating int")
    filled = changes.fill_defaults(reviews, "reviews")
    assert [tuple(r) for r in filled.orderBy("id").collect()] == [(1, 1, None, 3, 4), (2, 1, None, None, 4)]
    users = table(spark, "users", [(1, "a")])
    classes = table(spark, "classes", [(3, 1, 9)])
    report = {r["id"]: r["reason"] for r in
              changes.append_rows(filled, "reviews", {"users": users, "classes": classes}).report.collect()}
    assert report == {1: None, 2: "coach_or_class"}
    audit = spark.createDataFrame([(1, None, "login", "user", None)], "id long, user_id long, action string, entity_type string, entity_id long")
    row = changes.fill_defaults(audit, "audit_logs", as_of=dt.datetime(2025, 1, 2)).first()
    assert row["entity_type"] is None and row["performed_at"] == dt.datetime(2025, 1, 2)
    booking = spark.createDataFrame([(1, 1, 1)], "id long, user_id long, schedule_id long")
    assert changes.fill_defaults(booking, "bookings").first()["status"] == "confirmed"


def test_upsert_replaces_and_rejects(spark):
    users = table(spark, "users", [(1, "a")])
    existing = table(spark, "loyalty_points", [(1, 10)])
    calls = spark.createDataFrame([(1, 1, 20), (2, 1, 30), (3, 1, -1)], "call_id long, user_id long, points int")
    result = changes.upsert_rows(calls, "loyalty_points", {"users": users}, existing, "call_id")
    assert [tuple(r) for r in result.table.collect()] == [(1, 30)]
    assert [r["reason"] for r in result.rejected.collect()] == ["points_not_negative"]


def _club(spark):
    """A made-up three-member club: member 1 coaches both classes."""
    return {
        "users": table(spark, "users", [(1, "coach@x"), (2, "member@x"), (3, "other@x")]),
        "sports": table(spark, "sports", [(1, "Yoga")]),
        "classes": table(spark, "classes", [(1, 1, 1), (2, 1, 1)]),
        "rooms": table(spark, "rooms", [(1, 10)]),
        "schedules": table(spark, "schedules", [(1, 1, 1, D(2024, 1, 1), D(2024, 1, 1, 1)),
                                                (2, 2, 1, D(2024, 1, 2), D(2024, 1, 2, 1))]),
        "bookings": table(spark, "bookings", [(1, 2, 1, "confirmed"), (2, 3, 2, "confirmed")]),
        "reviews": table(spark, "reviews", [(1, 2, 1, 1, 5), (2, 3, None, 2, 4)]),
        "payments": table(spark, "payments", [(1, 1, Decimal("5.00"), "completed"), (2, 2, Decimal("5.00"), None)]),
    }


def _log(changes_df):
    return {tuple(r) for r in changes_df.collect()}


def test_delete_class_sets_review_null_or_blocks(spark):
    club = _club(spark)
    keys = spark.createDataFrame([(1,), (2,), (99,)], "key long")
    new, log = changes.delete_rows(club, "classes", keys)
    assert _log(log) == {
        ("classes", 1, "deleted"), ("schedules", 1, "deleted"), ("bookings", 1, "deleted"),
        ("reviews", 1, "set_null:class_id"), ("classes", 2, "blocked"),
    }
    assert [tuple(r) for r in new["reviews"].orderBy("id").collect()] == [(1, 2, 1, None, 5), (2, 3, None, 2, 4)]
    assert sorted(r["id"] for r in new["classes"].collect()) == [2]


def test_delete_coach_is_refused_member_cascades(spark):
    club = _club(spark)
    keys = spark.createDataFrame([(1,), (2,)], "key long")
    new, log = changes.delete_rows(club, "users", keys)
    assert _log(log) == {
        ("users", 1, "blocked"), ("users", 2, "deleted"), ("bookings", 1, "deleted"),
        ("reviews", 1, "deleted"), ("payments", 2, "deleted"),
    }
    assert sorted(r["id"] for r in new["payments"].collect()) == [1]


def test_update_all_or_nothing(spark):
    bookings = table(spark, "bookings", [(1, 1, 1, "pending"), (2, 1, 2, "confirmed")])
    new, bad = changes.update_rows(bookings, "bookings", F.col("status") == "pending", {"status": F.lit("cancelled")})
    assert bad.count() == 0 and [r["status"] for r in new.orderBy("id").collect()] == ["cancelled", "confirmed"]
    same, bad = changes.update_rows(bookings, "bookings", F.col("id") == 2, {"status": F.lit("waiting")})
    assert [tuple(r) for r in bad.collect()] == [(2, "status_allowed")]
    assert same is bookings
    with pytest.raises(ValueError):
        changes.update_rows(bookings, "bookings", F.lit(True), {"id": F.lit(9)})


def test_checks_find_planted_faults(spark):
    # Made up for the test: each row breaks (or just passes) one rule on purpose.
    users = table(spark, "users", [(1, "a" * 255), (2, "b" * 256), (3, None), (3, "c")])
    pays = table(spark, "payments", [(1, 1, Decimal("99999999.99"), "completed")])
    bookings = table(spark, "bookings", [(1, 1, 1, None), (2, 1, 1, "pending")])
    schedules = table(spark, "schedules", [(1, 1, 1, D(2024, 1, 1), D(2024, 1, 1))])
    reviews = table(spark, "reviews", [(1, 1, None, 1, 3), (2, 1, 42, None, 3)])
    classes = table(spark, "classes", [(1, 1, 1)])
    tables = {"users": users, "payments": pays, "bookings": bookings, "schedules": schedules,
              "reviews": reviews, "classes": classes}
    assert _log(quality.check_types(tables)) == {("users", "too_long:email", "2")}
    assert _log(quality.check_row_rules(tables)) == {("bookings", "status_allowed", "2"),
                                                     ("schedules", "end_after_start", "1")}
    assert ("reviews", "foreign_key:coach_id", "2") in _log(quality.check_foreign_keys(tables))
    assert ("reviews", "foreign_key:coach_id", "1") not in _log(quality.check_foreign_keys(tables))
    assert _log(quality.check_unique(tables)) >= {("users", "unique:id", "3"), ("bookings", "unique:user_id,schedule_id", "1"),
                                                  ("bookings", "unique:user_id,schedule_id", "2")}
    assert ("users", "not_null:email", "3") in _log(quality.check_not_null(tables))


def test_merge_and_late_arrivals(spark):
    visits = table(spark, "attendance_logs", [
        (1, 1, D(2024, 1, 1, 10), D(2024, 1, 1, 11)),
        (2, 1, D(2024, 1, 1, 11), D(2024, 1, 1, 12)),
        (3, 1, D(2024, 1, 1, 13), D(2024, 1, 1, 14)),
        (4, 2, D(2023, 12, 31, 8), D(2023, 12, 31, 7)),
        (5, 2, D(2023, 12, 31, 9), None),
    ])
    stays = sorted(tuple(r) for r in activity.merge_overlapping_visits({"attendance_logs": visits}).collect())
    assert stays == [(1, D(2024, 1, 1, 10), D(2024, 1, 1, 12), 2), (1, D(2024, 1, 1, 13), D(2024, 1, 1, 14), 1)]
    late = sorted(tuple(r) for r in activity.late_arriving_visits({"attendance_logs": visits}).collect())
    assert [r[0] for r in late] == [4, 5]
    assert late[0][3] == 29 * 3600


def test_first_distinct_with_crowding_copies(spark):
    # Made-up payments: the smallest id is delivered many times, crowding a small take.
    rows = [(1, 1, Decimal("1.00"), "completed")] * 30 + [(i, 1, Decimal("2.00"), "completed") for i in range(2, 9)]
    pays = table(spark, "payments", rows)
    got = [tuple(r) for r in reports.first_distinct(pays.select("id", "amount"), "id", 5).collect()]
    assert got == [(1, Decimal("1.00"))] + [(i, Decimal("2.00")) for i in range(2, 6)]
    run = [r["running_total"] for r in reports.running_revenue({"payments": pays}).collect()]
    assert run == [Decimal("1.00"), Decimal("3.00"), Decimal("5.00"), Decimal("7.00"), Decimal("9.00")]


def test_a_row_that_clashes_with_a_stored_key_blocks_no_other(spark):
    stored = table(spark, "users", [(1, "a")])
    batch = table(spark, "users", [(1, "f"), (2, "f")])
    report = {(r["id"], r["accepted"]) for r in changes.append_rows(batch, "users", {}, stored).report.collect()}
    assert report == {(1, False), (2, True)}


def test_heavy_members_payments_are_dealt_to_groups(spark):
    payments = [(i, 1 if i < 90 else i % 7, 1.0, "completed") for i in range(120)]
    plans = [(i, 1 if i < 30 else i % 5, 1 + i % 2) for i in range(50)]
    tables = {
        "payments": spark.createDataFrame(payments, "id long, user_id long, amount double, status string"),
        "users": spark.createDataFrame([(i, f"m{i}") for i in range(7)], "id long, email string"),
        "user_memberships": spark.createDataFrame(plans, "id long, user_id long, membership_id long"),
        "memberships": spark.createDataFrame([(1, 30), (2, 60)], "id long, duration_days int"),
    }
    expected = sorted((f"m{p[1]}", 30 * h[2]) for p in payments for h in plans if p[1] == h[1])
    for pairs in (100, 1_000_000):
        found = reports.payments_with_membership(tables, pairs_per_group=pairs)
        assert sorted((r.email, r.duration_days) for r in found.collect()) == expected
