"""Bulk appends, upserts, updates and deletes against one-row-at-a-time simulations."""

import random

import pytest
from pyspark.sql import functions as F

from clubhouse.operators import changes
from clubhouse.plans import jobs
from tests.brute import apply_inserts, ids, rows

FOLDERS = ["odd", "sf0.001"]


def _report(df):
    return {r["id"]: r["reason"] for r in df.collect()}


def _check_report(df, expected):
    got = _report(df)
    assert got == expected
    accepted = {r["id"]: r["accepted"] for r in df.collect()}
    assert all(accepted[i] == (expected[i] is None) for i in expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_users(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"

    def check(r, seen):
        if r["email"] is None:
            return "not_null:email"
        if len(r["email"]) > 255:
            return "too_long:email"
        if r["email"] in seen:
            return "unique:email"
        seen[r["email"]] = True
        return None

    _check_report(jobs.append_users(spark, root), apply_inserts(rows(root, "users"), check))


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_bookings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users, sessions = ids(root, "users"), ids(root, "schedules")

    def check(r, seen):
        if r["user_id"] not in users:
            return "foreign_key:user_id"
        if r["schedule_id"] not in sessions:
            return "foreign_key:schedule_id"
        if r["status"] not in ("confirmed", "cancelled", None):
            return "status_allowed"
        pair = (r["user_id"], r["schedule_id"])
        if pair in seen:
            return "unique:user_id,schedule_id"
        seen[pair] = True
        return None

    _check_report(jobs.append_bookings(spark, root), apply_inserts(rows(root, "bookings"), check))


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_reviews(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users, classes = ids(root, "users"), ids(root, "classes")
    roster = ids(root, "classes", "coach_id")

    def check(r, _):
        coach = r["coach_id"] or None
        klass = r["class_id"] or None
        if r["user_id"] not in users:
            return "foreign_key:user_id"
        if r["rating"] is None:
            return "not_null:rating"
        if not 1 <= r["rating"] <= 5:
            return "rating_1_to_5"
        if coach is None and klass is None:
            return "coach_or_class"
        if coach is not None and coach not in roster:
            return "foreign_key:coach_id"
        if klass is not None and klass not in classes:
            return "foreign_key:class_id"
        return None

    _check_report(jobs.append_reviews(spark, root), apply_inserts(rows(root, "reviews"), check))


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_payments(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users = ids(root, "users")
    batch = rows(root, "payments")

    def check(r, _):
        status = r["status"] if r["status"] is not None else "completed"
        if r["user_id"] not in users:
            return "foreign_key:user_id"
        if r["amount"] < 0:
            return "amount_not_negative"
        if status not in ("completed", "failed"):
            return "status_allowed"
        return None

    expected = apply_inserts(batch, check)
    df = jobs.append_payments(spark, root)
    _check_report(df, expected)
    stored = {r["id"]: r["status"] for r in df.collect()}
    for r in batch:
        want = (r["status"] if r["status"] is not None else "completed") if expected[r["id"]] is None else None
        assert stored[r["id"]] == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_schedules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    classes, rooms = ids(root, "classes"), ids(root, "rooms")

    def check(r, _):
        if r["class_id"] not in classes:
            return "foreign_key:class_id"
        if r["room_id"] not in rooms:
            return "foreign_key:room_id"
        if not r["end_time"] > r["start_time"]:
            return "end_after_start"
        return None

    _check_report(jobs.append_schedules(spark, root), apply_inserts(rows(root, "schedules"), check))


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_user_memberships(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users, plans = ids(root, "users"), ids(root, "memberships")

    def check(r, _):
        if r["user_id"] not in users:
            return "foreign_key:user_id"
        if r["membership_id"] not in plans:
            return "foreign_key:membership_id"
        return None

    _check_report(jobs.append_user_memberships(spark, root), apply_inserts(rows(root, "user_memberships"), check))


@pytest.mark.parametrize("folder", FOLDERS)
def test_append_attendance_logs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users = ids(root, "users")

    def check(r, _):
        if r["end_time"] is None:
            return "not_null:end_time"
        if r["user_id"] not in users:
            return "foreign_key:user_id"
        return None

    _check_report(jobs.append_attendance_logs(spark, root), apply_inserts(rows(root, "attendance_logs"), check))


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_loyalty_points(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users = ids(root, "users")
    table = {r["user_id"]: r["points"] for r in rows(root, "loyalty_points")}
    for review in sorted(rows(root, "reviews"), key=lambda r: r["id"]):
        points = None if review["rating"] is None else review["rating"] * 100
        if review["user_id"] not in users or (points is not None and points < 0):
            continue
        table[review["user_id"]] = points
    got = {r["user_id"]: r["points"] for r in jobs.upsert_loyalty_points(spark, root).collect()}
    assert got == table


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_pending_bookings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = sorted(
        (r["id"], r["user_id"], r["schedule_id"], "cancelled" if r["status"] == "pending" else r["status"])
        for r in rows(root, "bookings")
    )
    got = sorted(tuple(r) for r in jobs.update_rows(spark, root).collect())
    assert got == expected


def _changes(df):
    out = [tuple(r) for r in df.collect()]
    assert len(out) == len(set(out))
    return set(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_users(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    users = rows(root, "users")
    coaches = ids(root, "classes", "coach_id")
    keys = {u["id"] for u in users if u["email"] is None or len(u["email"]) > 255}
    expected = set()
    for key in keys:
        if key in coaches:
            expected.add(("users", key, "blocked"))
            continue
        expected.add(("users", key, "deleted"))
        for table in ("loyalty_points", "user_memberships", "payments", "bookings", "attendance_logs", "reviews"):
            first = "user_id" if table == "loyalty_points" else "id"
            expected |= {(table, r[first], "deleted") for r in rows(root, table) if r["user_id"] == key}
    assert _changes(jobs.delete_users(spark, root)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_classes(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    sports = ids(root, "sports")
    reviews = rows(root, "reviews")
    keys = {c["id"] for c in rows(root, "classes") if c["sport_id"] not in sports}
    expected = set()
    for key in keys:
        if any(r["class_id"] == key and r["coach_id"] is None for r in reviews):
            expected.add(("classes", key, "blocked"))
            continue
        expected.add(("classes", key, "deleted"))
        sessions = {s["id"] for s in rows(root, "schedules") if s["class_id"] == key}
        expected |= {("schedules", s, "deleted") for s in sessions}
        expected |= {("bookings", b["id"], "deleted") for b in rows(root, "bookings") if b["schedule_id"] in sessions}
        expected |= {("reviews", r["id"], "set_null:class_id") for r in reviews if r["class_id"] == key}
    assert _changes(jobs.delete_classes(spark, root)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_schedules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    keys = {s["id"] for s in rows(root, "schedules") if s["end_time"] <= s["start_time"]}
    expected = {("schedules", k, "deleted") for k in keys}
    expected |= {("bookings", b["id"], "deleted") for b in rows(root, "bookings") if b["schedule_id"] in keys}
    assert _changes(jobs.delete_schedules(spark, root)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_delete_sports_rooms_memberships_bookings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    used_sports = ids(root, "classes", "sport_id")
    assert _changes(jobs.delete_sports(spark, root)) == {
        ("sports", s, "blocked" if s in used_sports else "deleted") for s in ids(root, "sports")
    }
    used_rooms = ids(root, "schedules", "room_id")
    assert _changes(jobs.delete_rooms(spark, root)) == {
        ("rooms", r["id"], "blocked" if r["id"] in used_rooms else "deleted")
        for r in rows(root, "rooms") if r["capacity"] <= 0
    }
    free = {m["id"] for m in rows(root, "memberships") if m["price"] == 0}
    assert _changes(jobs.delete_memberships(spark, root)) == {("memberships", m, "deleted") for m in free} | {
        ("user_memberships", um["id"], "deleted") for um in rows(root, "user_memberships") if um["membership_id"] in free
    }
    assert _changes(jobs.delete_bookings(spark, root)) == {
        ("bookings", b["id"], "deleted") for b in rows(root, "bookings") if b["status"] == "pending"
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_remove_orphans_transitively(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    refs = {
        "classes": [("sport_id", "sports"), ("coach_id", "users")],
        "schedules": [("class_id", "classes"), ("room_id", "rooms")],
        "bookings": [("schedule_id", "schedules"), ("user_id", "users")],
        "loyalty_points": [("user_id", "users")],
        "user_memberships": [("user_id", "users"), ("membership_id", "memberships")],
        "payments": [("user_id", "users")],
        "attendance_logs": [("user_id", "users")],
        "reviews": [("user_id", "users")],
    }
    names = ["sports", "rooms", "memberships", "users", *refs]
    live = {n: rows(root, n) for n in names}
    key = {n: ("user_id" if n == "loyalty_points" else "id") for n in names}
    removed = set()
    changed = True
    while changed:
        changed = False
        for child, links in refs.items():
            parent_ids = {parent: {p["id"] for p in live[parent]} for _, parent in links}
            keep = []
            for r in live[child]:
                if any(r[c] is not None and r[c] not in parent_ids[parent] for c, parent in links):
                    removed.add((child, r[key[child]]))
                    changed = True
                else:
                    keep.append(r)
            live[child] = keep
    assert _changes(jobs.remove_orphans_transitively(spark, root)) == removed


def test_delete_by_text_key(spark):
    settings = spark.createDataFrame([("a", "1"), ("b", None), ("B", "2")], "key string, value string")
    keys = spark.createDataFrame([("b",), ("unknown",)], "key string")
    new, log = changes.delete_rows({"system_settings": settings}, "system_settings", keys)
    assert sorted(r.key for r in new["system_settings"].collect()) == ["B", "a"]
    assert [tuple(r) for r in log.collect()] == [("system_settings", "b", "deleted")]


@pytest.mark.parametrize("seed", range(4))
def test_appends_with_several_unique_keys(spark, seed):
    """Random batches in which most rows share an id or an email with others."""
    rng = random.Random(seed)
    batch = [(i // 2, rng.randrange(25), rng.choice([None, "", *"abcdefghijklmnop"])) for i in range(60)]
    if seed == 0:  # a rejected row must not block a later one
        batch = [(1, 1, "x"), (2, 1, "y"), (3, 2, "y")]
    stored = [(3, "stored"), (4, "a")]
    columns = "turn int, id long, email string"
    frame = spark.createDataFrame([(t * 2 + n % 2, i, e) for n, (t, i, e) in enumerate(batch)], columns)
    existing = spark.createDataFrame(stored, "id long, email string")
    result = changes.append_rows(frame, "users", {}, existing, "turn")
    ids_held, emails, expected = {i for i, _ in stored}, {e for _, e in stored}, {}
    for row in sorted(frame.collect()):
        reason = "not_null:email" if row.email is None else "unique:email" if row.email in emails else "unique:id" if row.id in ids_held else None
        expected[row.turn] = reason
        if reason is None:
            ids_held.add(row.id)
            emails.add(row.email)
    assert {r.turn: r.reason for r in result.report.collect()} == expected
    assert result.table.count() == len(ids_held)


def test_repeated_ids_are_accepted_once(spark):
    rows = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c"), (8, "c")], "id long, email string")
    result = changes.append_rows(rows, "users", {})
    assert sorted(r.id for r in result.accepted.collect()) == [7, 8]
    assert [r.reason for r in result.rejected.where("id = 7").collect()] == ["unique:id"]


def test_appended_rows_are_judged_once(spark):
    # Made-up members: two share an email, a null email comes twice and one id is stored already.
    clashing = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "e")], "id long, email string")
    apart = spark.createDataFrame([(5, "b"), (6, "c")], "id long, email string")
    existing = spark.createDataFrame([(5, "stored")], "id long, email string")
    expected = {1: None, 2: "unique:email", 3: "not_null:email", 4: "not_null:email", 5: "unique:id"}
    for batch, reasons in ((clashing, expected), (apart, {5: "unique:id", 6: None}), (apart.limit(0), {})):
        rows = changes.append_rows(batch, "users", {}, existing).rows
        assert {r.id: r.reason for r in rows.collect()} == reasons
        assert "Join" not in rows._jdf.queryExecution().executedPlan().toString()


def test_update_is_judged_by_changed_columns_only(spark):
    payments = spark.createDataFrame([(1, 5, -3.0, "failed"), (2, 5, 4.0, "odd")], "id long, user_id long, amount double, status string")
    new, _ = changes.update_rows(payments, "payments", F.col("id") == 1, {"status": F.lit("completed")})
    assert {r.id: r.status for r in new.collect()} == {1: "completed", 2: "odd"}
    new, broken = changes.update_rows(payments, "payments", F.col("id") == 2, {"status": F.lit("still odd")})
    assert [tuple(r) for r in broken.collect()] == [(2, "status_allowed")] and new.where("status = 'odd'").count() == 1


def test_old_faults_of_a_review_do_not_block_a_delete(spark):
    classes = spark.createDataFrame([(1, 1, 9), (2, 1, 9), (3, 1, 9)], "id long, sport_id long, coach_id long")
    reviews = spark.createDataFrame([(10, 5, 9, 1, 9), (11, 5, None, 2, 4), (12, 5, 9, 3, None)], "id long, user_id long, coach_id long, class_id long, rating int")
    keys = spark.createDataFrame([(1,), (2,), (3,)], "key long")
    new, log = changes.delete_rows({"classes": classes, "reviews": reviews}, "classes", keys)
    assert {tuple(r) for r in log.collect()} == {
        ("classes", 1, "deleted"), ("reviews", 10, "set_null:class_id"), ("classes", 2, "blocked"), ("classes", 3, "deleted"), ("reviews", 12, "set_null:class_id"),
    }
    assert {r.id: r.class_id for r in new["reviews"].collect()} == {10: None, 11: 2, 12: None}
