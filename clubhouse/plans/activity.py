"""Operational reports on members, sessions, coaches, plans and gym visits.

Same conventions as :mod:`clubhouse.plans.reports`: each takes the raw tables, counts
whole-row copies once, and has a ``*_SQL`` oracle where its result is exact. Per-member
figures are aggregated per table before any join, so a member holding a large share of
the rows (the shared guest account) becomes one row per table and the joins carry no skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions.columns import epoch_micros, minutes_between, month_start
from clubhouse.operators.intervals import daily_peak_concurrency, merge_intervals, overlapping_pairs
from clubhouse.operators.ordered import prefix_aggregate
from clubhouse.sources.tables import distinct_rows

Tables = Mapping[str, DataFrame]


def _t(tables: Tables, name: str, where=None) -> DataFrame:
    """The table with copies counted once; ``where`` is applied first, so the filter reaches
    the scan and only matching rows are shuffled by the de-duplication (copies are whole-row
    copies, so filtering before or after gives the same rows)."""
    df = tables[name] if where is None else tables[name].where(where)
    return distinct_rows(df, name)


def _count(name: str = "n"):
    return F.count(F.lit(1)).alias(name)


def _flag_count(cond, name: str):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long").alias(name)


MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH b AS (SELECT user_id, COUNT(*) AS bookings,
                  COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled
           FROM (SELECT DISTINCT * FROM bookings) GROUP BY user_id),
     a AS (SELECT user_id, COUNT(*) AS visits FROM (SELECT DISTINCT * FROM attendance_logs) GROUP BY user_id),
     p AS (SELECT user_id, SUM(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
           WHERE status = 'completed' GROUP BY user_id),
     m AS (SELECT user_id, COUNT(*) AS active_plans FROM user_memberships WHERE is_active GROUP BY user_id)
SELECT u.id AS user_id, u.email,
       COALESCE(b.bookings, 0) AS bookings, COALESCE(b.cancelled, 0) AS cancelled,
       COALESCE(a.visits, 0) AS visits, CAST(COALESCE(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       COALESCE(m.active_plans, 0) AS active_plans, l.points
FROM users u
LEFT JOIN b ON b.user_id = u.id LEFT JOIN a ON a.user_id = u.id
LEFT JOIN p ON p.user_id = u.id LEFT JOIN m ON m.user_id = u.id
LEFT JOIN loyalty_points l ON l.user_id = u.id
"""


def member_activity_summary(tables: Tables) -> DataFrame:
    """One profile row per member: bookings, cancellations, visits, money paid, active plans
    and loyalty points. Every per-table figure is aggregated by member before joining."""
    bookings = _t(tables, "bookings").groupBy("user_id").agg(
        _count("bookings"), _flag_count(F.col("status") == "cancelled", "cancelled")
    )
    visits = _t(tables, "attendance_logs").groupBy("user_id").agg(_count("visits"))
    paid = (
        _t(tables, "payments", F.col("status") == "completed")
        .groupBy("user_id")
        .agg(F.sum("amount").alias("paid"))
    )
    plans = tables["user_memberships"].where(F.col("is_active")).groupBy("user_id").agg(_count("active_plans"))
    points = tables["loyalty_points"].select("user_id", "points")
    out = tables["users"].select(F.col("id").alias("user_id"), "email")
    for part in (bookings, visits, paid, plans, points):
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id",
        "email",
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
        F.coalesce("active_plans", F.lit(0)).cast("long").alias("active_plans"),
        "points",
    )


SESSION_OCCUPANCY_SQL = """
WITH c AS (SELECT schedule_id, COUNT(*) AS confirmed FROM (SELECT DISTINCT * FROM bookings)
           WHERE status = 'confirmed' GROUP BY schedule_id)
SELECT s.id AS schedule_id, s.room_id, r.capacity, COALESCE(c.confirmed, 0) AS confirmed,
       COALESCE(c.confirmed, 0) > r.capacity AS over_capacity
FROM (SELECT DISTINCT * FROM schedules) s
LEFT JOIN rooms r ON r.id = s.room_id LEFT JOIN c ON c.schedule_id = s.id
"""


def session_occupancy(tables: Tables) -> DataFrame:
    """Confirmed bookings per session against its room's capacity, flagging overbooking."""
    confirmed = (
        _t(tables, "bookings", F.col("status") == "confirmed")
        .groupBy("schedule_id")
        .agg(_count("confirmed"))
    )
    rooms = tables["rooms"].select(F.col("id").alias("room_id"), "capacity")
    sessions = _t(tables, "schedules").select(F.col("id").alias("schedule_id"), "room_id")
    out = sessions.join(rooms, "room_id", "left").join(confirmed, "schedule_id", "left")
    n = F.coalesce(F.col("confirmed"), F.lit(0)).cast("long")
    return out.select("schedule_id", "room_id", "capacity", n.alias("confirmed"), (n > F.col("capacity")).alias("over_capacity"))


ROOM_DOUBLE_BOOKINGS_SQL = """
WITH s AS (SELECT DISTINCT * FROM schedules WHERE end_time > start_time)
SELECT a.room_id, a.id AS first_id, b.id AS second_id
FROM s a JOIN s b ON a.room_id = b.room_id AND a.id < b.id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
"""


def room_double_bookings(tables: Tables) -> DataFrame:
    """Pairs of sessions in the same room at overlapping times (touching is not overlap)."""
    sessions = _t(tables, "schedules", F.col("end_time") > F.col("start_time"))
    return overlapping_pairs(sessions, "room_id")


COACH_DOUBLE_BOOKINGS_SQL = """
WITH s AS (SELECT DISTINCT s.id, c.coach_id, s.start_time, s.end_time
           FROM schedules s JOIN classes c ON c.id = s.class_id WHERE s.end_time > s.start_time)
SELECT a.coach_id, a.id AS first_id, b.id AS second_id
FROM s a JOIN s b ON a.coach_id = b.coach_id AND a.id < b.id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
"""


def coach_double_bookings(tables: Tables) -> DataFrame:
    """Pairs of sessions taught by the same coach at overlapping times."""
    classes = tables["classes"].select(F.col("id").alias("class_id"), "coach_id")
    sessions = (
        _t(tables, "schedules", F.col("end_time") > F.col("start_time"))
        .join(classes, "class_id")
        .select("id", "coach_id", "start_time", "end_time")
    )
    return overlapping_pairs(sessions, "coach_id")


EXPIRED_ACTIVE_AS_OF = dt.date(2025, 7, 1)

EXPIRED_ACTIVE_MEMBERSHIPS_SQL = """
SELECT id, user_id, membership_id, ended_at FROM user_memberships
WHERE is_active AND ended_at < DATE '2025-07-01'
"""


def expired_active_memberships(tables: Tables, as_of: dt.date = EXPIRED_ACTIVE_AS_OF) -> DataFrame:
    """Plans still flagged active although they ended before ``as_of``."""
    return (
        tables["user_memberships"]
        .where(F.col("is_active") & (F.col("ended_at") < F.lit(as_of)))
        .select("id", "user_id", "membership_id", "ended_at")
    )


DAILY_ATTENDANCE_SQL = """
SELECT CAST(start_time AS DATE) AS day, COUNT(*) AS visits, COUNT(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT * FROM attendance_logs) GROUP BY 1
"""


def daily_attendance(tables: Tables) -> DataFrame:
    """Visits and distinct visitors per calendar day of check-in."""
    visits = _t(tables, "attendance_logs").select(F.to_date("start_time").alias("day"), "user_id")
    # Distinct (day, member) first: the guest account's many daily visits collapse map-side.
    per_member = visits.groupBy("day", "user_id").agg(_count("n"))
    return per_member.groupBy("day").agg(
        F.sum("n").cast("long").alias("visits"), F.count(F.lit(1)).alias("visitors")
    )


USER_VISIT_STATS_SQL = """
SELECT user_id, COUNT(*) AS visits,
       COUNT(*) FILTER (WHERE end_time > start_time) AS closed_visits,
       COALESCE(SUM(epoch_us(end_time) - epoch_us(start_time)) FILTER (WHERE end_time > start_time) / 60e6, 0.0)
         AS total_minutes,
       MIN(start_time) AS first_visit, MAX(start_time) AS last_visit
FROM (SELECT DISTINCT * FROM attendance_logs) GROUP BY user_id
"""


def user_visit_stats(tables: Tables) -> DataFrame:
    """Per member: visits, closed visits, minutes inside over closed visits, first and last
    check-in. A visit is closed when its check-out is known and after its check-in."""
    closed = F.col("end_time") > F.col("start_time")
    return (
        _t(tables, "attendance_logs")
        .groupBy("user_id")
        .agg(
            _count("visits"),
            _flag_count(closed, "closed_visits"),
            F.coalesce(
                F.sum(F.when(closed, F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")))) / 6e7,
                F.lit(0.0),
            ).alias("total_minutes"),
            F.min("start_time").alias("first_visit"),
            F.max("start_time").alias("last_visit"),
        )
    )


def _closed_visits(tables: Tables) -> DataFrame:
    return _t(tables, "attendance_logs", F.col("end_time") > F.col("start_time"))


def peak_concurrent_visitors(tables: Tables) -> DataFrame:
    """Per day, the most visits in progress at one instant (visits are ``[in, out)``)."""
    visits = tables["attendance_logs"]
    # A set number of partitions is not merged to a few large ones, whose instants would fill a task.
    spread = visits.repartition(int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    return daily_peak_concurrency(_closed_visits({"attendance_logs": spread}))


MERGE_OVERLAPPING_VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM attendance_logs WHERE end_time > start_time),
o AS (SELECT *, MAX(end_time) OVER (PARTITION BY user_id ORDER BY start_time, end_time, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
g AS (SELECT *, SUM(CASE WHEN prev_end IS NULL OR start_time > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY start_time, end_time, id) AS stay FROM o)
SELECT user_id, MIN(start_time) AS stay_start, MAX(end_time) AS stay_end, COUNT(*) AS visits
FROM g GROUP BY user_id, stay
"""


def merge_overlapping_visits(tables: Tables) -> DataFrame:
    """Each member's overlapping or touching visits merged into continuous stays."""
    merged = merge_intervals(_closed_visits(tables), "user_id")
    return merged.select(
        "user_id",
        F.col("span_start").alias("stay_start"),
        F.col("span_end").alias("stay_end"),
        F.col("members").alias("visits"),
    )


def _bookings_by_sport(tables: Tables, *extra) -> DataFrame:
    """Deduplicated bookings traced through session and class to the sport's name."""
    classes = tables["classes"].select(F.col("id").alias("class_id"), "sport_id")
    sports = tables["sports"].select(F.col("id").alias("sport_id"), "name")
    sessions = (
        _t(tables, "schedules")
        .select(F.col("id").alias("schedule_id"), "class_id", *extra)
        .join(classes, "class_id")
        .join(sports, "sport_id")
    )
    return _t(tables, "bookings").select("schedule_id", "status").join(sessions, "schedule_id")


CANCELLATION_RATE_BY_SPORT_SQL = """
SELECT sp.name, COUNT(*) AS bookings, COUNT(*) FILTER (WHERE b.status = 'cancelled') AS cancelled,
       (COUNT(*) FILTER (WHERE b.status = 'cancelled'))::DOUBLE / COUNT(*) AS rate
FROM (SELECT DISTINCT * FROM bookings) b JOIN (SELECT DISTINCT * FROM schedules) s ON s.id = b.schedule_id
JOIN classes c ON c.id = s.class_id JOIN sports sp ON sp.id = c.sport_id
GROUP BY sp.name
"""


def cancellation_rate_by_sport(tables: Tables) -> DataFrame:
    """Share of bookings cancelled (status exactly ``cancelled``) per sport."""
    per_session = _t(tables, "bookings").groupBy("schedule_id").agg(
        _count("n"), _flag_count(F.col("status") == "cancelled", "c")
    )
    classes = tables["classes"].select(F.col("id").alias("class_id"), "sport_id")
    sports = tables["sports"].select(F.col("id").alias("sport_id"), "name")
    sessions = _t(tables, "schedules").select(F.col("id").alias("schedule_id"), "class_id")
    out = (
        per_session.join(sessions, "schedule_id")
        .join(classes, "class_id")
        .join(sports, "sport_id")
        .groupBy("name")
        .agg(F.sum("n").cast("long").alias("bookings"), F.sum("c").cast("long").alias("cancelled"))
    )
    return out.withColumn("rate", F.col("cancelled") / F.col("bookings"))


SPORT_BOOKINGS_BY_MONTH_SQL = """
SELECT sp.name AS sport, CAST(date_trunc('month', s.start_time) AS DATE) AS month, COUNT(*) AS bookings
FROM (SELECT DISTINCT * FROM bookings) b JOIN (SELECT DISTINCT * FROM schedules) s ON s.id = b.schedule_id
JOIN classes c ON c.id = s.class_id JOIN sports sp ON sp.id = c.sport_id
GROUP BY 1, 2
"""


def sport_bookings_by_month(tables: Tables) -> DataFrame:
    """Bookings per sport per calendar month of the session."""
    per_session = _t(tables, "bookings").groupBy("schedule_id").agg(_count("n"))
    classes = tables["classes"].select(F.col("id").alias("class_id"), "sport_id")
    sports = tables["sports"].select(F.col("id").alias("sport_id"), F.col("name").alias("sport"))
    sessions = _t(tables, "schedules").select(
        F.col("id").alias("schedule_id"), "class_id", month_start("start_time").alias("month")
    )
    return (
        per_session.join(sessions, "schedule_id")
        .join(classes, "class_id")
        .join(sports, "sport_id")
        .groupBy("sport", "month")
        .agg(F.sum("n").cast("long").alias("bookings"))
    )


COACH_ACTIVITY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT * FROM schedules), b AS (SELECT DISTINCT * FROM bookings),
coaches AS (SELECT DISTINCT coach_id FROM classes),
cl AS (SELECT coach_id, COUNT(*) AS classes FROM classes GROUP BY coach_id),
se AS (SELECT c.coach_id, COUNT(*) AS sessions FROM s JOIN classes c ON c.id = s.class_id GROUP BY c.coach_id),
bk AS (SELECT c.coach_id, COUNT(*) AS bookings FROM b JOIN s ON s.id = b.schedule_id
       JOIN classes c ON c.id = s.class_id GROUP BY c.coach_id),
rv AS (SELECT coach_id, COUNT(*) AS reviews, AVG(rating)::DOUBLE AS avg_rating FROM reviews GROUP BY coach_id)
SELECT k.coach_id, COALESCE(cl.classes, 0) AS classes, COALESCE(se.sessions, 0) AS sessions,
       COALESCE(bk.bookings, 0) AS bookings, COALESCE(rv.reviews, 0) AS reviews, rv.avg_rating
FROM coaches k LEFT JOIN cl USING (coach_id) LEFT JOIN se USING (coach_id)
LEFT JOIN bk USING (coach_id) LEFT JOIN rv USING (coach_id)
"""


def coach_activity_summary(tables: Tables) -> DataFrame:
    """Per coach (a member teaching at least one class): classes, sessions, bookings in
    those sessions, reviews naming the coach and their mean rating."""
    classes = tables["classes"].select(F.col("id").alias("class_id"), "coach_id")
    per_class_classes = classes.groupBy("coach_id").agg(_count("classes"))
    bookings_per_session = _t(tables, "bookings").groupBy("schedule_id").agg(_count("nb"))
    sessions = (
        _t(tables, "schedules")
        .select(F.col("id").alias("schedule_id"), "class_id")
        .join(bookings_per_session, "schedule_id", "left")
        .groupBy("class_id")
        .agg(_count("ns"), F.sum("nb").alias("nb"))
        .join(classes, "class_id")
        .groupBy("coach_id")
        .agg(F.sum("ns").alias("sessions"), F.sum("nb").alias("bookings"))
    )
    reviews = tables["reviews"].where(F.col("coach_id").isNotNull()).groupBy("coach_id").agg(
        _count("reviews"), F.avg("rating").alias("avg_rating")
    )
    out = per_class_classes.join(sessions, "coach_id", "left").join(reviews, "coach_id", "left")
    return out.select(
        "coach_id",
        F.col("classes").cast("long").alias("classes"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_rating",
    )


DUPLICATE_EMAILS_IGNORING_CASE_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, COUNT(*) AS users,
       list_sort(list(id)) AS user_ids
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def normalised_email(col: str = "email"):
    """Email without surrounding white space, lower-cased by the Unicode default mapping."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def duplicate_emails_ignoring_case(tables: Tables) -> DataFrame:
    """Groups of members whose emails match once case and surrounding space are ignored.

    Groups are found by counting first; only the ids of repeated emails are then gathered.
    """
    users = tables["users"].where(F.col("email").isNotNull()).select("id", normalised_email().alias("email"))
    repeated = users.groupBy("email").agg(_count("users")).where(F.col("users") >= 2)
    ids = users.join(repeated.select("email"), "email", "left_semi").groupBy("email").agg(
        F.array_sort(F.collect_list("id")).alias("user_ids")
    )
    return repeated.join(ids, "email").select("email", "users", "user_ids")


PLAN_ACTIVE_AS_OF = dt.date(2025, 1, 1)

PLAN_ACTIVE_COUNTS_SQL = """
SELECT m.id AS membership_id,
       COUNT(um.id) FILTER (WHERE um.started_at <= DATE '2025-01-01' AND DATE '2025-01-01' <= um.ended_at) AS running,
       COUNT(um.id) FILTER (WHERE um.is_active) AS flagged
FROM memberships m LEFT JOIN user_memberships um ON um.membership_id = m.id
GROUP BY m.id
"""


def plan_active_counts(tables: Tables, as_of: dt.date = PLAN_ACTIVE_AS_OF) -> DataFrame:
    """Per plan: member plans running on ``as_of`` by their dates, and those flagged active."""
    day = F.lit(as_of)
    per_plan = tables["user_memberships"].groupBy("membership_id").agg(
        _flag_count((F.col("started_at") <= day) & (day <= F.col("ended_at")), "running"),
        _flag_count(F.col("is_active"), "flagged"),
    )
    plans = tables["memberships"].select(F.col("id").alias("membership_id"))
    return plans.join(per_plan, "membership_id", "left").select(
        "membership_id",
        F.coalesce("running", F.lit(0)).cast("long").alias("running"),
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
    )


LATE_ARRIVING_VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM attendance_logs),
h AS (SELECT *, MAX(start_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM v)
SELECT id, user_id, start_time, CAST(floor((epoch_us(high) - epoch_us(start_time)) / 1e6) AS BIGINT) AS behind_seconds
FROM h WHERE epoch_us(high) - epoch_us(start_time) > 3600 * 1e6
"""


def late_arriving_visits(tables: Tables, tolerance_seconds: int = 3600) -> DataFrame:
    """Visits whose check-in is more than ``tolerance_seconds`` behind the latest check-in
    received before them (arrival order is ascending id)."""
    visits = _t(tables, "attendance_logs").select("id", "user_id", "start_time")
    seen = prefix_aggregate(visits, ["id"], F.col("start_time"), "high", "max", inclusive=False)
    behind_us = epoch_micros("high") - epoch_micros("start_time")
    return seen.where(behind_us > tolerance_seconds * 1_000_000).select(
        "id", "user_id", "start_time", F.floor(behind_us / 1_000_000).cast("long").alias("behind_seconds")
    )


ASSIGN_IDS_SQL = """
SELECT id, ROW_NUMBER() OVER (ORDER BY start_time, id) AS new_id
FROM (SELECT DISTINCT * FROM attendance_logs)
"""


def assign_visit_ids(tables: Tables, start_after: int = 0) -> DataFrame:
    """New dense ids for every distinct visit in check-in order (ties by old id), starting
    after ``start_after``, as an id sequence would give rows inserted in that order."""
    from clubhouse.operators.ordered import row_positions

    visits = _t(tables, "attendance_logs").select("id", "start_time")
    return row_positions(visits, ["start_time", "id"], "new_id", start_after).select("id", "new_id")


def approx_daily_unique_visitors(tables: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per day (HyperLogLog++, mergeable partial sketches)."""
    return (
        tables["attendance_logs"]
        .groupBy(F.to_date("start_time").alias("day"))
        .agg(F.approx_count_distinct("user_id", relative_sd).cast("double").alias("visitors"))
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_visit_duration_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed visit length in minutes
    (Greenwald-Khanna summaries merged across tasks; rank error about 1/accuracy)."""
    minutes = _closed_visits(tables).select(minutes_between("start_time", "end_time").alias("m"))
    qs = minutes.agg(F.percentile_approx("m", list(QUANTILES), accuracy).alias("q"))
    return qs.select(
        F.posexplode(F.col("q")).alias("i", "minutes")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("minutes").cast("double").alias("minutes"),
    )


LOOKUP_ROWS_SQL = """
SELECT id, email FROM users WHERE id IN (SELECT user_id FROM loyalty_points WHERE points IS NULL)
"""


def lookup_rows(rows: DataFrame, keys: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is among ``keys`` (one column of the same name)."""
    return rows.join(keys.select(key).distinct(), key, "left_semi").select(*columns)


def members_with_unknown_points(tables: Tables) -> DataFrame:
    """Contact rows (id, email) of members whose loyalty points are unknown."""
    keys = tables["loyalty_points"].where(F.col("points").isNull()).select(F.col("user_id").alias("id"))
    return lookup_rows(tables["users"], keys, "id", ["id", "email"])


MEMBER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month FROM attendance_logs)
SELECT a.month, COUNT(*) AS active, COUNT(b.user_id) AS retained, COUNT(b.user_id)::DOUBLE / COUNT(*) AS rate
FROM m a LEFT JOIN m b ON b.user_id = a.user_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
GROUP BY a.month
"""


def member_retention(tables: Tables) -> DataFrame:
    """Per calendar month with visits: members who visited (active), how many of them visit
    again the next month (retained), and the share. The last month's retention is 0 until
    the next month's visits arrive.

    Visits collapse to distinct (member, month) pairs first, so the guest account's many
    visits become one row per month before any join.
    """
    months = tables["attendance_logs"].select("user_id", month_start("start_time").alias("month")).distinct()
    came_back = months.select("user_id", F.add_months("month", -1).alias("month"), F.lit(True).alias("_back"))
    return (
        months.join(came_back, ["user_id", "month"], "left")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active"), F.count("_back").alias("retained"))
        .withColumn("rate", F.col("retained") / F.col("active"))
    )


OVERLAPPING_MEMBER_PLANS_SQL = """
WITH p AS (SELECT * FROM user_memberships WHERE ended_at > started_at)
SELECT a.user_id, a.id AS first_id, b.id AS second_id
FROM p a JOIN p b ON a.user_id = b.user_id AND a.id < b.id
 AND a.started_at < b.ended_at AND b.started_at < a.ended_at
"""

_MONTH_US = 30 * 86_400_000_000


def overlapping_member_plans(tables: Tables) -> DataFrame:
    """Pairs of plans held by the same member whose date ranges overlap, each pair once.

    A plan covers the days from ``started_at`` up to, not including, ``ended_at``; plans
    ending on or before their start are left out. Pairs are found by the slotted interval
    join with 30-day slots, so a member with many plans is never compared all against all.
    """
    plans = tables["user_memberships"].where(F.col("ended_at") > F.col("started_at")).select(
        "id",
        "user_id",
        F.col("started_at").cast("timestamp_ntz").alias("start_time"),
        F.col("ended_at").cast("timestamp_ntz").alias("end_time"),
    )
    return overlapping_pairs(plans, "user_id", slot_micros=_MONTH_US)
