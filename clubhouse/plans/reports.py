"""The club's sixteen standard reports, plus full (unlimited) forms of the ranked ones.

Every report takes a mapping of table name to DataFrame, as read from a club export, and
returns a lazy DataFrame. Raw exports can hold whole rows delivered twice; each report
counts such copies once. The ``*_SQL`` constants state the same results in plain SQL over
views of the raw tables (DuckDB dialect) and serve as test oracles.

Reports that show "the first n" rows take ``limit``; ``limit=None`` returns every row.
Where a limited report needs a global order, the rows are cut to the top n first
(``TakeOrderedAndProject``, a distributed top-k) and the window runs on those n rows only,
which is exact because no frame looks past the current row's predecessors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.operators.ordered import competition_rank, prefix_aggregate, row_positions, trailing_mean
from clubhouse.sources.tables import distinct_rows

Tables = Mapping[str, DataFrame]


def _t(tables: Tables, name: str, where=None) -> DataFrame:
    """The table with copies counted once; ``where`` is applied first, so the filter reaches
    the scan and only matching rows are shuffled by the de-duplication (copies are whole-row
    copies, so filtering before or after gives the same rows)."""
    df = tables[name] if where is None else tables[name].where(where)
    return distinct_rows(df, name)


def _limited(df: DataFrame, limit: int | None, *order) -> DataFrame:
    return df if limit is None else df.orderBy(*order).limit(limit)


# --- aggregates --------------------------------------------------------------------------

TOTAL_REVENUE_SQL = """
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM payments) WHERE status = 'completed'
"""


def total_revenue(tables: Tables) -> DataFrame:
    """Sum of completed payments (status exactly ``completed``); 0.00 when there are none."""
    paid = _t(tables, "payments", F.col("status") == "completed")
    return paid.agg(F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(20,2)")).alias("total_revenue"))


AVERAGE_RATING_SQL = """
SELECT COALESCE(AVG(rating), 0.0)::DOUBLE AS avg_rating FROM reviews
"""


def average_rating(tables: Tables) -> DataFrame:
    """Mean of every non-null rating, coach and class reviews alike; 0.0 when none."""
    return tables["reviews"].agg(F.coalesce(F.avg("rating"), F.lit(0.0)).alias("avg_rating"))


BOOKINGS_PER_DAY_ALL_SQL = """
SELECT CAST(s.start_time AS DATE) AS day, COUNT(*) AS bookings
FROM (SELECT DISTINCT * FROM bookings) b
JOIN (SELECT DISTINCT * FROM schedules) s ON s.id = b.schedule_id
GROUP BY 1
"""

BOOKINGS_PER_DAY_SQL = BOOKINGS_PER_DAY_ALL_SQL + " ORDER BY day DESC LIMIT 7"


def bookings_per_day(tables: Tables, limit: int | None = 7) -> DataFrame:
    """Bookings (any status) per session date, latest dates first; only dates with bookings.

    Bookings are counted per session before the join, so a popular session becomes one
    row and the join carries no skew.
    """
    per_session = _t(tables, "bookings").groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n"))
    sessions = _t(tables, "schedules").select("id", F.to_date("start_time").alias("day"))
    joined = per_session.join(sessions, per_session["schedule_id"] == sessions["id"])
    out = joined.groupBy("day").agg(F.sum("n").alias("bookings"))
    return _limited(out, limit, F.desc("day"))


def bookings_per_day_all(tables: Tables) -> DataFrame:
    return bookings_per_day(tables, None)


TOP_SPORTS_BY_ATTENDANCE_ALL_SQL = """
WITH a AS (SELECT DISTINCT * FROM attendance_logs),
     b AS (SELECT DISTINCT * FROM bookings),
     s AS (SELECT DISTINCT * FROM schedules)
SELECT sp.name, COUNT(*) AS visits
FROM a JOIN b ON a.user_id = b.user_id
JOIN s ON s.id = b.schedule_id
JOIN classes c ON c.id = s.class_id
JOIN sports sp ON sp.id = c.sport_id
GROUP BY sp.name
"""

TOP_SPORTS_BY_ATTENDANCE_SQL = TOP_SPORTS_BY_ATTENDANCE_ALL_SQL + " ORDER BY visits DESC, name LIMIT 5"


def top_sports_by_attendance(tables: Tables, limit: int | None = 5) -> DataFrame:
    """Visits per sport where every gym visit of a member counts once per booking that
    member holds in the sport (visits are not tied to sessions).

    Instead of joining visits to bookings row by row (visits x bookings rows per member,
    all of the guest account's on one task), both sides are counted per member first and
    the products summed.
    """
    visits = _t(tables, "attendance_logs").groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    session_sport = (
        _t(tables, "schedules")
        .select(F.col("id").alias("schedule_id"), "class_id")
        .join(tables["classes"].select(F.col("id").alias("class_id"), "sport_id"), "class_id")
        .select("schedule_id", "sport_id")
    )
    booked = (
        _t(tables, "bookings")
        .select("user_id", "schedule_id")
        .join(session_sport, "schedule_id")
        .groupBy("user_id", "sport_id")
        .agg(F.count(F.lit(1)).alias("booked"))
    )
    per_sport = (
        booked.join(visits, "user_id")
        .groupBy("sport_id")
        .agg(F.sum(F.col("visits") * F.col("booked")).alias("visits"))
    )
    sports = tables["sports"].select(F.col("id").alias("sport_id"), "name")
    out = per_sport.join(sports, "sport_id").groupBy("name").agg(F.sum("visits").cast("long").alias("visits"))
    return _limited(out, limit, F.desc("visits"), F.asc("name"))


def top_sports_by_attendance_all(tables: Tables) -> DataFrame:
    return top_sports_by_attendance(tables, None)


# --- windows -----------------------------------------------------------------------------

LOYALTY_RANK_ALL_SQL = """
SELECT user_id, points, CAST(RANK() OVER (ORDER BY points DESC NULLS FIRST) AS INTEGER) AS rank
FROM loyalty_points
"""

LOYALTY_RANK_SQL = LOYALTY_RANK_ALL_SQL + " ORDER BY rank, user_id LIMIT 10"

_NULL_POINTS_FIRST = -(2**40)


def _points_key():
    """Ascending key for points descending with unknown points first."""
    return F.when(F.col("points").isNull(), F.lit(_NULL_POINTS_FIRST)).otherwise(-F.col("points").cast("long"))


def loyalty_rank(tables: Tables, limit: int | None = 10) -> DataFrame:
    """Competition rank by points (ties share a rank, gaps follow; unknown points rank 1).

    With a limit, the top rows by (points, user_id) are taken first: every row ranked
    ahead of one of them is among them, so ranking just those rows is exact.
    """
    points = tables["loyalty_points"].select("user_id", "points")
    if limit is None:
        return competition_rank(points, _points_key(), "rank").select("user_id", "points", "rank")
    top = points.orderBy(F.desc_nulls_first("points"), "user_id").limit(limit)
    w = Window.orderBy(F.desc_nulls_first("points"))
    return top.select("user_id", "points", F.rank().over(w).alias("rank"))


def loyalty_rank_all(tables: Tables) -> DataFrame:
    return loyalty_rank(tables, None)


RUNNING_REVENUE_ALL_SQL = """
SELECT id, amount,
       CAST(SUM(amount) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2))
         AS running_total
FROM (SELECT DISTINCT * FROM payments) WHERE status = 'completed'
"""

RUNNING_REVENUE_SQL = RUNNING_REVENUE_ALL_SQL + " ORDER BY id LIMIT 5"


def first_distinct(df: DataFrame, key: str, k: int) -> DataFrame:
    """The rows of the ``k`` smallest distinct ``key`` values, whole-row copies counted once.

    Copies share their key, so the smallest distinct keys are a prefix of the key order:
    a distributed top-k of the raw rows (a heap per partition, no shuffle of the table)
    that holds ``k`` distinct keys contains them all. The take doubles in the rare case
    that copies crowd it; each try is one small action.
    """
    take = 2 * k
    while True:
        top = df.orderBy(key).limit(take)
        seen = top.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("keys")).first()
        if seen["keys"] >= k or seen["rows"] < take:
            return top.dropDuplicates().orderBy(key).limit(k)
        take *= 4


def running_revenue(tables: Tables, limit: int | None = 5) -> DataFrame:
    """Running total of completed payments in id order."""
    if limit is not None:
        raw = tables["payments"].where(F.col("status") == "completed").select("id", "amount")
        first = first_distinct(raw, "id", limit)
        w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return first.select("id", "amount", F.sum("amount").over(w).cast("decimal(20,2)").alias("running_total"))
    paid = _t(tables, "payments", F.col("status") == "completed").select("id", "amount")
    out = prefix_aggregate(paid, ["id"], F.col("amount"), "running_total", "sum", True)
    return out.select("id", "amount", F.col("running_total").cast("decimal(20,2)").alias("running_total"))


def running_revenue_all(tables: Tables) -> DataFrame:
    return running_revenue(tables, None)


CLASS_BOOKINGS_MOVING_AVG_ALL_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings), s AS (SELECT DISTINCT * FROM schedules),
per AS (
  SELECT c.id, COUNT(b.id) AS bookings
  FROM classes c LEFT JOIN s ON s.class_id = c.id LEFT JOIN b ON b.schedule_id = s.id
  GROUP BY c.id)
SELECT id, bookings,
       AVG(bookings) OVER (ORDER BY id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DOUBLE AS moving_avg
FROM per
"""

CLASS_BOOKINGS_MOVING_AVG_SQL = CLASS_BOOKINGS_MOVING_AVG_ALL_SQL + " ORDER BY id LIMIT 10"


def _bookings_per_class(tables: Tables, classes: DataFrame, few: bool = False) -> DataFrame:
    """``(id, bookings)`` for the given classes; 0 for classes without bookings.

    With ``few`` classes, bookings are first cut to those classes' sessions, before the
    copies are removed, so only their bookings are shuffled (copies share their session).
    """
    keys = classes.select(F.col("id").alias("class_id"))
    sessions = distinct_rows(tables["schedules"].join(keys, "class_id", "left_semi"), "schedules")
    sessions = sessions.select(F.col("id").alias("schedule_id"), "class_id")
    bookings = tables["bookings"]
    if few:
        bookings = bookings.join(sessions.select("schedule_id"), "schedule_id", "left_semi")
    per_session = distinct_rows(bookings, "bookings").groupBy("schedule_id").agg(F.count(F.lit(1)).alias("n"))
    per_class = (
        sessions.join(per_session, "schedule_id")
        .groupBy("class_id")
        .agg(F.sum("n").alias("bookings"))
    )
    return (
        classes.select("id")
        .join(per_class, classes["id"] == per_class["class_id"], "left")
        .select("id", F.coalesce(F.col("bookings"), F.lit(0)).cast("long").alias("bookings"))
    )


def class_bookings_moving_avg(tables: Tables, limit: int | None = 10) -> DataFrame:
    """Bookings per class and their mean over this class and the two before it by id."""
    classes = tables["classes"].select("id")
    if limit is not None:
        first = F.broadcast(classes.orderBy("id").limit(limit))
        counted = _bookings_per_class(tables, first, few=True)
        w = Window.orderBy("id").rowsBetween(-2, Window.currentRow)
        return counted.select("id", "bookings", F.avg("bookings").over(w).alias("moving_avg"))
    counted = row_positions(_bookings_per_class(tables, classes), ["id"], "_pos")
    return trailing_mean(counted, "_pos", "bookings", 3, "moving_avg").select("id", "bookings", "moving_avg")


def class_bookings_moving_avg_all(tables: Tables) -> DataFrame:
    return class_bookings_moving_avg(tables, None)


COACH_RATING_RANK_ALL_SQL = """
WITH a AS (SELECT coach_id, AVG(rating)::DOUBLE AS avg_rating FROM reviews
           WHERE coach_id IS NOT NULL GROUP BY coach_id HAVING AVG(rating) >= 3.0)
SELECT coach_id, avg_rating,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_rating DESC, coach_id) AS INTEGER) AS rn
FROM a
"""

COACH_RATING_RANK_SQL = COACH_RATING_RANK_ALL_SQL + " ORDER BY rn LIMIT 5"


def coach_rating_rank(tables: Tables, limit: int | None = 5) -> DataFrame:
    """Coaches with a mean rating of at least 3.0, numbered best first (ties by coach id)."""
    rated = (
        tables["reviews"]
        .where(F.col("coach_id").isNotNull())
        .groupBy("coach_id")
        .agg(F.avg("rating").alias("avg_rating"))
        .where(F.col("avg_rating") >= 3.0)
    )
    if limit is not None:
        top = rated.orderBy(F.desc("avg_rating"), "coach_id").limit(limit)
        w = Window.orderBy(F.desc("avg_rating"), "coach_id")
        return top.select("coach_id", "avg_rating", F.row_number().over(w).alias("rn"))
    keyed = rated.withColumn("_neg", -F.col("avg_rating"))
    ranked = row_positions(keyed, ["_neg", "coach_id"], "rn")
    return ranked.select("coach_id", "avg_rating", F.col("rn").cast("int").alias("rn"))


def coach_rating_rank_all(tables: Tables) -> DataFrame:
    return coach_rating_rank(tables, None)


# --- joins -------------------------------------------------------------------------------
# The club's listings show any five rows of each; these return all rows, or the first
# ``limit`` rows in the order of all output columns.


def _first_rows(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.orderBy(*[F.asc_nulls_last(c) for c in df.columns]).limit(limit)


USERS_WITH_LOYALTY_SQL = """
SELECT u.email, l.points FROM users u JOIN loyalty_points l ON u.id = l.user_id
"""


def users_with_loyalty(tables: Tables, limit: int | None = None) -> DataFrame:
    """Each loyalty row with its member's email; rows without a member drop out."""
    users = tables["users"]
    loyalty = tables["loyalty_points"]
    out = loyalty.join(users, loyalty["user_id"] == users["id"]).select("email", "points")
    return _first_rows(out, limit)


ACTIVE_MEMBERSHIPS_SQL = """
SELECT u.email, m.duration_days, um.started_at
FROM user_memberships um JOIN users u ON u.id = um.user_id JOIN memberships m ON m.id = um.membership_id
WHERE um.is_active
"""


def active_memberships(tables: Tables, limit: int | None = None) -> DataFrame:
    """Member plans flagged active (dates ignored) with email, plan length and start date."""
    um = tables["user_memberships"].where(F.col("is_active"))
    users = tables["users"].select(F.col("id").alias("user_id"), "email")
    plans = tables["memberships"].select(F.col("id").alias("membership_id"), "duration_days")
    out = um.join(users, "user_id").join(plans, "membership_id").select("email", "duration_days", "started_at")
    return _first_rows(out, limit)


def _session_details(tables: Tables, with_room: bool) -> DataFrame:
    """Sessions with their class's sport name and coach, and optionally the room capacity."""
    classes = tables["classes"].select(F.col("id").alias("class_id"), "sport_id", "coach_id")
    sports = tables["sports"].select(F.col("id").alias("sport_id"), F.col("name").alias("sport"))
    sessions = (
        _t(tables, "schedules")
        .select(F.col("id").alias("schedule_id"), "class_id", "room_id", "start_time")
        .join(classes, "class_id")
        .join(sports, "sport_id")
    )
    if with_room:
        rooms = tables["rooms"].select(F.col("id").alias("room_id"), "capacity")
        sessions = sessions.join(rooms, "room_id")
    return sessions


BOOKINGS_WITH_DETAILS_SQL = """
SELECT u.email, sp.name AS sport, s.start_time
FROM (SELECT DISTINCT * FROM bookings) b JOIN users u ON u.id = b.user_id
JOIN (SELECT DISTINCT * FROM schedules) s ON s.id = b.schedule_id
JOIN classes c ON c.id = s.class_id JOIN sports sp ON sp.id = c.sport_id
"""


def bookings_with_details(tables: Tables, limit: int | None = None) -> DataFrame:
    """Every booking (any status) with the member's email, the sport and the start time."""
    users = tables["users"].select(F.col("id").alias("user_id"), "email")
    sessions = _session_details(tables, with_room=False).select("schedule_id", "sport", "start_time")
    out = (
        _t(tables, "bookings")
        .select("user_id", "schedule_id")
        .join(sessions, "schedule_id")
        .join(users, "user_id")
        .select("email", "sport", "start_time")
    )
    return _first_rows(out, limit)


PAYMENTS_WITH_MEMBERSHIP_SQL = """
SELECT u.email, p.amount, m.duration_days
FROM (SELECT DISTINCT * FROM payments) p JOIN users u ON u.id = p.user_id
JOIN user_memberships um ON um.user_id = p.user_id JOIN memberships m ON m.id = um.membership_id
"""


def payments_with_membership(tables: Tables, limit: int | None = None, pairs_per_group: int = 1_000_000) -> DataFrame:
    """Every payment paired with every plan its member holds: p payments and m plans give p x m rows.

    A member with many of both would fill one task with their pairs. Such members' payments are
    dealt to several groups, each with its own copy of the member's plans.
    """
    users = tables["users"].select(F.col("id").alias("user_id"), "email")
    plans = tables["memberships"].select(F.col("id").alias("membership_id"), "duration_days")
    held = tables["user_memberships"].select("user_id", "membership_id").join(plans, "membership_id")
    paid = _t(tables, "payments").select("user_id", "amount", F.xxhash64("id").alias("_deal"))
    counts = paid.groupBy("user_id").agg(F.count(F.lit(1)).alias("_paid")).join(held.groupBy("user_id").agg(F.count(F.lit(1)).alias("_held")), "user_id")
    groups = F.ceil(F.col("_paid") * F.col("_held") / pairs_per_group).cast("int")
    heavy = counts.select("user_id", groups.alias("_groups")).where("_groups > 1")
    # No more members than payments and plans in millions: small enough to send to every task.
    in_groups = lambda df: df.join(F.broadcast(heavy), "user_id", "left").withColumn("_groups", F.coalesce("_groups", F.lit(1)))
    paid = in_groups(paid).withColumn("_group", F.pmod("_deal", "_groups").cast("int"))
    held = in_groups(held).withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)))
    out = paid.join(held.join(users, "user_id"), ["user_id", "_group"]).select("email", "amount", "duration_days")
    return _first_rows(out, limit)


REVIEWS_WITH_COACH_SQL = """
SELECT u.email, r.rating, 'Coach ' || CAST(r.coach_id AS VARCHAR) AS coach
FROM reviews r JOIN users u ON u.id = r.user_id WHERE r.coach_id IS NOT NULL
"""


def reviews_with_coach(tables: Tables, limit: int | None = None) -> DataFrame:
    """Reviews naming a coach, with the reviewer's email, the rating and ``Coach <id>``."""
    users = tables["users"].select(F.col("id").alias("user_id"), "email")
    out = (
        tables["reviews"]
        .where(F.col("coach_id").isNotNull())
        .join(users, "user_id")
        .select("email", "rating", F.concat(F.lit("Coach "), F.col("coach_id").cast("string")).alias("coach"))
    )
    return _first_rows(out, limit)


REFERRAL_REWARDS_SQL = """
SELECT a.email AS referrer, b.email AS referred, r.rewarded
FROM referrals r JOIN users a ON a.id = r.referrer_id JOIN users b ON b.id = r.referred_id
"""


def referral_rewards(tables: Tables, limit: int | None = None) -> DataFrame:
    """Each referral with both members' emails and whether it was rewarded."""
    users = tables["users"]
    referrer = users.select(F.col("id").alias("referrer_id"), F.col("email").alias("referrer"))
    referred = users.select(F.col("id").alias("referred_id"), F.col("email").alias("referred"))
    out = (
        tables["referrals"]
        .join(referrer, "referrer_id")
        .join(referred, "referred_id")
        .select("referrer", "referred", "rewarded")
    )
    return _first_rows(out, limit)


SCHEDULE_DETAILS_SQL = """
SELECT s.start_time, sp.name AS sport, r.capacity, c.coach_id
FROM (SELECT DISTINCT * FROM schedules) s JOIN classes c ON c.id = s.class_id
JOIN sports sp ON sp.id = c.sport_id JOIN rooms r ON r.id = s.room_id
"""


def schedule_details(tables: Tables, limit: int | None = None) -> DataFrame:
    """Every session with its start, sport, room capacity and coach."""
    out = _session_details(tables, with_room=True).select("start_time", "sport", "capacity", "coach_id")
    return _first_rows(out, limit)


FULL_BOOKING_INFO_SQL = """
SELECT u.email, sp.name AS sport, c.coach_id, r.capacity, s.start_time
FROM (SELECT DISTINCT * FROM bookings) b JOIN users u ON u.id = b.user_id
JOIN (SELECT DISTINCT * FROM schedules) s ON s.id = b.schedule_id
JOIN classes c ON c.id = s.class_id JOIN sports sp ON sp.id = c.sport_id
JOIN rooms r ON r.id = s.room_id
"""


def full_booking_info(tables: Tables, limit: int | None = None) -> DataFrame:
    """Every booking with email, sport, coach, room capacity and start: six tables.

    Sessions are resolved to their details first (a table the size of ``schedules``), so
    the bookings are shuffled only twice: by session, then by member.
    """
    users = tables["users"].select(F.col("id").alias("user_id"), "email")
    sessions = _session_details(tables, with_room=True).select(
        "schedule_id", "sport", "coach_id", "capacity", "start_time"
    )
    out = (
        _t(tables, "bookings")
        .select("user_id", "schedule_id")
        .join(sessions, "schedule_id")
        .join(users, "user_id")
        .select("email", "sport", "coach_id", "capacity", "start_time")
    )
    return _first_rows(out, limit)


STANDARD_REPORTS = {
    "total_revenue": total_revenue,
    "average_rating": average_rating,
    "bookings_per_day": bookings_per_day,
    "top_sports_by_attendance": top_sports_by_attendance,
    "loyalty_rank": loyalty_rank,
    "running_revenue": running_revenue,
    "class_bookings_moving_avg": class_bookings_moving_avg,
    "coach_rating_rank": coach_rating_rank,
    "users_with_loyalty": users_with_loyalty,
    "active_memberships": active_memberships,
    "bookings_with_details": bookings_with_details,
    "payments_with_membership": payments_with_membership,
    "reviews_with_coach": reviews_with_coach,
    "referral_rewards": referral_rewards,
    "schedule_details": schedule_details,
    "full_booking_info": full_booking_info,
}
