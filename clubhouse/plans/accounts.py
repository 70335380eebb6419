"""Reconciliation of member accounts: plans against payments and visits, bookings against
visits, referral chains, and accounts that share an email.

Same conventions as :mod:`clubhouse.plans.reports`. A member may hold a large share of any
table (the shared guest account), so figures are aggregated before joins, and what needs an
order within a member runs through :mod:`clubhouse.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions.columns import epoch_micros
from clubhouse.operators.intervals import merge_intervals
from clubhouse.operators.ordered import prefix_aggregate
from clubhouse.plans.activity import normalised_email
from clubhouse.session import work_root
from clubhouse.sources.tables import clean_tables, distinct_rows

Tables = Mapping[str, DataFrame]


UNPAID_PLANS_SQL = """
WITH held AS (
  SELECT um.user_id, m.price, COUNT(*) AS plans
  FROM user_memberships um JOIN memberships m ON m.id = um.membership_id WHERE m.price > 0 GROUP BY ALL),
settled AS (
  SELECT user_id, amount, COUNT(*) AS paid FROM (SELECT DISTINCT * FROM payments) WHERE status = 'completed' GROUP BY ALL)
SELECT h.user_id, h.price, h.plans, COALESCE(s.paid, 0) AS paid, (h.plans - COALESCE(s.paid, 0)) * h.price AS owed
FROM held h LEFT JOIN settled s ON s.user_id = h.user_id AND s.amount = h.price
WHERE h.plans > COALESCE(s.paid, 0)
"""


def unpaid_plans(tables: Tables) -> DataFrame:
    """Members who hold more plans of a price than completed payments of exactly that sum.

    Both sides are counted per member and price before they are joined. Free and unknown
    plans owe nothing, and a surplus at one price settles no other.
    """
    prices = tables["memberships"].where("price > 0").select(F.col("id").alias("membership_id"), "price")
    held = (
        tables["user_memberships"].join(prices, "membership_id")
        .groupBy("user_id", "price").agg(F.count(F.lit(1)).alias("plans"))
    )
    payments = distinct_rows(tables["payments"].where("status = 'completed'"), "payments")
    settled = payments.groupBy("user_id", F.col("amount").alias("price")).agg(F.count(F.lit(1)).alias("paid"))
    paid = F.coalesce("paid", F.lit(0))
    return (
        held.join(settled, ["user_id", "price"], "left").withColumn("paid", paid).where("plans > paid")
        .withColumn("owed", ((F.col("plans") - F.col("paid")) * F.col("price")).cast("decimal(20,2)"))
    )


VISITS_WITHOUT_PLAN_SQL = """
SELECT v.id, v.user_id, v.start_time FROM (SELECT DISTINCT * FROM attendance_logs) v
WHERE NOT EXISTS (
  SELECT 1 FROM user_memberships p
  WHERE p.user_id = v.user_id AND CAST(v.start_time AS DATE) BETWEEN p.started_at AND p.ended_at)
"""


def visits_without_plan(tables: Tables) -> DataFrame:
    """Visits on days that no plan of the member covers (its first and last day included).

    Plans are first cut to the longest one per member and first day, and visits to their days,
    so the comparison holds at most days x days pairs for a member, however many rows it has.
    """
    visits = distinct_rows(tables["attendance_logs"], "attendance_logs").select(
        "id", "user_id", "start_time", F.to_date("start_time").alias("day")
    )
    days = tables["attendance_logs"].select("user_id", F.to_date("start_time").alias("day")).distinct()
    plans = tables["user_memberships"].groupBy("user_id", "started_at").agg(F.max("ended_at").alias("ended_at"))
    runs = (days["user_id"] == plans["user_id"]) & F.col("day").between(F.col("started_at"), F.col("ended_at"))
    covered = days.join(plans, runs, "left_semi")
    return visits.join(covered, ["user_id", "day"], "left_anti").select("id", "user_id", "start_time")


BOOKING_ATTENDANCE_SQL = """
WITH booked AS (
  SELECT b.id, b.user_id, b.schedule_id, s.start_time, s.end_time
  FROM (SELECT DISTINCT * FROM bookings) b JOIN (SELECT DISTINCT * FROM schedules) s ON s.id = b.schedule_id
  WHERE b.status = 'confirmed' AND s.end_time > s.start_time)
SELECT b.id, b.user_id, b.schedule_id, COUNT(v.id) > 0 AS attended, MIN(v.start_time) AS arrived_at
FROM booked b LEFT JOIN attendance_logs v
  ON v.user_id = b.user_id AND v.end_time > v.start_time AND v.start_time < b.end_time AND v.end_time > b.start_time
GROUP BY ALL
"""


def booking_attendance(tables: Tables, buckets: int | None = None) -> DataFrame:
    """Every confirmed booking of a valid session, with the first visit that overlaps it.

    Of all visits that end after a session starts, take the earliest check-in: if it lies
    before the session's end, that visit is the answer, else no visit overlaps. That is one
    running value per member along falling time, so no visit is paired with a booking.
    """
    sessions = distinct_rows(tables["schedules"].where("end_time > start_time"), "schedules").select(
        F.col("id").alias("schedule_id"), F.col("start_time").alias("begins"), F.col("end_time").alias("closes")
    )
    confirmed = distinct_rows(tables["bookings"].where("status = 'confirmed'"), "bookings").select("id", "user_id", "schedule_id")
    booked = confirmed.join(sessions, "schedule_id").withColumn("visit", F.lit(0)).withColumn("back", -epoch_micros("begins"))
    visits = distinct_rows(tables["attendance_logs"].where("end_time > start_time"), "attendance_logs").select(
        "id", "user_id", F.lit(1).alias("visit"), (-epoch_micros("end_time")).alias("back"), (-epoch_micros("start_time")).alias("arrival")
    )
    # At one instant a booking comes first: a visit that ends as the session starts doesn't count.
    seen = prefix_aggregate(
        booked.unionByName(visits, allowMissingColumns=True), ["back", "visit", "id"], F.col("arrival"), "first_arrival", "max",
        partition_by=["user_id"], buckets=buckets,
    )
    arrived = F.timestamp_add("MICROSECOND", -F.col("first_arrival"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    attended = F.coalesce(arrived < F.col("closes"), F.lit(False))
    return seen.where("visit = 0").select(
        "id", "user_id", "schedule_id", attended.alias("attended"), F.when(attended, arrived).alias("arrived_at")
    )


REFERRAL_ORIGINS_SQL = """
WITH RECURSIVE link AS (
  SELECT referred_id AS user_id, arg_min(referrer_id, id) AS referrer_id
  FROM referrals WHERE referrer_id <> referred_id GROUP BY referred_id),
found AS (
  SELECT user_id, referrer_id AS origin_id, CAST(1 AS BIGINT) AS distance
  FROM link WHERE referrer_id NOT IN (SELECT user_id FROM link)
  UNION ALL
  SELECT l.user_id, f.origin_id, f.distance + 1 FROM link l JOIN found f ON l.referrer_id = f.user_id)
SELECT l.user_id, f.origin_id, f.distance FROM link l LEFT JOIN found f ON f.user_id = l.user_id
"""


def referral_origins(tables: Tables) -> DataFrame:
    """Per referred member the one who started the chain of referrals, and how far back.

    The first referral of a member counts. Each round doubles how far every open member looks
    back, so the rounds grow with the logarithm of the longest chain. When a round settles
    nobody, the members still open run into a loop and have no origin.
    """
    referrals = tables["referrals"].where("referrer_id <> referred_id")
    work_root(referrals.sparkSession)  # checkpoints need their folder
    links = referrals.groupBy(F.col("referred_id").alias("user_id")).agg(F.min_by("referrer_id", "id").alias("at"))
    referred = links.select(F.col("user_id").alias("at"), F.lit(True).alias("open"))
    traced = links.join(referred, "at", "left").select(
        "user_id", "at", F.lit(1).cast("long").alias("distance"), F.coalesce("open", F.lit(False)).alias("open")
    ).checkpoint()
    before, left = None, traced.where("open").count()
    while left and left != before:
        further = traced.select(
            F.col("user_id").alias("at"), F.col("at").alias("_at"), F.col("distance").alias("_distance"), F.col("open").alias("_open")
        )
        moved = traced.where("open").drop("open").join(further, "at").select(
            "user_id", F.col("_at").alias("at"), (F.col("distance") + F.col("_distance")).alias("distance"), F.col("_open").alias("open")
        )
        traced = traced.where("not open").unionByName(moved).checkpoint()
        before, left = left, traced.where("open").count()
    return traced.select("user_id", *(F.when(~F.col("open"), F.col(c)).alias(n) for c, n in (("at", "origin_id"), ("distance", "distance"))))


MERGE_DUPLICATE_MEMBERS_SQL = """
WITH named AS (
  SELECT id, lower(regexp_replace(email, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS email FROM users),
accounts AS (
  SELECT id, MIN(id) OVER (PARTITION BY email) AS kept_id, COUNT(*) OVER (PARTITION BY email) AS n
  FROM named WHERE email <> ''),
a AS (SELECT id, kept_id FROM accounts WHERE n > 1),
b AS (SELECT kept_id, COUNT(DISTINCT schedule_id) AS n FROM bookings JOIN a ON a.id = user_id GROUP BY ALL),
v AS (SELECT kept_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM attendance_logs) t JOIN a ON a.id = user_id GROUP BY ALL),
p AS (SELECT kept_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM payments) t JOIN a ON a.id = user_id GROUP BY ALL),
m AS (SELECT kept_id, COUNT(*) AS n FROM user_memberships JOIN a ON a.id = user_id GROUP BY ALL),
r AS (SELECT kept_id, COUNT(*) AS n FROM reviews JOIN a ON a.id = user_id GROUP BY ALL),
l AS (SELECT kept_id, SUM(points) AS n FROM loyalty_points JOIN a ON a.id = user_id GROUP BY ALL),
g AS (SELECT kept_id, COUNT(*) - 1 AS merged FROM a GROUP BY ALL)
SELECT g.kept_id, g.merged, COALESCE(b.n, 0), COALESCE(v.n, 0), COALESCE(p.n, 0), COALESCE(m.n, 0), COALESCE(r.n, 0),
       CAST(l.n AS BIGINT)
FROM g LEFT JOIN b USING (kept_id) LEFT JOIN v USING (kept_id) LEFT JOIN p USING (kept_id) LEFT JOIN m USING (kept_id)
LEFT JOIN r USING (kept_id) LEFT JOIN l USING (kept_id)
"""

# Columns that name a member, besides the id of users.
MEMBER_COLUMNS = {
    "classes": ["coach_id"],
    "bookings": ["user_id"],
    "attendance_logs": ["user_id"],
    "payments": ["user_id"],
    "user_memberships": ["user_id"],
    "reviews": ["user_id", "coach_id"],
    "loyalty_points": ["user_id"],
    "referrals": ["referrer_id", "referred_id"],
}


def shared_accounts(users: DataFrame) -> DataFrame:
    """``(id, kept_id)`` of all accounts that share an email, case and outer white space
    aside; the smallest id of a group is kept. Missing and blank emails match nothing."""
    named = users.select("id", normalised_email().alias("email")).where("email <> ''")
    groups = named.groupBy("email").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return named.join(groups, "email").select("id", "kept_id")


def merge_accounts(tables: Tables, accounts: DataFrame) -> dict[str, DataFrame]:
    """The tables after every account of ``accounts`` ``(id, kept_id)`` became its kept one.

    Within a merged account only the first booking of a session stays, referrals between its
    own members go, and loyalty points add up in one row. Other accounts keep all their rows.
    """
    merged = {"users": tables["users"].join(accounts.where("id <> kept_id"), "id", "left_anti")}
    for name, columns in MEMBER_COLUMNS.items():
        rows = clean_tables({name: tables[name]})[name]
        for column in columns:
            kept = accounts.select(F.col("id").alias(column), F.col("kept_id").alias(f"_kept_{column}"))
            rows = rows.join(kept, column, "left").withColumn(column, F.coalesce(f"_kept_{column}", column))
        merged[name] = rows
    layout = lambda name: tables[name].columns

    bookings, in_group = merged["bookings"], F.col("_kept_user_id").isNotNull()
    first = bookings.where(in_group).groupBy("user_id", "schedule_id").agg(F.min_by(F.struct(*layout("bookings")), "id").alias("row"))
    merged["bookings"] = bookings.where(~in_group).select(*layout("bookings")).unionByName(first.select("row.*"))

    points = merged["loyalty_points"]
    total = points.where(in_group).groupBy("user_id").agg(F.sum("points").cast(points.schema["points"].dataType).alias("points"))
    merged["loyalty_points"] = points.where(~in_group).select("user_id", "points").unionByName(total)

    within = F.col("_kept_referrer_id") == F.col("_kept_referred_id")
    merged["referrals"] = merged["referrals"].where(~F.coalesce(within, F.lit(False)))
    return {name: rows.select(*layout(name)) for name, rows in merged.items()}


def merged_account_profile(accounts: DataFrame, merged: Tables) -> DataFrame:
    """One row per merged account: the accounts it took in and the history it holds now."""
    profile = accounts.groupBy("kept_id").agg((F.count(F.lit(1)) - 1).alias("merged"))
    kept = profile.select(F.col("kept_id").alias("user_id"))
    counted = {"bookings": "bookings", "visits": "attendance_logs", "payments": "payments", "plans": "user_memberships", "reviews": "reviews"}
    for column, name in counted.items():
        held = merged[name].join(kept, "user_id", "left_semi").groupBy(F.col("user_id").alias("kept_id")).agg(F.count(F.lit(1)).alias(column))
        profile = profile.join(held, "kept_id", "left")
    points = merged["loyalty_points"].select(F.col("user_id").alias("kept_id"), F.col("points").cast("long").alias("points"))
    return profile.join(points, "kept_id", "left").fillna(0, list(counted))


PLAN_SURVIVAL_SQL = """
WITH plans AS (
  SELECT id, user_id, started_at, ended_at FROM user_memberships WHERE ended_at >= started_at AND started_at <= DATE '2025-07-01'),
marked AS (
  SELECT *, COALESCE(started_at > MAX(ended_at) OVER (PARTITION BY user_id ORDER BY started_at, ended_at, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS opens FROM plans),
numbered AS (
  SELECT *, SUM(opens::INT) OVER (PARTITION BY user_id ORDER BY started_at, ended_at, id ROWS UNBOUNDED PRECEDING) AS stay FROM marked),
stays AS (
  SELECT MAX(ended_at) <= DATE '2025-07-01' AS over, LEAST(MAX(ended_at), DATE '2025-07-01') - MIN(started_at) AS days
  FROM numbered GROUP BY user_id, stay),
lengths AS (
  SELECT days, COUNT(*) AS stays, COUNT(*) FILTER (WHERE over) AS ended FROM stays GROUP BY days),
exposed AS (
  SELECT days, ended, SUM(stays) OVER (ORDER BY days DESC)::BIGINT AS at_risk FROM lengths)
SELECT days::INT AS days, at_risk, ended, PRODUCT(1 - ended / at_risk) OVER (ORDER BY days) AS remaining FROM exposed WHERE ended > 0
"""


def plan_survival(tables: Tables, as_of: date = date(2025, 7, 1)) -> DataFrame:
    """How long members keep renewing, by the product-limit estimate.

    A member's plans that share a day make up a stay, directly or through others. A stay that runs
    beyond ``as_of`` has no known length: it counts as at risk up to its present one and never as
    ended. One row per length in days at which stays ended: ``days``, ``at_risk`` (stays of at least
    that length), ``ended`` and ``remaining``, the estimated share that lasts longer. Plans
    that end before they start or start after ``as_of`` are left out.
    """
    today = F.lit(as_of)
    plans = tables["user_memberships"].where((F.col("ended_at") >= F.col("started_at")) & (F.col("started_at") <= today))
    stays = merge_intervals(plans, "user_id", "id", "started_at", "ended_at")
    lengths = stays.select(
        F.date_diff(F.least("span_end", today), "span_start").alias("days"), (F.col("span_end") <= today).alias("over")
    ).groupBy("days").agg(F.count(F.lit(1)).alias("stays"), F.count_if("over").alias("ended"))
    # One row per length in days, a few thousand for any number of members: one task orders them all.
    at_risk = F.sum("stays").over(Window.orderBy(F.desc("days"))).alias("at_risk")
    exposed = lengths.select("days", at_risk, "ended").where("ended > 0")
    remaining = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("days"))
    return exposed.withColumn("remaining", remaining)
