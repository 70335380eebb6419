"""Seed data for an empty club database, generated as one distributed Spark job.

Every row is produced on the executors from ``spark.range`` and column expressions; no row
passes through the driver. ``scale`` multiplies row counts and id ranges (scale 1 is the
club's own seed size: 10,000 members, 50,000 sessions, 30,000 visits), except for the three
literal tables (sports, plans, settings).

Random values are reproducible: a draw is the first 32 bits of
``md5("<seed>:<table>:<column>:<row id>")`` divided by 2^32, so it does not depend on how
the rows are partitioned and can be recomputed anywhere. ``R(a, b)`` rounds
``u * (b - a) + a`` half to even, as the club's seed script does, which gives both end
values half weight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.operators.ordered import row_positions
from clubhouse.schema import TABLES
from clubhouse.sources.tables import path_exists, read_table, row_counts, write_tables

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)

# The club's sports, in the order of their ids.
SPORT_NAMES = ("Football", "Basketball", "Tennis", "Swimming", "Yoga",
               "Boxing", "Cycling", "Running", "Gym", "Martial Arts")
# Plans as (duration in days, price), in the order of their ids.
PLANS = ((30, "29.99"), (90, "79.99"), (180, "149.99"), (365, "249.99"), (7, "9.99"))
# Fixed settings rows (key, value).
SETTINGS = (("club_name", "FitSport Club"), ("max_booking_days_ahead", "14"), ("loyalty_points_per_visit", "10"))
# Audit actions and entity types, chosen by a draw of R(0, 3) and R(0, 2).
AUDIT_ACTIONS = ("booking_created", "payment_made", "attendance_logged", "membership_activated")
AUDIT_ENTITIES = ("user", "booking", "payment")


def uniform(seed: int, table: str, column: str, row_id: Column | str = "id") -> Column:
    """A reproducible draw in [0, 1) for one row and column."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(table), F.lit(column), rid.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(2.0**32)


def draw_between(u: Column, low: float, high: float) -> Column:
    """``R(low, high)``: round half to even of ``u * (high - low) + low``, as a long."""
    return F.bround(u * F.lit(float(high - low)) + F.lit(float(low))).cast("long")


def _n(base: int, scale: float) -> int:
    return max(1, int(round(base * scale)))


def generate_tables(
    spark: SparkSession, scale: float = 1.0, seed: int = 42, as_of: dt.datetime = DEFAULT_AS_OF
) -> dict[str, DataFrame]:
    """All twenty club tables, typed per :data:`clubhouse.schema.TABLES`, lazily."""
    n_users = _n(10_000, scale)
    n_coaches = _n(100, scale)
    n_classes = _n(500, scale)
    n_rooms = _n(20, scale)
    n_sessions = _n(50_000, scale)
    n_members = _n(8_000, scale)
    n_loyal = _n(5_000, scale)
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    today = F.to_date(now)

    def rng(table: str, n: int) -> DataFrame:
        return spark.range(1, n + 1).select(F.col("id").cast("long").alias("id"))

    def u(table: str, column: str) -> Column:
        return uniform(seed, table, column)

    def typed(name: str, df: DataFrame) -> DataFrame:
        spec = TABLES[name]
        return df.select(*[F.col(c).cast(spec.schema[c].dataType).alias(c) for c in spec.columns])

    out: dict[str, DataFrame] = {}
    out["users"] = typed("users", rng("users", n_users).withColumn(
        "email", F.concat(F.lit("user"), F.col("id").cast("string"), F.lit("@example.com"))))
    out["coaches"] = typed("coaches", out["users"].where(F.col("id") <= n_coaches).select(F.col("id").alias("user_id")))
    out["sports"] = typed("sports", spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(SPORT_NAMES)], "id long, name string"))
    out["classes"] = typed("classes", rng("classes", n_classes).select(
        "id",
        draw_between(u("classes", "sport_id"), 1, len(SPORT_NAMES)).alias("sport_id"),
        draw_between(u("classes", "coach_id"), 1, n_coaches).alias("coach_id"),
    ))
    out["rooms"] = typed("rooms", rng("rooms", n_rooms).select(
        "id", draw_between(u("rooms", "capacity"), 10, 50).alias("capacity")))
    start = (now - F.make_dt_interval(secs=u("schedules", "day") * F.lit(365 * 86400.0))
             - F.make_dt_interval(secs=u("schedules", "hour") * F.lit(24 * 3600.0)))
    out["schedules"] = typed("schedules", rng("schedules", n_sessions).select(
        "id",
        draw_between(u("schedules", "class_id"), 1, n_classes).alias("class_id"),
        draw_between(u("schedules", "room_id"), 1, n_rooms).alias("room_id"),
        start.alias("start_time"),
    ).withColumn("end_time", F.col("start_time") + F.expr("INTERVAL 1 HOUR")))
    out["memberships"] = typed("memberships", spark.createDataFrame(
        [(i + 1, days, price) for i, (days, price) in enumerate(PLANS)], "id long, duration_days int, price string"))
    um = out["users"].where(F.col("id") <= n_members).select(
        F.col("id").alias("id"),
        F.col("id").alias("user_id"),
        draw_between(u("user_memberships", "membership_id"), 1, len(PLANS)).alias("membership_id"),
        F.date_sub(today, draw_between(u("user_memberships", "started_at"), 0, 100).cast("int")).alias("started_at"),
        F.date_add(today, draw_between(u("user_memberships", "ended_at"), 30, 230).cast("int")).alias("ended_at"),
        F.lit(True).alias("is_active"),
    )
    out["user_memberships"] = typed("user_memberships", um)
    plans = F.broadcast(out["memberships"].select(F.col("id").alias("membership_id"), "price"))
    out["payments"] = typed("payments", out["user_memberships"].join(plans, "membership_id").select(
        "id", "user_id", F.col("price").alias("amount"), F.lit("completed").alias("status")))
    picked = out["schedules"].select(F.col("id").alias("schedule_id")).where(
        uniform(seed, "bookings", "picked", "schedule_id") < 0.2
    ).withColumn("user_id", draw_between(uniform(seed, "bookings", "user_id", "schedule_id"), 1, n_members))
    numbered = row_positions(picked, ["schedule_id"], "id")
    out["bookings"] = typed("bookings", numbered.withColumn(
        "status", F.lit("confirmed")))
    visit = F.lit("2023-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=draw_between(u("attendance_logs", "start"), 0, 515 * 86400).cast("double"))
    out["attendance_logs"] = typed("attendance_logs", rng("attendance_logs", _n(30_000, scale)).select(
        "id",
        draw_between(u("attendance_logs", "user_id"), 1, n_members).alias("user_id"),
        visit.alias("start_time"),
    ).withColumn("end_time", F.col("start_time") + F.make_dt_interval(
        secs=u("attendance_logs", "length") * F.lit(7200.0) + F.lit(1800.0))))
    pick = u("reviews", "target")
    out["reviews"] = typed("reviews", rng("reviews", _n(5_000, scale)).select(
        "id",
        draw_between(u("reviews", "user_id"), 1, n_members).alias("user_id"),
        F.when(pick < 0.5, draw_between(u("reviews", "coach_id"), 1, n_coaches)).alias("coach_id"),
        F.when(pick >= 0.5, draw_between(u("reviews", "class_id"), 1, n_classes)).alias("class_id"),
        draw_between(u("reviews", "rating"), 1, 5).alias("rating"),
    ))
    out["promotions"] = typed("promotions", rng("promotions", _n(10, scale)).select(
        "id",
        F.concat(F.lit("PROMO"), F.col("id").cast("string")).alias("code"),
        draw_between(u("promotions", "discount_percent"), 10, 50).alias("discount_percent"),
        F.date_sub(today, 30).alias("valid_from"),
        F.date_add(today, 60).alias("valid_until"),
        draw_between(u("promotions", "max_uses"), 100, 1100).alias("max_uses"),
        F.lit(0).alias("used_count"),
    ))
    sampled = row_positions(
        out["promotions"].select(F.col("id").alias("promotion_id"),
                                 uniform(seed, "promotion_usage", "order", "id").alias("_draw")),
        ["_draw", "promotion_id"], "id",
    )
    out["promotion_usage"] = typed("promotion_usage", sampled.withColumn(
        "user_id", draw_between(u("promotion_usage", "user_id"), 1, n_members)))
    out["notifications"] = typed("notifications", rng("notifications", _n(15_000, scale)).select(
        "id",
        draw_between(u("notifications", "user_id"), 1, n_members).alias("user_id"),
        (u("notifications", "is_read") < 0.7).alias("is_read"),
    ))
    out["loyalty_points"] = typed("loyalty_points", out["users"].where(F.col("id") <= n_loyal).select(
        F.col("id").alias("user_id"), draw_between(u("loyalty_points", "points"), 0, 5000).alias("points")))
    out["referrals"] = typed("referrals", rng("referrals", _n(1_000, scale)).select(
        "id",
        draw_between(u("referrals", "referrer_id"), 1, n_loyal).alias("referrer_id"),
        draw_between(u("referrals", "referred_id"), n_loyal + 1, n_users).alias("referred_id"),
        (u("referrals", "rewarded") < 0.9).alias("rewarded"),
    ))
    actions = F.array(*[F.lit(a) for a in AUDIT_ACTIONS])
    entities = F.array(*[F.lit(e) for e in AUDIT_ENTITIES])
    out["audit_logs"] = typed("audit_logs", rng("audit_logs", _n(50_000, scale)).select(
        "id",
        draw_between(u("audit_logs", "user_id"), 1, n_members).alias("user_id"),
        F.element_at(actions, draw_between(u("audit_logs", "action"), 0, 3).cast("int") + 1).alias("action"),
        F.element_at(entities, draw_between(u("audit_logs", "entity_type"), 0, 2).cast("int") + 1).alias("entity_type"),
        draw_between(u("audit_logs", "entity_id"), 0, 100_000).alias("entity_id"),
        now.alias("performed_at"),
    ))
    out["system_settings"] = typed("system_settings", spark.createDataFrame(list(SETTINGS), "key string, value string"))
    out["temp_bookings"] = typed("temp_bookings", rng("temp_bookings", _n(1_000, scale)).select(
        "id",
        draw_between(u("temp_bookings", "user_id"), 1, n_members).alias("user_id"),
        draw_between(u("temp_bookings", "schedule_id"), 1, n_sessions).alias("schedule_id"),
        (now + F.make_dt_interval(secs=u("temp_bookings", "expires") * F.lit(1800.0) + F.lit(300.0))).alias("expires_at"),
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("token"), F.col("id").cast("string"))).alias("token"),
    ))
    return out


def init_club_dataset(
    spark: SparkSession, target: str, scale: float = 1.0, seed: int = 42, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Create the club data set under ``target`` once; refuse if ``target`` exists.

    Writes every table with its declared schema and returns ``(table_name, row_count)`` of
    the stored copy.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists; the data set is created only once")
    tables = generate_tables(spark, scale, seed, as_of)
    write_tables(tables, target)
    return row_counts({name: read_table(spark, target, name, strict=True) for name in tables})
