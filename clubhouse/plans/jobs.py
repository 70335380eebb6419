"""Runnable jobs: each takes a Spark session and the folder holding the club's tables.

A job reads the tables it needs (one ``<table>.parquet`` per table) with their declared
types, runs a report or change, and returns the result as a DataFrame. Jobs that change
data also write their outputs under a fresh folder below the session's shared
``spark.checkpoint.dir`` (see :func:`clubhouse.session.new_output_dir`) and return what
they wrote, read back. Multi-step jobs materialise their intermediate decisions with
reliable ``checkpoint()`` so that a lost executor costs a recomputed partition, not a
restart of the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.operators import changes, quality
from clubhouse.plans import accounts, activity, loading, rebooking, reports, rooms
from clubhouse.plans.generate import init_club_dataset as _init_dataset
from clubhouse.schema import CLUB_TABLES, TABLES
from clubhouse.session import new_output_dir, run_concurrently
from clubhouse.sources.tables import (
    clean_tables,
    compare_copy,
    distinct_rows,
    load_tables,
    path_exists,
    read_table,
    row_counts,
    save_once,
    settled,
    table_path,
    write_tables,
)
from clubhouse.streaming import ingest as streams

Job = Callable[[SparkSession, str], DataFrame]


def on_tables(report: Callable[..., DataFrame], names: Sequence[str], **kwargs) -> Job:
    """A job that loads ``names`` from the folder and runs ``report`` on them."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return report(load_tables(spark, root, names), **kwargs)

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


# --- reports -------------------------------------------------------------------------------

_SESSION_TABLES = ("bookings", "schedules", "classes", "sports")

total_revenue = on_tables(reports.total_revenue, ["payments"])
average_rating = on_tables(reports.average_rating, ["reviews"])
bookings_per_day = on_tables(reports.bookings_per_day, ["bookings", "schedules"])
bookings_per_day_all = on_tables(reports.bookings_per_day_all, ["bookings", "schedules"])
top_sports_by_attendance = on_tables(reports.top_sports_by_attendance, ["attendance_logs", *_SESSION_TABLES])
top_sports_by_attendance_all = on_tables(reports.top_sports_by_attendance_all, ["attendance_logs", *_SESSION_TABLES])
loyalty_rank = on_tables(reports.loyalty_rank, ["loyalty_points"])
loyalty_rank_all = on_tables(reports.loyalty_rank_all, ["loyalty_points"])
running_revenue = on_tables(reports.running_revenue, ["payments"])
running_revenue_all = on_tables(reports.running_revenue_all, ["payments"])
class_bookings_moving_avg = on_tables(reports.class_bookings_moving_avg, ["classes", "schedules", "bookings"])
class_bookings_moving_avg_all = on_tables(reports.class_bookings_moving_avg_all, ["classes", "schedules", "bookings"])
coach_rating_rank = on_tables(reports.coach_rating_rank, ["reviews"])
coach_rating_rank_all = on_tables(reports.coach_rating_rank_all, ["reviews"])
users_with_loyalty = on_tables(reports.users_with_loyalty, ["users", "loyalty_points"])
active_memberships = on_tables(reports.active_memberships, ["users", "user_memberships", "memberships"])
bookings_with_details = on_tables(reports.bookings_with_details, ["users", *_SESSION_TABLES])
payments_with_membership = on_tables(
    reports.payments_with_membership, ["payments", "users", "user_memberships", "memberships"]
)
referral_rewards = on_tables(reports.referral_rewards, ["referrals", "users"])
reviews_with_coach = on_tables(reports.reviews_with_coach, ["reviews", "users"])
schedule_details = on_tables(reports.schedule_details, ["schedules", "classes", "sports", "rooms"])
full_booking_info = on_tables(reports.full_booking_info, ["users", "rooms", *_SESSION_TABLES])

member_activity_summary = on_tables(
    activity.member_activity_summary,
    ["users", "bookings", "attendance_logs", "payments", "user_memberships", "loyalty_points"],
)
session_occupancy = on_tables(activity.session_occupancy, ["schedules", "bookings", "rooms"])
room_double_bookings = on_tables(activity.room_double_bookings, ["schedules"])
coach_double_bookings = on_tables(activity.coach_double_bookings, ["schedules", "classes"])
expired_active_memberships = on_tables(activity.expired_active_memberships, ["user_memberships"])
daily_attendance = on_tables(activity.daily_attendance, ["attendance_logs"])
user_visit_stats = on_tables(activity.user_visit_stats, ["attendance_logs"])
peak_concurrent_visitors = on_tables(activity.peak_concurrent_visitors, ["attendance_logs"])
merge_overlapping_visits = on_tables(activity.merge_overlapping_visits, ["attendance_logs"])
cancellation_rate_by_sport = on_tables(activity.cancellation_rate_by_sport, list(_SESSION_TABLES))
sport_bookings_by_month = on_tables(activity.sport_bookings_by_month, list(_SESSION_TABLES))
coach_activity_summary = on_tables(activity.coach_activity_summary, ["classes", "schedules", "bookings", "reviews"])
duplicate_emails_ignoring_case = on_tables(activity.duplicate_emails_ignoring_case, ["users"])
late_arriving_visits = on_tables(activity.late_arriving_visits, ["attendance_logs"])
plan_active_counts = on_tables(activity.plan_active_counts, ["user_memberships", "memberships"])
approx_daily_unique_visitors = on_tables(activity.approx_daily_unique_visitors, ["attendance_logs"])
approx_visit_duration_quantiles = on_tables(activity.approx_visit_duration_quantiles, ["attendance_logs"])
assign_ids = on_tables(activity.assign_visit_ids, ["attendance_logs"])
lookup_rows = on_tables(activity.members_with_unknown_points, ["users", "loyalty_points"])
member_retention = on_tables(activity.member_retention, ["attendance_logs"])
overlapping_member_plans = on_tables(activity.overlapping_member_plans, ["user_memberships"])

unpaid_plans = on_tables(accounts.unpaid_plans, ["user_memberships", "memberships", "payments"])
visits_without_plan = on_tables(accounts.visits_without_plan, ["attendance_logs", "user_memberships"])
booking_attendance = on_tables(accounts.booking_attendance, ["bookings", "schedules", "attendance_logs"])
referral_origins = on_tables(accounts.referral_origins, ["referrals"])
plan_survival = on_tables(accounts.plan_survival, ["user_memberships"])

check_not_null = on_tables(quality.check_not_null, CLUB_TABLES)
check_types = on_tables(quality.check_types, ["users", "sports", "bookings", "payments"])
check_row_rules = on_tables(
    quality.check_row_rules, ["rooms", "schedules", "bookings", "memberships", "payments", "reviews", "loyalty_points"]
)
check_unique = on_tables(quality.check_unique, CLUB_TABLES)
check_foreign_keys = on_tables(quality.check_foreign_keys, CLUB_TABLES)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of each of the twelve club tables (repeats and broken rows included)."""
    return row_counts(load_tables(spark, root, CLUB_TABLES))


# --- appends, upserts and updates ----------------------------------------------------------


def _write_change(spark: SparkSession, out: str, name: str, result: changes.ChangeResult) -> str:
    """Write the new table and the rejected rows under ``out``, as concurrent jobs."""
    run_concurrently([
        lambda: result.table.write.mode("errorifexists").parquet(table_path(out, name)),
        lambda: result.rejected.write.mode("errorifexists").parquet(f"{out}/rejected.parquet"),
    ])
    return out


def _append_job(name: str, parents: Sequence[str], null_means_omitted: Sequence[str] = ()) -> Job:
    def job(spark: SparkSession, root: str) -> DataFrame:
        tables = load_tables(spark, root, [name, *parents])
        batch = changes.fill_defaults(distinct_rows(tables[name], name), name, null_means_omitted)
        result = changes.append_rows(batch, name, {p: tables[p] for p in parents})
        _write_change(spark, new_output_dir(spark, f"append_{name}"), name, result)
        return result.report

    job.__name__ = f"append_{name}"
    job.__doc__ = (
        f"Insert every {name} row (copies once, ascending id) into an empty table with the "
        "club's insert rules; write the accepted table and the rejected rows with reasons; "
        "return ``(id, accepted, reason)`` per row."
    )
    return job


append_users = _append_job("users", [])
append_bookings = _append_job("bookings", ["users", "schedules"])
append_reviews = _append_job("reviews", ["users", "classes"])
append_schedules = _append_job("schedules", ["classes", "rooms"])
append_user_memberships = _append_job("user_memberships", ["users", "memberships"])
append_attendance_logs = _append_job("attendance_logs", ["users"])


def append_payments(spark: SparkSession, root: str) -> DataFrame:
    """Insert every payment, a NULL status standing for an omitted one (default
    ``completed``); return ``(id, accepted, reason, status)`` with the status as stored."""
    tables = load_tables(spark, root, ["payments", "users"])
    batch = changes.fill_defaults(distinct_rows(tables["payments"], "payments"), "payments", ["status"])
    result = changes.append_rows(batch, "payments", {"users": tables["users"]})
    _write_change(spark, new_output_dir(spark, "append_payments"), "payments", result)
    return result.rows.select(
        "id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("status")).alias("status"),
    )


def append_audit_logs(spark: SparkSession, root: str, as_of: datetime = datetime(2025, 7, 1)) -> DataFrame:
    """Insert every audit entry, one without a time as of ``as_of``; an entry that names neither
    a member nor an entity loses its entity type. Returns ``(id, accepted, reason, entity_type,
    performed_at)`` with the last two as stored."""
    entries = distinct_rows(read_table(spark, root, "audit_logs"), "audit_logs")
    batch = changes.fill_defaults(entries, "audit_logs", ["performed_at"], as_of)
    rules = ["not_null:action", "too_long:action", "too_long:entity_type"]
    result = changes.append_rows(batch, "audit_logs", {}, rules=rules)
    _write_change(spark, new_output_dir(spark, "append_audit_logs"), "audit_logs", result)
    accepted = F.col("reason").isNull()
    stored = [F.when(accepted, F.col(c)).alias(c) for c in ("entity_type", "performed_at")]
    return result.rows.select("id", accepted.alias("accepted"), "reason", *stored)


def upsert_loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    """Each review, in id order, sets its author's points to rating x 100; calls for unknown
    members or negative points are rejected; the last accepted call per member wins."""
    tables = load_tables(spark, root, ["loyalty_points", "users", "reviews"])
    calls = tables["reviews"].select(
        F.col("id").alias("call_id"), "user_id", (F.col("rating") * 100).cast("int").alias("points")
    )
    result = changes.upsert_rows(calls, "loyalty_points", {"users": tables["users"]}, tables["loyalty_points"], "call_id")
    out = new_output_dir(spark, "upsert_loyalty_points")
    _write_change(spark, out, "loyalty_points", result)
    return read_table(spark, out, "loyalty_points")


def upsert_settings(spark: SparkSession, settings: DataFrame, batch: DataFrame, order_by: str) -> DataFrame:
    """Apply ``batch`` of ``(order_by, key, value)`` set-setting calls to ``settings``: each
    accepted pair replaces its key's value or adds the key; writes and returns the table."""
    result = changes.upsert_rows(batch, "system_settings", {}, settings, order_by,
                                 rules=("not_null:key", "too_long:key"))
    out = new_output_dir(spark, "upsert_system_settings")
    _write_change(spark, out, "system_settings", result)
    return read_table(spark, out, "system_settings")


def upsert_system_settings(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stored set-setting calls in id order to the stored settings."""
    settings, calls = (spark.read.parquet(table_path(root, name)) for name in ("system_settings", "setting_calls"))
    return upsert_settings(spark, settings, calls, "id")


def delete_system_settings(spark: SparkSession, root: str) -> DataFrame:
    """Delete every setting whose key is stored without a value somewhere; write the settings
    that stay and return the deleted rows."""
    settings = spark.read.parquet(table_path(root, "system_settings"))
    empty = settings.where("value is null and key is not null").select("key").distinct()
    kept, _ = changes.delete_rows({"system_settings": settings}, "system_settings", empty)
    write_tables(kept, new_output_dir(spark, "delete_system_settings"))
    return settings.join(empty, "key", "left_semi").select("id", "key", "value")


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    """Mark every booking in the off-list ``pending`` state as ``cancelled``, all or nothing;
    write and return the whole updated table."""
    bookings = distinct_rows(read_table(spark, root, "bookings"), "bookings")
    parents = load_tables(spark, root, ["users", "schedules"])
    new, _ = changes.update_rows(
        bookings, "bookings", F.col("status") == "pending", {"status": F.lit("cancelled")}, parents
    )
    out = new_output_dir(spark, "update_rows")
    new.write.parquet(table_path(out, "bookings"))
    return read_table(spark, out, "bookings")


def merge_duplicate_members(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share an email into the oldest one; write the changed tables and
    ``merged_accounts.parquet`` (id, kept_id); return the history of each merged account."""
    tables = load_tables(spark, root, ["users", *accounts.MEMBER_COLUMNS])
    out = new_output_dir(spark, "merge_duplicate_members")
    accounts_path = f"{out}/merged_accounts.parquet"
    accounts.shared_accounts(tables["users"]).write.parquet(accounts_path)
    shared = spark.read.parquet(accounts_path)
    write_tables(accounts.merge_accounts(tables, shared), f"{out}/tables")
    return accounts.merged_account_profile(shared, load_tables(spark, f"{out}/tables", list(tables)))


def room_reassignment(spark: SparkSession, root: str) -> DataFrame:
    """Move sessions out of double-booked rooms; write the changed schedules table and return
    ``(id, room_id, new_room_id)`` per session that must move."""
    tables = load_tables(spark, root, ["schedules", "rooms", "bookings"])
    out = new_output_dir(spark, "room_reassignment")
    moves_path = f"{out}/moves.parquet"
    rooms.reassign_rooms(tables).write.parquet(moves_path)
    moves = spark.read.parquet(moves_path)
    schedules = distinct_rows(tables["schedules"], "schedules")
    new = schedules.join(moves.select("id", "new_room_id"), "id", "left")
    new = new.withColumn("room_id", F.coalesce("new_room_id", "room_id")).select(*schedules.columns)
    new.write.parquet(table_path(out, "schedules"))
    return moves


def rebook_overbooked_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Move members out of overbooked sessions; write the changed bookings table and return
    ``(id, user_id, schedule_id, new_schedule_id)`` per booking beyond capacity."""
    moves, bookings = rebooking.rebook(load_tables(spark, root, ["bookings", "schedules", "rooms"]))
    bookings.write.parquet(table_path(new_output_dir(spark, "rebook_overbooked_sessions"), "bookings"))
    return moves


def prepare_database_load(spark: SparkSession, root: str) -> DataFrame:
    """:func:`clubhouse.plans.loading.prepare_load` of the club's tables into a new folder."""
    tables = load_tables(spark, root, loading.LOADED_TABLES)
    return loading.prepare_load(tables, new_output_dir(spark, "prepare_database_load"))


# --- deletes ---------------------------------------------------------------------------------


def _delete_job(job_name: str, target: str, names: Sequence[str], keys: Callable[[Mapping[str, DataFrame]], DataFrame]) -> Job:
    def job(spark: SparkSession, root: str) -> DataFrame:
        tables = clean_tables(load_tables(spark, root, names))
        _, log = changes.delete_rows(tables, target, keys(tables).select(F.col("key")))
        # The log is materialised once; the new tables are derived from it.
        log = log.checkpoint()
        touched = {r.table_name for r in log.select("table_name").distinct().collect()}
        new_tables = changes.apply_changes(tables, log, touched)
        out = new_output_dir(spark, job_name)
        write_tables({t: new_tables[t] for t in touched if t in new_tables}, out)
        return log

    job.__name__ = job_name
    return job


delete_users = _delete_job(
    "delete_users", "users",
    ["users", "classes", "loyalty_points", "user_memberships", "payments", "bookings", "attendance_logs", "reviews"],
    lambda t: t["users"].where(F.col("email").isNull() | (F.char_length("email") > 255)).select(F.col("id").alias("key")),
)
delete_users.__doc__ = """Delete members whose email is missing or too long, with every row that
depends on them; members who still coach a class are refused."""

delete_classes = _delete_job(
    "delete_classes", "classes", ["classes", "schedules", "bookings", "reviews", "sports"],
    lambda t: t["classes"].join(t["sports"].select(F.col("id").alias("sport_id")), "sport_id", "left_anti")
    .select(F.col("id").alias("key")),
)
delete_classes.__doc__ = """Delete classes of unknown sports with their sessions and bookings,
clearing them from reviews unless a review would be left with no target."""

delete_schedules = _delete_job(
    "delete_schedules", "schedules", ["schedules", "bookings"],
    lambda t: t["schedules"].where(F.col("end_time") <= F.col("start_time")).select(F.col("id").alias("key")),
)
delete_schedules.__doc__ = """Delete sessions that end at or before their start, with their bookings."""

delete_sports = _delete_job(
    "delete_sports", "sports", ["sports", "classes"], lambda t: t["sports"].select(F.col("id").alias("key"))
)
delete_sports.__doc__ = """Try to delete every sport; sports still used by a class are refused."""

delete_rooms = _delete_job(
    "delete_rooms", "rooms", ["rooms", "schedules"],
    lambda t: t["rooms"].where(F.col("capacity") <= 0).select(F.col("id").alias("key")),
)
delete_rooms.__doc__ = """Delete rooms recorded without capacity; rooms still used by a session are refused."""

delete_memberships = _delete_job(
    "delete_memberships", "memberships", ["memberships", "user_memberships"],
    lambda t: t["memberships"].where(F.col("price") == 0).select(F.col("id").alias("key")),
)
delete_memberships.__doc__ = """Withdraw free plans together with every member plan using them."""

delete_bookings = _delete_job(
    "delete_bookings", "bookings", ["bookings"],
    lambda t: t["bookings"].where(F.col("status") == "pending").select(F.col("id").alias("key")),
)
delete_bookings.__doc__ = """Delete every booking left in the off-list ``pending`` state."""


def remove_orphans_transitively(spark: SparkSession, root: str) -> DataFrame:
    """Remove rows whose parent is missing, transitively; write the cleaned tables and
    return ``(table_name, row_id)`` of every removed row."""
    tables = load_tables(spark, root, CLUB_TABLES)
    # Copies of a row share its parents, so only the written tables need them counted once.
    _, removed = changes.remove_orphans(tables)
    removed = removed.checkpoint()
    cleaned = changes.apply_removals(clean_tables(tables), removed)
    write_tables(cleaned, new_output_dir(spark, "remove_orphans_transitively"))
    return removed


def dedupe_attendance_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write the visit log with exact repeated rows collapsed to a new location; return it."""
    visits = read_table(spark, root, "attendance_logs").dropDuplicates()
    out = new_output_dir(spark, "dedupe_attendance_logs")
    visits.write.parquet(table_path(out, "attendance_logs"))
    return read_table(spark, out, "attendance_logs")


# --- whole-data-set jobs ----------------------------------------------------------------------


def write_club_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the twelve tables to the new folder ``target`` (refusing an existing one) and verify
    the copy; without ``target`` a folder below ``spark.checkpoint.dir`` is chosen."""
    tables = load_tables(spark, root, CLUB_TABLES)
    out = target or new_output_dir(spark, "write_club_tables")
    write_tables(tables, out)
    return compare_copy(spark, tables, out)


def ingest_tables(spark: SparkSession, source: str, target: str, names: Sequence[str] = CLUB_TABLES) -> DataFrame:
    """Load raw tables strictly typed, quarantine every row breaking a club rule, and write
    ``<target>/curated/<table>.parquet`` and ``<target>/quarantine/<table>.parquet``.

    Exact repeated rows are kept once; references are judged against the parents as read.
    A completed target is refused. A rerun after a stop resumes: tables already committed
    (``_SUCCESS`` present) are kept, the rest are written; all outputs are deterministic.
    ``<target>/_COMPLETE`` lists where each output stands, as one that was cut off is written
    again beside its remains.
    Returns ``(table_name, rule, row_key)`` of the quarantine.
    """
    if path_exists(spark, f"{target}/_COMPLETE"):
        raise FileExistsError(f"{target} holds a completed ingest; choose a new target")
    # Each de-duplicated table is materialised once: the five checks and the two writes per
    # table all read it.
    loaded = load_tables(spark, source, names, strict=True)
    # A set number of partitions is not merged to a few large ones, whose rows would fill a task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = dict(zip(loaded, run_concurrently(
        [lambda df=df: df.repartition(tasks, *df.columns).dropDuplicates().checkpoint() for df in loaded.values()])))
    violations = quality.all_violations(tables).checkpoint()

    rules_path = save_once(spark, violations, f"{target}/quarantine_rules.parquet")
    writes = []
    for name, df in tables.items():
        key = TABLES[name].key
        flagged = (
            violations.where(F.col("table_name") == name)
            .repartition(tasks, "row_key")
            .groupBy("row_key")
            .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        )
        # Written first, their size is known when the joins are planned: if they are few, the rows stay where they are.
        flagged = settled(flagged, "flagged-rows")
        keyed = df.withColumn("_row_key", F.col(key).cast("string"))
        # A row without a key is held back too, so nulls must match.
        same = keyed["_row_key"].eqNullSafe(flagged["row_key"])
        curated = keyed.join(flagged, same, "left_anti").drop("_row_key")
        held = keyed.join(flagged, same).drop("_row_key", "row_key")
        for part, rows in (("curated", curated), ("quarantine", held)):
            writes.append(lambda d=rows, n=name, p=part: (n, p, save_once(spark, d, table_path(f"{target}/{p}", n))))
    written = run_concurrently(writes)
    listing = spark.createDataFrame(written, "table_name string, part string, path string")
    listing.write.mode("errorifexists").parquet(f"{target}/_COMPLETE")
    return spark.read.schema(quality.VIOLATION_SCHEMA).parquet(rules_path)


def ingest_club_tables(spark: SparkSession, root: str) -> DataFrame:
    """:func:`ingest_tables` of the twelve tables into a new folder."""
    return ingest_tables(spark, root, new_output_dir(spark, "ingest_club_tables"))


def init_club_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Create a seed data set the size of the given club (scale = members / 10,000) in a new
    folder; return the stored row count of every table."""
    members = read_table(spark, root, "users").count()
    return _init_dataset(spark, new_output_dir(spark, "init_club_dataset"), scale=max(members / 10_000, 0.001))


def run_reports(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Compute the standard reports from one set of tables and write each to
    ``<target>/<report>.parquet``. All sixteen need their tables: a missing one is an error.

    Tables that can hold repeated rows are de-duplicated once and checkpointed; their
    id partitioning survives the checkpoint, so the reports' own de-duplication then runs
    without a shuffle.
    """
    repeating = [name for name in tables if TABLES[name].may_repeat]
    settled = run_concurrently([lambda n=n: distinct_rows(tables[n], n).checkpoint() for n in repeating])
    tables = {**tables, **dict(zip(repeating, settled))}
    rows = [(name, f"{target}/{name}.parquet") for name in reports.STANDARD_REPORTS]
    run_concurrently(
        lambda name=name, path=path: reports.STANDARD_REPORTS[name](tables).write.mode("errorifexists").parquet(path)
        for name, path in rows
    )
    listing = spark.createDataFrame(rows, "report string, path string")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("report"), "rows")
              for n, p in rows]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out.join(listing, "report")


def run_club_reports(spark: SparkSession, root: str) -> DataFrame:
    """:func:`run_reports` on the tables under ``root`` into a new folder; returns
    ``(report, rows, path)`` per written report."""
    tables = load_tables(spark, root, [*CLUB_TABLES, "referrals"])
    return run_reports(spark, tables, new_output_dir(spark, "run_club_reports"))


# --- streaming ---------------------------------------------------------------------------------


def _stream_of(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table stored either as one file ``<name>.parquet`` or as a folder of that name."""
    path = table_path(root, name)
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    single_file = len(listed) == 1 and listed[0].path.rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return streams.table_stream(spark, root, name, f"{name}.parquet", files_per_batch)
    return streams.table_stream(spark, path, name, None, files_per_batch)


def stream_attendance_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the visit log into a visits table, each id once; returns the table."""
    out = new_output_dir(spark, "stream_attendance_ingest")
    query = streams.start_visit_ingest(_stream_of(spark, root, "attendance_logs"), f"{out}/visits", f"{out}/_checkpoint")
    query.awaitTermination()
    return spark.read.schema(TABLES["attendance_logs"].schema).parquet(f"{out}/visits")


def stream_hourly_checkins(spark: SparkSession, root: str) -> DataFrame:
    """Stream check-ins into a keyed table of counts per clock hour; returns its rows."""
    out = new_output_dir(spark, "stream_hourly_checkins")
    counts = streams.hourly_checkins(_stream_of(spark, root, "attendance_logs"))
    day = F.unix_date(F.to_date("hour_start"))
    streams.start_keyed_upsert(counts, f"{out}/hourly", f"{out}/_checkpoint", "hour_start", day).awaitTermination()
    return streams.read_keyed_table(spark, f"{out}/hourly", "hour_start timestamp_ntz, checkins bigint")


def stream_session_booking_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream bookings into a keyed table of confirmed bookings per session; returns its rows."""
    out = new_output_dir(spark, "stream_session_booking_counts")
    counts = streams.session_confirmed_counts(_stream_of(spark, root, "bookings"))
    neighbours = F.floor(F.col("schedule_id") / 1000)
    streams.start_keyed_upsert(counts, f"{out}/sessions", f"{out}/_checkpoint", "schedule_id", neighbours).awaitTermination()
    return streams.read_keyed_table(spark, f"{out}/sessions", "schedule_id bigint, confirmed bigint")

