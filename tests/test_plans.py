"""Physical plans: no Python in the hot path, no cartesian products, pruned and filtered
scans, distributed top-k, and no whole-table window."""

import contextlib
import io

import pytest

from clubhouse.operators.changes import remove_orphans
from clubhouse.plans import activity, jobs
from clubhouse.schema import CLUB_TABLES
from clubhouse.sources.tables import load_tables

READ_ONLY = [
    "total_revenue", "average_rating", "bookings_per_day", "bookings_per_day_all", "top_sports_by_attendance",
    "top_sports_by_attendance_all", "loyalty_rank", "loyalty_rank_all", "running_revenue", "running_revenue_all",
    "class_bookings_moving_avg", "class_bookings_moving_avg_all", "coach_rating_rank", "coach_rating_rank_all",
    "users_with_loyalty", "active_memberships", "bookings_with_details", "payments_with_membership",
    "reviews_with_coach", "schedule_details", "full_booking_info", "member_activity_summary", "session_occupancy",
    "room_double_bookings", "coach_double_bookings", "expired_active_memberships", "daily_attendance",
    "user_visit_stats", "peak_concurrent_visitors", "merge_overlapping_visits", "cancellation_rate_by_sport",
    "sport_bookings_by_month", "coach_activity_summary", "duplicate_emails_ignoring_case", "late_arriving_visits",
    "plan_active_counts", "approx_daily_unique_visitors", "approx_visit_duration_quantiles", "assign_ids",
    "lookup_rows", "member_retention", "overlapping_member_plans", "unpaid_plans", "visits_without_plan", "booking_attendance", "referral_origins",
    "check_not_null", "check_types", "check_row_rules", "check_unique", "check_foreign_keys",
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_or_cartesian(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_filter_and_columns_reach_the_scan(spark, sf_dir):
    plan = plan_of(jobs.total_revenue(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in plan
    assert "ReadSchema: struct<id:bigint,amount:decimal(10,2),status:string>" in plan


@pytest.mark.parametrize("name", ["loyalty_rank", "running_revenue", "coach_rating_rank", "top_sports_by_attendance",
                                  "bookings_per_day"])
def test_limited_reports_use_distributed_top_k(spark, sf_dir, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, sf_dir))


@pytest.mark.parametrize("name", ["loyalty_rank_all", "running_revenue_all", "coach_rating_rank_all",
                                  "class_bookings_moving_avg_all", "assign_ids", "late_arriving_visits"])
def test_full_forms_window_within_buckets(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments") and "windowspecdefinition" in line]
    assert windows
    assert all("windowspecdefinition(_bucket" in w or "windowspecdefinition(_total" in w or "_offset" in w
               for w in windows), windows


def test_reference_checks_leave_rows_where_they_are(spark, sf_dir):
    # Only the few keys without a parent are sent to the rows.
    plan = plan_of(jobs.check_foreign_keys(spark, sf_dir))
    joins = [line for line in plan.splitlines() if line.startswith("Join type")]
    assert set(joins) == {"Join type: LeftSemi"} and "SortMergeJoin" not in plan


def test_instants_are_counted_in_a_set_number_of_partitions(spark):
    visits = spark.range(10).selectExpr("id", "id AS user_id", "timestamp_ntz'2024-05-01 10:00:00' AS start_time", "timestamp_ntz'2024-05-01 11:00:00' AS end_time")
    seen = []
    # The sweep gets the visits in as many partitions as the session sets for shuffles.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(activity, "daily_peak_concurrency", lambda df: seen.append(plan_of(df)))
        activity.peak_concurrent_visitors({"attendance_logs": visits})
    assert "REPARTITION_BY_NUM" in seen[0]


def test_unique_keys_are_counted_in_a_set_number_of_partitions(spark, sf_dir):
    plan = plan_of(jobs.check_unique(spark, sf_dir))
    assert "REPARTITION_BY_NUM" in plan
    # Emails, names and pairs of member and session are matched with their rows, primary keys are not.
    assert plan.count("Join type: LeftSemi") == 3


def test_orphans_are_settled_table_by_table(spark, sf_dir):
    _, removed = remove_orphans(load_tables(spark, sf_dir, CLUB_TABLES))
    assert "Join" not in plan_of(removed)


def test_violations_are_not_merged_into_one_task(spark):
    from clubhouse.operators.quality import check_row_rules

    rooms = spark.range(2000).selectExpr("id", "int(-1) as capacity")
    found = check_row_rules({"rooms": rooms})
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) and found.count() == 2000
