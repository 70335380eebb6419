"""Every exact report and check, compared with plain SQL over the raw tables."""

import pytest

from clubhouse.operators import quality
from clubhouse.plans import accounts, activity, jobs, reports
from clubhouse.sources import tables
from tests.oracle import assert_same, duck, rows_of

CASES = {
    "total_revenue": (jobs.total_revenue, reports.TOTAL_REVENUE_SQL),
    "average_rating": (jobs.average_rating, reports.AVERAGE_RATING_SQL),
    "bookings_per_day": (jobs.bookings_per_day, reports.BOOKINGS_PER_DAY_SQL),
    "bookings_per_day_all": (jobs.bookings_per_day_all, reports.BOOKINGS_PER_DAY_ALL_SQL),
    "top_sports_by_attendance": (jobs.top_sports_by_attendance, reports.TOP_SPORTS_BY_ATTENDANCE_SQL),
    "top_sports_by_attendance_all": (jobs.top_sports_by_attendance_all, reports.TOP_SPORTS_BY_ATTENDANCE_ALL_SQL),
    "loyalty_rank": (jobs.loyalty_rank, reports.LOYALTY_RANK_SQL),
    "loyalty_rank_all": (jobs.loyalty_rank_all, reports.LOYALTY_RANK_ALL_SQL),
    "running_revenue": (jobs.running_revenue, reports.RUNNING_REVENUE_SQL),
    "running_revenue_all": (jobs.running_revenue_all, reports.RUNNING_REVENUE_ALL_SQL),
    "class_bookings_moving_avg": (jobs.class_bookings_moving_avg, reports.CLASS_BOOKINGS_MOVING_AVG_SQL),
    "class_bookings_moving_avg_all": (jobs.class_bookings_moving_avg_all, reports.CLASS_BOOKINGS_MOVING_AVG_ALL_SQL),
    "coach_rating_rank": (jobs.coach_rating_rank, reports.COACH_RATING_RANK_SQL),
    "coach_rating_rank_all": (jobs.coach_rating_rank_all, reports.COACH_RATING_RANK_ALL_SQL),
    "users_with_loyalty": (jobs.users_with_loyalty, reports.USERS_WITH_LOYALTY_SQL),
    "active_memberships": (jobs.active_memberships, reports.ACTIVE_MEMBERSHIPS_SQL),
    "bookings_with_details": (jobs.bookings_with_details, reports.BOOKINGS_WITH_DETAILS_SQL),
    "payments_with_membership": (jobs.payments_with_membership, reports.PAYMENTS_WITH_MEMBERSHIP_SQL),
    "reviews_with_coach": (jobs.reviews_with_coach, reports.REVIEWS_WITH_COACH_SQL),
    "referral_rewards": (jobs.referral_rewards, reports.REFERRAL_REWARDS_SQL),
    "schedule_details": (jobs.schedule_details, reports.SCHEDULE_DETAILS_SQL),
    "full_booking_info": (jobs.full_booking_info, reports.FULL_BOOKING_INFO_SQL),
    "member_activity_summary": (jobs.member_activity_summary, activity.MEMBER_ACTIVITY_SUMMARY_SQL),
    "session_occupancy": (jobs.session_occupancy, activity.SESSION_OCCUPANCY_SQL),
    "room_double_bookings": (jobs.room_double_bookings, activity.ROOM_DOUBLE_BOOKINGS_SQL),
    "coach_double_bookings": (jobs.coach_double_bookings, activity.COACH_DOUBLE_BOOKINGS_SQL),
    "expired_active_memberships": (jobs.expired_active_memberships, activity.EXPIRED_ACTIVE_MEMBERSHIPS_SQL),
    "daily_attendance": (jobs.daily_attendance, activity.DAILY_ATTENDANCE_SQL),
    "user_visit_stats": (jobs.user_visit_stats, activity.USER_VISIT_STATS_SQL),
    "merge_overlapping_visits": (jobs.merge_overlapping_visits, activity.MERGE_OVERLAPPING_VISITS_SQL),
    "cancellation_rate_by_sport": (jobs.cancellation_rate_by_sport, activity.CANCELLATION_RATE_BY_SPORT_SQL),
    "sport_bookings_by_month": (jobs.sport_bookings_by_month, activity.SPORT_BOOKINGS_BY_MONTH_SQL),
    "coach_activity_summary": (jobs.coach_activity_summary, activity.COACH_ACTIVITY_SUMMARY_SQL),
    "duplicate_emails_ignoring_case": (jobs.duplicate_emails_ignoring_case, activity.DUPLICATE_EMAILS_IGNORING_CASE_SQL),
    "late_arriving_visits": (jobs.late_arriving_visits, activity.LATE_ARRIVING_VISITS_SQL),
    "plan_active_counts": (jobs.plan_active_counts, activity.PLAN_ACTIVE_COUNTS_SQL),
    "assign_ids": (jobs.assign_ids, activity.ASSIGN_IDS_SQL),
    "lookup_rows": (jobs.lookup_rows, activity.LOOKUP_ROWS_SQL),
    "member_retention": (jobs.member_retention, activity.MEMBER_RETENTION_SQL),
    "overlapping_member_plans": (jobs.overlapping_member_plans, activity.OVERLAPPING_MEMBER_PLANS_SQL),
    "unpaid_plans": (jobs.unpaid_plans, accounts.UNPAID_PLANS_SQL),
    "visits_without_plan": (jobs.visits_without_plan, accounts.VISITS_WITHOUT_PLAN_SQL),
    "booking_attendance": (jobs.booking_attendance, accounts.BOOKING_ATTENDANCE_SQL),
    "referral_origins": (jobs.referral_origins, accounts.REFERRAL_ORIGINS_SQL),
    "merge_duplicate_members": (jobs.merge_duplicate_members, accounts.MERGE_DUPLICATE_MEMBERS_SQL),
    "plan_survival": (jobs.plan_survival, accounts.PLAN_SURVIVAL_SQL),
    "table_row_counts": (jobs.table_row_counts, tables.TABLE_ROW_COUNTS_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_types": (jobs.check_types, quality.CHECK_TYPES_SQL),
    "check_row_rules": (jobs.check_row_rules, quality.CHECK_ROW_RULES_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    assert_same(rows_of(job(spark, root)), duck(root, sql))


ORDERED = ["running_revenue_all", "loyalty_rank_all", "class_bookings_moving_avg_all", "coach_rating_rank_all",
           "assign_ids", "late_arriving_visits", "merge_overlapping_visits", "booking_attendance"]


@pytest.mark.parametrize("buckets", [5, 60])
@pytest.mark.parametrize("name", ORDERED)
def test_matches_sql_with_many_buckets(spark, data_dir, name, buckets):
    """The same results however many buckets the ordered operators split their input into."""
    job, sql = CASES[name]
    root = f"{data_dir}/odd"
    changed = {"spark.sql.shuffle.partitions": str(buckets), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        assert_same(rows_of(job(spark, root)), duck(root, sql))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
