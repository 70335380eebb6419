"""Merging accounts and tracing referrals on small tables made up for the test."""

from clubhouse.plans.accounts import merge_accounts, referral_origins, shared_accounts


def test_merged_account_keeps_the_whole_history(spark):
    make = spark.createDataFrame
    tables = {
        "users": make([(1, "a@x"), (2, " A@X "), (3, "b@x"), (4, None), (5, None), (6, " "), (7, "")], "id long, email string"),
        "classes": make([(1, 9, 2), (2, 9, 3)], "id long, sport_id long, coach_id long"),
        "bookings": make([(10, 2, 7, None), (11, 1, 7, "confirmed"), (12, 3, 7, "x"), (13, 3, 7, "y")], "id long, user_id long, schedule_id long, status string"),
        "attendance_logs": make([(1, 2), (1, 2), (2, 3)], "id long, user_id long"),
        "payments": make([(1, 2, "completed")], "id long, user_id long, status string"),
        "user_memberships": make([(1, 1), (2, 2)], "id long, user_id long"),
        "reviews": make([(1, 3, 2), (2, 2, None)], "id long, user_id long, coach_id long"),
        "loyalty_points": make([(1, 5), (2, 7), (3, None)], "user_id long, points int"),
        "referrals": make([(1, 1, 2), (2, 3, 2), (3, 3, 3)], "id long, referrer_id long, referred_id long"),
    }
    accounts = shared_accounts(tables["users"])
    assert sorted(map(tuple, accounts.collect())) == [(1, 1), (2, 1)]
    merged = {name: sorted(map(tuple, rows.collect()), key=str) for name, rows in merge_accounts(tables, accounts).items()}
    assert [row[0] for row in merged["users"]] == [1, 3, 4, 5, 6, 7]
    assert merged["classes"] == [(1, 9, 1), (2, 9, 3)]
    # One booking of a session stays for the merged account; the other member keeps both.
    assert merged["bookings"] == [(10, 1, 7, None), (12, 3, 7, "x"), (13, 3, 7, "y")]
    assert merged["attendance_logs"] == [(1, 1), (2, 3)]
    assert merged["reviews"] == [(1, 3, 1), (2, 1, None)]
    assert merged["loyalty_points"] == [(1, 12), (3, None)]
    assert merged["referrals"] == [(2, 3, 1), (3, 3, 3)]


def test_referral_chains_and_loops(spark):
    chain = [(i, i, i + 1) for i in range(1, 38)]
    others = [(100, 50, 51), (101, 51, 50), (102, 51, 52), (103, 60, 60), (104, 9, 38), (99, 70, 71)]
    found = referral_origins({"referrals": spark.createDataFrame(chain + others, "id long, referrer_id long, referred_id long")})
    expected = {i + 1: (1, i) for i in range(1, 38)} | {50: (None, None), 51: (None, None), 52: (None, None), 71: (70, 1)}
    assert {r.user_id: (r.origin_id, r.distance) for r in found.collect()} == expected
    none = spark.createDataFrame([], "id long, referrer_id long, referred_id long")
    assert referral_origins({"referrals": none}).count() == 0
