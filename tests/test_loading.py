"""The database load against rows entered one at a time."""

import pytest

from clubhouse.plans import loading
from clubhouse.session import new_output_dir
from clubhouse.sources.tables import load_tables, table_path
from tests.brute import rows

STATUSES = {"bookings": ("confirmed", "cancelled", None), "payments": ("completed", "failed", None)}
REFERENCES = {
    "classes": {"sport_id": "sports", "coach_id": "users"},
    "schedules": {"class_id": "classes", "room_id": "rooms"},
    "bookings": {"user_id": "users", "schedule_id": "schedules"},
    "user_memberships": {"user_id": "users", "membership_id": "memberships"},
    "reviews": {"user_id": "users", "coach_id": "coaches", "class_id": "classes"},
    "referrals": {"referrer_id": "users", "referred_id": "users"},
    **{name: {"user_id": "users"} for name in ("loyalty_points", "payments", "attendance_logs")},
}
OPTIONAL = {"loyalty_points": {"points"}, "user_memberships": {"is_active"}, "reviews": {"coach_id", "class_id"}, "referrals": {"rewarded"}, "payments": {"status"}, "bookings": {"status"}}
RULES = {
    "rooms": lambda r: r["capacity"] > 0,
    "memberships": lambda r: r["duration_days"] > 0 and r["price"] >= 0,
    "users": lambda r: len(r["email"]) <= 255,
    "sports": lambda r: len(r["name"]) <= 100,
    "loyalty_points": lambda r: r["points"] is None or r["points"] >= 0,
    "payments": lambda r: r["amount"] >= 0 and r["status"] in STATUSES["payments"],
    "schedules": lambda r: r["end_time"] > r["start_time"],
    "bookings": lambda r: r["status"] in STATUSES["bookings"],
    "reviews": lambda r: 1 <= r["rating"] <= 5 and (r["coach_id"] is not None or r["class_id"] is not None),
    "referrals": lambda r: r["referrer_id"] != r["referred_id"],
}
UNIQUE = {"users": ("email",), "sports": ("name",), "bookings": ("user_id", "schedule_id")}


def _expected(root):
    new: dict = {"coaches": {}}
    for name in loading.LOADED_TABLES:
        key, held, new[name] = "user_id" if name == "loyalty_points" else "id", set(), {}
        for row in sorted(rows(root, name), key=lambda r: (r[key] is None, r[key])):
            if any(value is None and column not in OPTIONAL.get(name, ()) for column, value in row.items()):
                continue
            named = all(row[c] is None or row[c] in new[parent] for c, parent in REFERENCES.get(name, {}).items())
            value = tuple(row[c] for c in UNIQUE.get(name, (key,)))
            if not named or not RULES.get(name, lambda r: True)(row) or value in held or row[key] in new[name]:
                continue
            held.add(value)
            new[name][row[key]] = new["users"][row[key]] if name == "loyalty_points" else len(new[name]) + 1
            if name == "classes":
                new["coaches"][row["coach_id"]] = new["users"][row["coach_id"]]
    return new


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_holds_what_an_empty_database_accepts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected, out = _expected(root), new_output_dir(spark, "load-test")
    found = loading.prepare_load(load_tables(spark, root, loading.LOADED_TABLES), out)
    assert sorted(map(tuple, found.collect())) == sorted((name, old, i) for name in loading.LOADED_TABLES for old, i in expected[name].items())
    given = {r["id"]: r for r in rows(root, "reviews")}
    back = {i: old for old, i in expected["reviews"].items()}
    loaded = spark.read.parquet(table_path(f"{out}/load", "reviews")).collect()
    assert len(loaded) == len(back)
    for r in loaded:
        old = given[back[r.id]]
        for column, parent in REFERENCES["reviews"].items():
            assert r[column] == (None if old[column] is None else expected[parent][old[column]])
    for name in loading.LOADED_TABLES:
        rejected = spark.read.parquet(table_path(f"{out}/rejected", name))
        assert rejected.count() + len(expected[name]) == len(rows(root, name)) and rejected.where("reason is null").count() == 0


def test_load_refuses_numbers_beyond_the_largest_id(spark, monkeypatch):
    monkeypatch.setattr(loading, "_LARGEST_ID", 2)
    sports = spark.createDataFrame([(i, f"sport {i}") for i in range(3)], "id long, name string")
    with pytest.raises(Exception, match="sports has more rows than 32-bit ids"):
        loading.prepare_load({"sports": sports}, new_output_dir(spark, "load-test"))
    found = loading.prepare_load({"sports": sports.where("id < 2")}, new_output_dir(spark, "load-test"))
    assert sorted(map(tuple, found.collect())) == [("sports", 0, 1), ("sports", 1, 2)]
