"""After a change, the checks find nothing the change is meant to prevent."""

import pytest
from pyspark.sql import functions as F

from clubhouse.operators import changes, quality
from clubhouse.schema import CLUB_TABLES
from clubhouse.sources.tables import clean_tables, load_tables


@pytest.mark.parametrize("name, parents", [
    ("users", []),
    ("bookings", ["users", "schedules"]),
    ("schedules", ["classes", "rooms"]),
    ("payments", ["users"]),
    ("reviews", ["users", "classes"]),
])
def test_appended_tables_pass_the_checks(spark, data_dir, name, parents):
    tables = clean_tables(load_tables(spark, f"{data_dir}/odd", [name, *parents]))
    batch = changes.fill_defaults(tables[name], name, ["status"] if name == "payments" else [])
    result = changes.append_rows(batch, name, {p: tables[p] for p in parents})
    after = {**tables, name: result.table}
    found = quality.all_violations(after).where(F.col("table_name") == name)
    enforced = [*changes.INSERT_RULES[name], "unique:id"]
    assert found.where(F.col("rule").isin(enforced)).count() == 0


def test_no_broken_references_after_orphan_removal(spark, data_dir):
    tables = clean_tables(load_tables(spark, f"{data_dir}/odd", CLUB_TABLES))
    cleaned, removed = changes.remove_orphans(tables)
    assert removed.count() > 0
    left = quality.check_foreign_keys(cleaned)
    assert left.where(~F.col("rule").isin("foreign_key:coach_id", "foreign_key:class_id")
                      | (F.col("table_name") != "reviews")).count() == 0


def test_deletes_leave_no_dangling_children(spark, data_dir):
    tables = clean_tables(load_tables(spark, f"{data_dir}/odd", ["classes", "schedules", "bookings", "reviews", "sports"]))
    keys = tables["classes"].select(F.col("id").alias("key"))
    new, log = changes.delete_rows({k: v for k, v in tables.items() if k != "sports"}, "classes", keys)
    new["sports"] = tables["sports"]
    broken = quality.check_foreign_keys(new).where(F.col("rule").isin("foreign_key:class_id", "foreign_key:schedule_id"))
    before = quality.check_foreign_keys(tables).where(F.col("rule").isin("foreign_key:class_id", "foreign_key:schedule_id"))
    assert broken.exceptAll(before).count() == 0
    assert log.where(F.col("change") == "blocked").count() > 0
