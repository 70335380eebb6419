"""Seed-data generator: sizes, value ranges, end-value weights, clean checks, round trip."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clubhouse.operators import quality
from clubhouse.plans.generate import SPORT_NAMES, generate_tables, init_club_dataset
from clubhouse.schema import TABLES


@pytest.fixture(scope="module")
def generated(spark):
    return {name: df.cache() for name, df in generate_tables(spark, scale=0.2, seed=7).items()}


def test_sizes_and_schemas(generated):
    counts = {name: df.count() for name, df in generated.items()}
    assert counts["users"] == 2000 and counts["schedules"] == 10_000 and counts["attendance_logs"] == 6000
    assert counts["sports"] == len(SPORT_NAMES) and counts["memberships"] == 5 and counts["system_settings"] == 3
    assert counts["payments"] == counts["user_memberships"] == 1600
    assert 0 < counts["bookings"] <= 2000
    for name, df in generated.items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in TABLES[name].schema.fields]


def test_generated_tables_break_no_rule(generated):
    assert quality.all_violations(generated).count() == 0


def test_ranges_and_half_weight_end_values(spark):
    reviews = generate_tables(spark, scale=2.0, seed=3)["reviews"]
    ratings = Counter(r["rating"] for r in reviews.select("rating").collect())
    n = sum(ratings.values())
    assert set(ratings) == {1, 2, 3, 4, 5}
    assert abs(ratings[1] / n - 0.125) < 0.02 and abs(ratings[5] / n - 0.125) < 0.02
    assert abs(ratings[3] / n - 0.25) < 0.02
    both = reviews.where(F.col("coach_id").isNotNull() & F.col("class_id").isNotNull()).count()
    assert both == 0


def test_same_rows_whatever_the_partitioning(spark):
    a = generate_tables(spark, scale=0.05, seed=11)["attendance_logs"]
    b = generate_tables(spark, scale=0.05, seed=11)["attendance_logs"].repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_init_refuses_existing_target(spark, tmp_path):
    target = str(tmp_path / "club")
    counts = {r["table_name"]: r["row_count"] for r in init_club_dataset(spark, target, scale=0.01).collect()}
    assert counts["users"] == 100 and len(counts) == 20
    with pytest.raises(FileExistsError):
        init_club_dataset(spark, target, scale=0.01)
