"""Bucketed prefix operators equal direct windows, whatever the partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clubhouse.operators.ordered import PLACE, competition_rank, in_places, prefix_aggregate, row_positions
from clubhouse.sources.tables import settled

ROWS = st.lists(
    st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, data, parts):
    rows = [(i + 1, g, v) for i, (g, v) in enumerate(data)]
    return spark.createDataFrame(rows, "id long, g long, v int").repartition(parts)


def _same(a, b):
    assert a.exceptAll(b.select(a.columns)).count() == 0 and b.exceptAll(a.select(b.columns)).count() == 0


@SETTINGS
@given(data=ROWS, bucket=st.integers(1, 9), parts=st.integers(1, 5))
def test_running_sum_and_positions(spark, data, bucket, parts):
    df = _df(spark, data, parts)
    w = Window.orderBy("g", "id").rowsBetween(Window.unboundedPreceding, 0)
    _same(prefix_aggregate(df, ["g", "id"], F.col("v"), "s", "sum", True, buckets=bucket),
          df.withColumn("s", F.coalesce(F.sum("v").over(w), F.lit(0))))
    _same(row_positions(df, ["g", "id"], "p", 100, buckets=bucket),
          df.withColumn("p", (F.row_number().over(Window.orderBy("g", "id")) + 100).cast("long")))


@SETTINGS
@given(data=ROWS, bucket=st.integers(1, 9), parts=st.integers(1, 5))
def test_exclusive_max_per_group(spark, data, bucket, parts):
    df = _df(spark, data, parts).withColumn("grp", F.col("id") % 3)
    w = Window.partitionBy("grp").orderBy("g", "id").rowsBetween(Window.unboundedPreceding, -1)
    _same(prefix_aggregate(df, ["g", "id"], F.col("v"), "m", "max", False, ["grp"], buckets=bucket),
          df.withColumn("m", F.max("v").over(w)))


@SETTINGS
@given(data=ROWS, bucket=st.integers(1, 9))
def test_competition_rank_nulls_first(spark, data, bucket):
    df = _df(spark, data, 3)
    key = F.when(F.col("v").isNull(), F.lit(-(2**40))).otherwise(-F.col("v").cast("long"))
    _same(competition_rank(df, key, "r", buckets=bucket),
          df.withColumn("r", F.rank().over(Window.orderBy(F.desc_nulls_first("v")))))


def test_hot_leading_value_is_split_across_buckets(spark):
    # Made-up visits: a third share one check-in instant, the rest are spread out.
    rows = [(i, "2024-01-01 10:00:00" if i % 3 == 0 else f"2024-01-{1 + i % 28:02d} {i % 24:02d}:00:00")
            for i in range(1, 3001)]
    df = spark.createDataFrame(rows, "id long, t string").selectExpr("id", "CAST(t AS TIMESTAMP_NTZ) AS start_time")
    from clubhouse.operators.ordered import range_buckets

    bucketed = range_buckets(df, ["start_time", "id"], 15)
    hot = bucketed.where("start_time = TIMESTAMP_NTZ'2024-01-01 10:00:00'")
    per_bucket = [r["count"] for r in hot.groupBy("_bucket").count().collect()]
    assert len(per_bucket) >= 3 and max(per_bucket) < 600
    _same(row_positions(df, ["start_time", "id"], "p", buckets=15),
          df.withColumn("p", F.row_number().over(Window.orderBy("start_time", "id")).cast("long")))


def test_rows_with_a_place_are_numbered_without_moving_them(spark):
    df = spark.range(1, 5001).withColumn("kept", F.expr("id % 7 != 0 and not id between 1000 and 2500"))
    placed = settled(in_places(df.repartitionByRange(4, "id"), ["id"]).repartition(6, "kept", "id"), "places")
    found = row_positions(placed, [PLACE], "p", 100, among=F.col("kept"))
    expected = df.where("kept").withColumn("p", (F.row_number().over(Window.orderBy("id")) + 100).cast("long"))
    _same(found.select("id", "kept", "p"), expected)
    assert found.count() == expected.count()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan
    _same(row_positions(df, ["id"], "p", 100, among=F.col("kept")), expected)
