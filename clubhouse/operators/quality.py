"""Data-quality checks: find the rows of whole tables that break the club's rules.

Parquet tables accept any value, so the schema's constraints are checked as jobs. Each
check returns ``(table_name, rule, row_key)``, one row per distinct violation, where
``row_key`` is the row's first column as text and ``rule`` names the rule:
``not_null:<col>``, ``too_long:<col>``, a row-rule name, ``unique:<cols>`` or
``foreign_key:<col>``. A NULL makes a row rule unknown, which passes; NULL references
pass; NULLs never collide in a unique key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.schema import TABLES, ForeignKey, foreign_keys, parent_keys
from clubhouse.session import run_concurrently
from clubhouse.sources.tables import settled

Tables = Mapping[str, DataFrame]
VIOLATION_SCHEMA = "table_name string, rule string, row_key string"


def _violations(df: DataFrame, name: str, tagged: list[tuple[str, object]]) -> DataFrame:
    """One scan of ``df`` emitting ``(table, rule, key)`` for every failing condition."""
    spec = TABLES[name]
    if not tagged:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    rules = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in tagged]))
    return (
        df.select(F.col(spec.key).cast("string").alias("row_key"), rules.alias("_rules"))
        .where(F.size("_rules") > 0)
        .select(F.lit(name).alias("table_name"), F.explode("_rules").alias("rule"), "row_key")
    )


def _union(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # Violations are alike and shrink so much in a shuffle that most would be merged into one task.
    return out.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row_key").distinct()


CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'sports', 'not_null:id', CAST(id AS VARCHAR) FROM sports WHERE id IS NULL
  UNION ALL SELECT 'sports', 'not_null:name', CAST(id AS VARCHAR) FROM sports WHERE name IS NULL
  UNION ALL SELECT 'rooms', 'not_null:id', CAST(id AS VARCHAR) FROM rooms WHERE id IS NULL
  UNION ALL SELECT 'rooms', 'not_null:capacity', CAST(id AS VARCHAR) FROM rooms WHERE capacity IS NULL
  UNION ALL SELECT 'memberships', 'not_null:id', CAST(id AS VARCHAR) FROM memberships WHERE id IS NULL
  UNION ALL SELECT 'memberships', 'not_null:duration_days', CAST(id AS VARCHAR) FROM memberships WHERE duration_days IS NULL
  UNION ALL SELECT 'memberships', 'not_null:price', CAST(id AS VARCHAR) FROM memberships WHERE price IS NULL
  UNION ALL SELECT 'classes', 'not_null:id', CAST(id AS VARCHAR) FROM classes WHERE id IS NULL
  UNION ALL SELECT 'classes', 'not_null:sport_id', CAST(id AS VARCHAR) FROM classes WHERE sport_id IS NULL
  UNION ALL SELECT 'classes', 'not_null:coach_id', CAST(id AS VARCHAR) FROM classes WHERE coach_id IS NULL
  UNION ALL SELECT 'users', 'not_null:id', CAST(id AS VARCHAR) FROM users WHERE id IS NULL
  UNION ALL SELECT 'users', 'not_null:email', CAST(id AS VARCHAR) FROM users WHERE email IS NULL
  UNION ALL SELECT 'loyalty_points', 'not_null:user_id', CAST(user_id AS VARCHAR) FROM loyalty_points WHERE user_id IS NULL
  UNION ALL SELECT 'user_memberships', 'not_null:id', CAST(id AS VARCHAR) FROM user_memberships WHERE id IS NULL
  UNION ALL SELECT 'user_memberships', 'not_null:user_id', CAST(id AS VARCHAR) FROM user_memberships WHERE user_id IS NULL
  UNION ALL SELECT 'user_memberships', 'not_null:membership_id', CAST(id AS VARCHAR) FROM user_memberships WHERE membership_id IS NULL
  UNION ALL SELECT 'user_memberships', 'not_null:started_at', CAST(id AS VARCHAR) FROM user_memberships WHERE started_at IS NULL
  UNION ALL SELECT 'user_memberships', 'not_null:ended_at', CAST(id AS VARCHAR) FROM user_memberships WHERE ended_at IS NULL
  UNION ALL SELECT 'payments', 'not_null:id', CAST(id AS VARCHAR) FROM payments WHERE id IS NULL
  UNION ALL SELECT 'payments', 'not_null:user_id', CAST(id AS VARCHAR) FROM payments WHERE user_id IS NULL
  UNION ALL SELECT 'payments', 'not_null:amount', CAST(id AS VARCHAR) FROM payments WHERE amount IS NULL
  UNION ALL SELECT 'schedules', 'not_null:id', CAST(id AS VARCHAR) FROM schedules WHERE id IS NULL
  UNION ALL SELECT 'schedules', 'not_null:class_id', CAST(id AS VARCHAR) FROM schedules WHERE class_id IS NULL
  UNION ALL SELECT 'schedules', 'not_null:room_id', CAST(id AS VARCHAR) FROM schedules WHERE room_id IS NULL
  UNION ALL SELECT 'schedules', 'not_null:start_time', CAST(id AS VARCHAR) FROM schedules WHERE start_time IS NULL
  UNION ALL SELECT 'schedules', 'not_null:end_time', CAST(id AS VARCHAR) FROM schedules WHERE end_time IS NULL
  UNION ALL SELECT 'bookings', 'not_null:id', CAST(id AS VARCHAR) FROM bookings WHERE id IS NULL
  UNION ALL SELECT 'bookings', 'not_null:user_id', CAST(id AS VARCHAR) FROM bookings WHERE user_id IS NULL
  UNION ALL SELECT 'bookings', 'not_null:schedule_id', CAST(id AS VARCHAR) FROM bookings WHERE schedule_id IS NULL
  UNION ALL SELECT 'attendance_logs', 'not_null:id', CAST(id AS VARCHAR) FROM attendance_logs WHERE id IS NULL
  UNION ALL SELECT 'attendance_logs', 'not_null:user_id', CAST(id AS VARCHAR) FROM attendance_logs WHERE user_id IS NULL
  UNION ALL SELECT 'attendance_logs', 'not_null:start_time', CAST(id AS VARCHAR) FROM attendance_logs WHERE start_time IS NULL
  UNION ALL SELECT 'attendance_logs', 'not_null:end_time', CAST(id AS VARCHAR) FROM attendance_logs WHERE end_time IS NULL
  UNION ALL SELECT 'reviews', 'not_null:id', CAST(id AS VARCHAR) FROM reviews WHERE id IS NULL
  UNION ALL SELECT 'reviews', 'not_null:user_id', CAST(id AS VARCHAR) FROM reviews WHERE user_id IS NULL
  UNION ALL SELECT 'reviews', 'not_null:rating', CAST(id AS VARCHAR) FROM reviews WHERE rating IS NULL
) AS v(table_name, rule, row_key)
"""


def check_not_null(tables: Tables) -> DataFrame:
    """Values that are NULL in columns the schema declares NOT NULL."""
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        parts.append(_violations(df, name, [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]))
    return _union(parts, _spark(tables))


CHECK_TYPES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'users', 'too_long:email', CAST(id AS VARCHAR) FROM users WHERE length(email) > 255
  UNION ALL SELECT 'sports', 'too_long:name', CAST(id AS VARCHAR) FROM sports WHERE length(name) > 100
  UNION ALL SELECT 'bookings', 'too_long:status', CAST(id AS VARCHAR) FROM bookings WHERE length(status) > 20
  UNION ALL SELECT 'payments', 'too_long:status', CAST(id AS VARCHAR) FROM payments WHERE length(status) > 20
) AS v(table_name, rule, row_key)
"""


def check_types(tables: Tables) -> DataFrame:
    """Text longer than its declared length in characters (code points; nothing trimmed)."""
    parts = []
    for name, df in tables.items():
        limits = TABLES[name].max_lengths
        if limits:
            parts.append(
                _violations(df, name, [(f"too_long:{c}", F.char_length(c) > n) for c, n in limits.items()])
            )
    return _union(parts, _spark(tables))


CHECK_ROW_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'rooms', 'capacity_positive', CAST(id AS VARCHAR) FROM rooms WHERE NOT (capacity > 0)
  UNION ALL SELECT 'schedules', 'end_after_start', CAST(id AS VARCHAR) FROM schedules WHERE NOT (end_time > start_time)
  UNION ALL SELECT 'bookings', 'status_allowed', CAST(id AS VARCHAR) FROM bookings
            WHERE NOT (status IN ('confirmed', 'cancelled'))
  UNION ALL SELECT 'memberships', 'duration_positive', CAST(id AS VARCHAR) FROM memberships WHERE NOT (duration_days > 0)
  UNION ALL SELECT 'memberships', 'price_not_negative', CAST(id AS VARCHAR) FROM memberships WHERE NOT (price >= 0)
  UNION ALL SELECT 'payments', 'amount_not_negative', CAST(id AS VARCHAR) FROM payments WHERE NOT (amount >= 0)
  UNION ALL SELECT 'payments', 'status_allowed', CAST(id AS VARCHAR) FROM payments
            WHERE NOT (status IN ('completed', 'failed'))
  UNION ALL SELECT 'reviews', 'rating_1_to_5', CAST(id AS VARCHAR) FROM reviews WHERE NOT (rating BETWEEN 1 AND 5)
  UNION ALL SELECT 'reviews', 'coach_or_class', CAST(id AS VARCHAR) FROM reviews
            WHERE coach_id IS NULL AND class_id IS NULL
  UNION ALL SELECT 'loyalty_points', 'points_not_negative', CAST(user_id AS VARCHAR) FROM loyalty_points
            WHERE NOT (points >= 0)
) AS v(table_name, rule, row_key)
"""


def check_row_rules(tables: Tables) -> DataFrame:
    """Rows for which a per-row rule is FALSE (NULL, i.e. unknown, passes)."""
    parts = []
    for name, df in tables.items():
        rules = TABLES[name].row_rules
        if rules:
            parts.append(_violations(df, name, [(r.name, r.broken()) for r in rules]))
    return _union(parts, _spark(tables))


CHECK_UNIQUE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'sports', 'unique:id', CAST(id AS VARCHAR) FROM sports
            WHERE id IN (SELECT id FROM sports GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'rooms', 'unique:id', CAST(id AS VARCHAR) FROM rooms
            WHERE id IN (SELECT id FROM rooms GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'memberships', 'unique:id', CAST(id AS VARCHAR) FROM memberships
            WHERE id IN (SELECT id FROM memberships GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'classes', 'unique:id', CAST(id AS VARCHAR) FROM classes
            WHERE id IN (SELECT id FROM classes GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique:id', CAST(id AS VARCHAR) FROM users
            WHERE id IN (SELECT id FROM users GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'loyalty_points', 'unique:user_id', CAST(user_id AS VARCHAR) FROM loyalty_points
            WHERE user_id IN (SELECT user_id FROM loyalty_points GROUP BY user_id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'user_memberships', 'unique:id', CAST(id AS VARCHAR) FROM user_memberships
            WHERE id IN (SELECT id FROM user_memberships GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'payments', 'unique:id', CAST(id AS VARCHAR) FROM payments
            WHERE id IN (SELECT id FROM payments GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'schedules', 'unique:id', CAST(id AS VARCHAR) FROM schedules
            WHERE id IN (SELECT id FROM schedules GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'bookings', 'unique:id', CAST(id AS VARCHAR) FROM bookings
            WHERE id IN (SELECT id FROM bookings GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'attendance_logs', 'unique:id', CAST(id AS VARCHAR) FROM attendance_logs
            WHERE id IN (SELECT id FROM attendance_logs GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'reviews', 'unique:id', CAST(id AS VARCHAR) FROM reviews
            WHERE id IN (SELECT id FROM reviews GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'users', 'unique:email', CAST(id AS VARCHAR) FROM users
            WHERE email IN (SELECT email FROM users GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL SELECT 'sports', 'unique:name', CAST(id AS VARCHAR) FROM sports
            WHERE name IN (SELECT name FROM sports GROUP BY name HAVING COUNT(*) > 1)
  UNION ALL SELECT 'bookings', 'unique:user_id,schedule_id', CAST(b.id AS VARCHAR) FROM bookings b
            JOIN (SELECT user_id, schedule_id FROM bookings GROUP BY user_id, schedule_id HAVING COUNT(*) > 1) d
            ON b.user_id = d.user_id AND b.schedule_id = d.schedule_id
) AS v(table_name, rule, row_key)
"""


def check_unique(tables: Tables) -> DataFrame:
    """Every row whose primary or unique key value is held by two or more rows.

    Keys are counted first; only repeated values of keys other than
    the primary one are joined back. Whole-row copies are two rows here and break the primary key.
    """
    tasks = int(_spark(tables).conf.get("spark.sql.shuffle.partitions"))
    parts = []
    for name, df in tables.items():
        spec = TABLES[name]
        for cols in spec.all_unique:
            keyed = df
            for c in cols:
                keyed = keyed.where(F.col(c).isNotNull())
            # A set number of partitions is not merged to a few large ones, whose keys would fill a task.
            keyed = keyed.repartition(tasks, *cols)
            repeated = keyed.groupBy(*cols).count().where(F.col("count") > 1).drop("count")
            # A repeated primary key names its rows; other keys are matched with theirs.
            holders = repeated if tuple(cols) == (spec.key,) else keyed.join(repeated, list(cols), "left_semi")
            parts.append(
                holders.select(
                    F.lit(name).alias("table_name"),
                    F.lit("unique:" + ",".join(cols)).alias("rule"),
                    F.col(spec.key).cast("string").alias("row_key"),
                )
            )
    return _union(parts, _spark(tables))


def rows_without_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Rows whose ``column`` is not null and not among ``parents``, a single column of keys.

    Each key is looked up once, however many rows name it; the rows are then matched with the
    missing keys only. A key that most rows share fills no task.
    """
    named = rows.select(F.col(column).alias("_ref")).where("_ref is not null").distinct()
    missing = named.join(parents.toDF("_pk"), F.col("_ref") == F.col("_pk"), "left_anti")
    # Written first, their size is known when the join is planned: if they are few, the rows stay where they are.
    return rows.join(settled(missing, "missing-keys"), F.col(column) == F.col("_ref"), "left_semi")


CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'classes', 'foreign_key:sport_id', CAST(id AS VARCHAR) FROM classes
            WHERE sport_id IS NOT NULL AND sport_id NOT IN (SELECT id FROM sports WHERE id IS NOT NULL)
  UNION ALL SELECT 'classes', 'foreign_key:coach_id', CAST(id AS VARCHAR) FROM classes
            WHERE coach_id IS NOT NULL AND coach_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'schedules', 'foreign_key:class_id', CAST(id AS VARCHAR) FROM schedules
            WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM classes WHERE id IS NOT NULL)
  UNION ALL SELECT 'schedules', 'foreign_key:room_id', CAST(id AS VARCHAR) FROM schedules
            WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'foreign_key:schedule_id', CAST(id AS VARCHAR) FROM bookings
            WHERE schedule_id IS NOT NULL AND schedule_id NOT IN (SELECT id FROM schedules WHERE id IS NOT NULL)
  UNION ALL SELECT 'user_memberships', 'foreign_key:membership_id', CAST(id AS VARCHAR) FROM user_memberships
            WHERE membership_id IS NOT NULL AND membership_id NOT IN (SELECT id FROM memberships WHERE id IS NOT NULL)
  UNION ALL SELECT 'reviews', 'foreign_key:class_id', CAST(id AS VARCHAR) FROM reviews
            WHERE class_id IS NOT NULL AND class_id NOT IN (SELECT id FROM classes WHERE id IS NOT NULL)
  UNION ALL SELECT 'bookings', 'foreign_key:user_id', CAST(id AS VARCHAR) FROM bookings
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'user_memberships', 'foreign_key:user_id', CAST(id AS VARCHAR) FROM user_memberships
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'payments', 'foreign_key:user_id', CAST(id AS VARCHAR) FROM payments
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'attendance_logs', 'foreign_key:user_id', CAST(id AS VARCHAR) FROM attendance_logs
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'reviews', 'foreign_key:user_id', CAST(id AS VARCHAR) FROM reviews
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'loyalty_points', 'foreign_key:user_id', CAST(user_id AS VARCHAR) FROM loyalty_points
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL SELECT 'reviews', 'foreign_key:coach_id', CAST(id AS VARCHAR) FROM reviews
            WHERE coach_id IS NOT NULL AND coach_id NOT IN (SELECT coach_id FROM classes WHERE coach_id IS NOT NULL)
) AS v(table_name, rule, row_key)
"""


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Rows whose non-NULL reference names no row of the parent table.

    Without a coaches table, a review's coach must be a member who teaches a class.
    """
    checks = []

    def check(child: str, fk: ForeignKey) -> DataFrame:
        broken = rows_without_parent(tables[child], fk.column, parent_keys(tables, fk.parent, fk.parent_column))
        return broken.select(
            F.lit(child).alias("table_name"),
            F.lit(f"foreign_key:{fk.column}").alias("rule"),
            F.col(TABLES[child].key).cast("string").alias("row_key"),
        )

    for child, refs in foreign_keys(tables).items():
        for fk in refs:
            if fk.parent not in tables and fk.parent != "coach_roster":
                continue
            if fk.parent == "coach_roster" and "classes" not in tables:
                continue
            checks.append(lambda child=child, fk=fk: check(child, fk))
    return _union(run_concurrently(checks), _spark(tables))


def all_violations(tables: Tables) -> DataFrame:
    """Union of the five checks."""
    spark = _spark(tables)
    return _union(
        [check_not_null(tables), check_types(tables), check_row_rules(tables), check_unique(tables),
         check_foreign_keys(tables)],
        spark,
    )


def _spark(tables: Tables):
    return next(iter(tables.values())).sparkSession
