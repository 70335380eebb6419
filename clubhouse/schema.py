"""Declared schema of the club database: column types, keys, rules and references.

Everything the checks, the change operators and the generator need to know about a
table lives here, so that a rule is stated once. Ids are 64-bit, money is
``decimal(10,2)`` and times are timestamps without a zone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)

# Status values the club accepts; anything else, in any other case or spacing, breaks a rule.
BOOKING_STATUSES = ("confirmed", "cancelled")
PAYMENT_STATUSES = ("completed", "failed")


def _struct(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


@dataclass(frozen=True)
class RowRule:
    """A per-row rule on some columns; only a FALSE result breaks it, NULL passes."""

    name: str
    columns: tuple[str, ...]
    check: Callable[[], Column]

    def broken(self) -> Column:
        return ~F.coalesce(self.check(), F.lit(True))


@dataclass(frozen=True)
class ForeignKey:
    """``column`` of the child names ``parent_column`` of ``parent``.

    ``on_delete`` is what deleting the parent row does to the child row:
    ``cascade`` deletes it, ``restrict`` refuses the delete, ``set_null`` clears the column.
    """

    column: str
    parent: str
    parent_column: str
    on_delete: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    row_rules: tuple[RowRule, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    # True where raw exports can deliver a whole row twice (same id); such copies count once.
    may_repeat: bool = False

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    @property
    def all_unique(self) -> tuple[tuple[str, ...], ...]:
        return ((self.key,), *self.unique)


def _status_allowed(allowed: tuple[str, ...]) -> Callable[[], Column]:
    return lambda: F.col("status").isin(*allowed)


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "sports",
            _struct(("id", LongType(), False), ("name", StringType(), False)),
            max_lengths={"name": 100},
            unique=(("name",),),
        ),
        TableSpec(
            "rooms",
            _struct(("id", LongType(), False), ("capacity", IntegerType(), False)),
            row_rules=(RowRule("capacity_positive", ("capacity",), lambda: F.col("capacity") > 0),),
        ),
        TableSpec(
            "memberships",
            _struct(("id", LongType(), False), ("duration_days", IntegerType(), False), ("price", MONEY, False)),
            row_rules=(
                RowRule("duration_positive", ("duration_days",), lambda: F.col("duration_days") > 0),
                RowRule("price_not_negative", ("price",), lambda: F.col("price") >= 0),
            ),
        ),
        TableSpec(
            "classes",
            _struct(("id", LongType(), False), ("sport_id", LongType(), False), ("coach_id", LongType(), False)),
        ),
        TableSpec(
            "users",
            _struct(("id", LongType(), False), ("email", StringType(), False)),
            max_lengths={"email": 255},
            unique=(("email",),),
        ),
        TableSpec(
            "loyalty_points",
            _struct(("user_id", LongType(), False), ("points", IntegerType(), True)),
            row_rules=(RowRule("points_not_negative", ("points",), lambda: F.col("points") >= 0),),
            defaults={"points": 0},
        ),
        TableSpec(
            "user_memberships",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), False),
                ("membership_id", LongType(), False),
                ("started_at", DateType(), False),
                ("ended_at", DateType(), False),
                ("is_active", BooleanType(), True),
            ),
            defaults={"is_active": True},
        ),
        TableSpec(
            "payments",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), False),
                ("amount", MONEY, False),
                ("status", StringType(), True),
            ),
            max_lengths={"status": 20},
            row_rules=(
                RowRule("amount_not_negative", ("amount",), lambda: F.col("amount") >= 0),
                RowRule("status_allowed", ("status",), _status_allowed(PAYMENT_STATUSES)),
            ),
            defaults={"status": "completed"},
            may_repeat=True,
        ),
        TableSpec(
            "schedules",
            _struct(
                ("id", LongType(), False),
                ("class_id", LongType(), False),
                ("room_id", LongType(), False),
                ("start_time", TimestampNTZType(), False),
                ("end_time", TimestampNTZType(), False),
            ),
            row_rules=(RowRule("end_after_start", ("start_time", "end_time"), lambda: F.col("end_time") > F.col("start_time")),),
            may_repeat=True,
        ),
        TableSpec(
            "bookings",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), False),
                ("schedule_id", LongType(), False),
                ("status", StringType(), True),
            ),
            max_lengths={"status": 20},
            row_rules=(RowRule("status_allowed", ("status",), _status_allowed(BOOKING_STATUSES)),),
            unique=(("user_id", "schedule_id"),),
            defaults={"status": "confirmed"},
            may_repeat=True,
        ),
        TableSpec(
            "attendance_logs",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), False),
                ("start_time", TimestampNTZType(), False),
                ("end_time", TimestampNTZType(), False),
            ),
            may_repeat=True,
        ),
        TableSpec(
            "reviews",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), False),
                ("coach_id", LongType(), True),
                ("class_id", LongType(), True),
                ("rating", IntegerType(), False),
            ),
            row_rules=(
                RowRule("rating_1_to_5", ("rating",), lambda: F.col("rating").between(1, 5)),
                RowRule("coach_or_class", ("coach_id", "class_id"), lambda: F.col("coach_id").isNotNull() | F.col("class_id").isNotNull()),
            ),
        ),
        # The remaining tables complete the club database; the generator fills them and the
        # checks and change operators accept them when a caller supplies them.
        TableSpec("coaches", _struct(("user_id", LongType(), False))),
        TableSpec(
            "promotions",
            _struct(
                ("id", LongType(), False),
                ("code", StringType(), False),
                ("discount_percent", IntegerType(), False),
                ("valid_from", DateType(), False),
                ("valid_until", DateType(), False),
                ("max_uses", IntegerType(), True),
                ("used_count", IntegerType(), True),
            ),
            max_lengths={"code": 50},
            row_rules=(RowRule("discount_1_to_100", ("discount_percent",), lambda: F.col("discount_percent").between(1, 100)),),
            unique=(("code",),),
            defaults={"used_count": 0},
        ),
        TableSpec(
            "promotion_usage",
            _struct(("id", LongType(), False), ("user_id", LongType(), False), ("promotion_id", LongType(), False)),
        ),
        TableSpec(
            "notifications",
            _struct(("id", LongType(), False), ("user_id", LongType(), False), ("is_read", BooleanType(), True)),
            defaults={"is_read": False},
        ),
        TableSpec(
            "referrals",
            _struct(
                ("id", LongType(), False),
                ("referrer_id", LongType(), False),
                ("referred_id", LongType(), False),
                ("rewarded", BooleanType(), True),
            ),
            row_rules=(RowRule("no_self_referral", ("referrer_id", "referred_id"), lambda: F.col("referrer_id") != F.col("referred_id")),),
            defaults={"rewarded": False},
        ),
        TableSpec(
            "audit_logs",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), True),
                ("action", StringType(), False),
                ("entity_type", StringType(), True),
                ("entity_id", LongType(), True),
                ("performed_at", TimestampNTZType(), True),
            ),
            max_lengths={"action": 100, "entity_type": 50},
        ),
        TableSpec(
            "system_settings",
            _struct(("key", StringType(), False), ("value", StringType(), True)),
            max_lengths={"key": 100},
        ),
        TableSpec(
            "temp_bookings",
            _struct(
                ("id", LongType(), False),
                ("user_id", LongType(), False),
                ("schedule_id", LongType(), False),
                ("expires_at", TimestampNTZType(), False),
                ("token", StringType(), False),
            ),
            max_lengths={"token": 64},
            unique=(("token",),),
        ),
    ]
}

# The twelve tables a club export delivers; the others are optional.
CLUB_TABLES = (
    "sports",
    "rooms",
    "memberships",
    "classes",
    "users",
    "loyalty_points",
    "user_memberships",
    "payments",
    "schedules",
    "bookings",
    "attendance_logs",
    "reviews",
)

# Stand-in parent used when no coaches table is supplied: the coaches are the members that
# teach at least one class.
COACH_ROSTER = "coach_roster"

_USER_CHILDREN = (
    "loyalty_points",
    "user_memberships",
    "payments",
    "bookings",
    "attendance_logs",
    "reviews",
)


def foreign_keys(present: set[str] | Mapping[str, object]) -> dict[str, list[ForeignKey]]:
    """References per child table, for the tables present.

    With a ``coaches`` table, classes and reviews name coaches through it and deleting a
    member cascades to it. Without one, classes name members directly (deleting a member
    who teaches is refused, as the coach row would refuse it) and reviews name the roster
    of members who teach a class.
    """
    names = set(present)
    has_coaches = "coaches" in names
    coach_parent = ("coaches", "user_id") if has_coaches else (COACH_ROSTER, "coach_id")
    fks: dict[str, list[ForeignKey]] = {
        "classes": [
            ForeignKey("sport_id", "sports", "id", "restrict"),
            ForeignKey("coach_id", *(coach_parent if has_coaches else ("users", "id")), "restrict"),
        ],
        "schedules": [
            ForeignKey("class_id", "classes", "id", "cascade"),
            ForeignKey("room_id", "rooms", "id", "restrict"),
        ],
        "bookings": [
            ForeignKey("user_id", "users", "id", "cascade"),
            ForeignKey("schedule_id", "schedules", "id", "cascade"),
        ],
        "user_memberships": [
            ForeignKey("user_id", "users", "id", "cascade"),
            ForeignKey("membership_id", "memberships", "id", "cascade"),
        ],
        "reviews": [
            ForeignKey("user_id", "users", "id", "cascade"),
            ForeignKey("coach_id", *coach_parent, "set_null"),
            ForeignKey("class_id", "classes", "id", "set_null"),
        ],
        "coaches": [ForeignKey("user_id", "users", "id", "cascade")],
        "promotion_usage": [
            ForeignKey("user_id", "users", "id", "cascade"),
            ForeignKey("promotion_id", "promotions", "id", "cascade"),
        ],
        "notifications": [ForeignKey("user_id", "users", "id", "cascade")],
        "referrals": [
            ForeignKey("referrer_id", "users", "id", "cascade"),
            ForeignKey("referred_id", "users", "id", "cascade"),
        ],
    }
    for child in ("loyalty_points", "payments", "attendance_logs"):
        fks[child] = [ForeignKey("user_id", "users", "id", "cascade")]
    return {child: refs for child, refs in fks.items() if child in names}


def coach_roster(classes: DataFrame) -> DataFrame:
    """The distinct members who teach at least one class, as ``coach_id``."""
    return classes.select("coach_id").where(F.col("coach_id").isNotNull()).distinct()


def parent_keys(tables: Mapping[str, DataFrame], parent: str, column: str) -> DataFrame:
    """Distinct key values of a parent table (or of the coach roster) as one column."""
    if parent == COACH_ROSTER:
        return coach_roster(tables["classes"]).select(F.col("coach_id").alias(column))
    return tables[parent].select(column).where(F.col(column).isNotNull()).distinct()


def topological_order(fks: Mapping[str, list[ForeignKey]], names: list[str]) -> list[str]:
    """Tables ordered parents first (the foreign-key graph is acyclic)."""
    done: list[str] = []
    pending = list(names)
    while pending:
        progressed = False
        for name in list(pending):
            parents = {fk.parent for fk in fks.get(name, []) if fk.parent in names and fk.parent != name}
            if parents <= set(done):
                done.append(name)
                pending.remove(name)
                progressed = True
        if not progressed:
            raise ValueError(f"reference cycle among {pending}")
    return done
