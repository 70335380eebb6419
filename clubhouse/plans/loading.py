"""Prepare raw tables for a database that accepts only valid rows and has 32-bit ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.operators.changes import append_rows, default_rule_order
from clubhouse.operators.ordered import PLACE, in_places, row_positions
from clubhouse.schema import COACH_ROSTER, TABLES, foreign_keys
from clubhouse.session import run_concurrently
from clubhouse.sources.tables import distinct_rows, save_once, settled, table_path

LOADED_TABLES = (
    "sports", "rooms", "memberships", "users", "classes", "loyalty_points", "user_memberships", "payments", "schedules",
    "attendance_logs", "referrals", "reviews", "bookings",
)
_LARGEST_ID = 2**31 - 1


def _levels(names: list[str]) -> list[list[str]]:
    """Tables in groups whose parents all stand in earlier groups."""
    fks, done, levels = foreign_keys(set(names)), set(), []
    while len(done) < len(names):
        # The roster of coaches is read off the classes.
        parents = {n: {"classes" if fk.parent == COACH_ROSTER else fk.parent for fk in fks.get(n, [])} & set(names) for n in names}
        levels.append([n for n in names if n not in done and parents[n] <= done])
        done.update(levels[-1])
    return levels


def prepare_load(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write below ``target`` what an empty database would accept of ``tables``, under new ids.

    Tables enter parents first, rows in the order of their ids. A row is accepted if it breaks
    no rule of its table, names accepted rows only, and no accepted row before it holds its
    unique values. Accepted rows are numbered from 1 in each table, and every reference follows;
    rows of a table that is keyed by its member take the member's number.

    Writes ``load/<table>.parquet``, ``rejected/<table>.parquet`` with reasons, and
    ``ids.parquet``; returns the latter: ``table_name``, ``old_id``, ``new_id`` per accepted row.
    """
    spark = next(iter(tables.values())).sparkSession
    fks = foreign_keys(tables)
    named = {fk.parent for refs in fks.values() for fk in refs}
    accepted: dict[str, DataFrame] = {}
    ids: dict[str, DataFrame] = {}

    def enter(name: str) -> None:
        spec, refs = TABLES[name], fks.get(name, [])
        # One shuffle serves to find the copies and to number the rows; another one per reference finds the parent's number.
        rows = distinct_rows(tables[name].select(*spec.columns).repartitionByRange(spec.key), name)
        rows = in_places(rows, [spec.key, F.xxhash64(*spec.columns)])
        result = append_rows(rows, name, dict(accepted), order_by=PLACE, rules=default_rule_order(name), numbers=dict(ids))
        save_once(spark, result.rejected, table_path(f"{target}/rejected", name))
        own = next((fk for fk in refs if fk.column == spec.key), None)
        if own:
            numbered = result.rows.where("reason is null").withColumn("new_id", F.col(f"_hit_{own.column}"))
        else:
            numbered = row_positions(result.rows, [PLACE], "new_id", among=F.col("reason").isNull())
        # Checked while the numbers are written, not in a pass of its own.
        too_many = F.raise_error(F.lit(f"{name} has more rows than 32-bit ids"))
        numbered = numbered.withColumn("new_id", F.when(F.col("new_id") > _LARGEST_ID, too_many).otherwise(F.col("new_id")))
        numbers = numbered.select(F.col(spec.key).alias("old_id"), "new_id")
        if name in named:
            numbers = spark.read.parquet(save_once(spark, numbers, table_path(f"{target}/numbers", name)))
        new = {spec.key: "new_id", **{fk.column: f"_hit_{fk.column}" for fk in refs if fk.column != spec.key}}
        load = numbered.select(*[F.col(new[c]).cast("int").alias(c) if c in new else F.col(c) for c in spec.columns])
        save_once(spark, load, table_path(f"{target}/load", name))
        accepted[name], ids[name] = result.accepted, numbers
        if name == "classes":
            coaches = numbered.select(F.col("coach_id").alias("old_id"), F.col("_hit_coach_id").alias("new_id")).distinct()
            ids[COACH_ROSTER] = settled(coaches, "coaches")

    for level in _levels(list(tables)):
        run_concurrently([lambda name=name: enter(name) for name in level])
    every = [ids[name].select(F.lit(name).alias("table_name"), "old_id", "new_id") for name in tables]
    out = every[0]
    for part in every[1:]:
        out = out.unionByName(part)
    return spark.read.parquet(save_once(spark, out, table_path(target, "ids")))
