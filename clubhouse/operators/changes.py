"""Bulk table changes that honour the club's keys, rules and delete behaviour.

The club's application changes one row per call; here each operator applies a whole batch
as DataFrame transformations and returns the new table(s) together with every rejected
row and its reason. Batches are applied as if their rows were sent one at a time in the
order of a unique ``order_by`` column: stateless rules are checked first, and only then is
uniqueness decided among the rows that passed, so a rejected row never blocks a later one.

Deletes follow the foreign-key graph of :func:`clubhouse.schema.foreign_keys`: ``cascade``
children go too, a ``restrict`` child refuses the delete, and ``set_null`` clears the
child's column unless that breaks one of its row rules, which refuses the delete. Each key
is judged alone against the tables as they were before the batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.operators.ordered import row_positions
from clubhouse.operators.quality import rows_without_parent
from clubhouse.schema import COACH_ROSTER, TABLES, foreign_keys, parent_keys, topological_order
from clubhouse.sources.tables import settled

Tables = Mapping[str, DataFrame]
CHANGE_SCHEMA = "table_name string, row_id bigint, change string"

# Order in which the insert rules of a table are tried; the first failing one is reported.
INSERT_RULES: dict[str, tuple[str, ...]] = {
    "users": ("not_null:email", "too_long:email", "unique:email"),
    "bookings": ("foreign_key:user_id", "foreign_key:schedule_id", "status_allowed", "unique:user_id,schedule_id"),
    "reviews": (
        "foreign_key:user_id",
        "not_null:rating",
        "rating_1_to_5",
        "coach_or_class",
        "foreign_key:coach_id",
        "foreign_key:class_id",
    ),
    "payments": ("foreign_key:user_id", "amount_not_negative", "status_allowed"),
    "schedules": ("foreign_key:class_id", "foreign_key:room_id", "end_after_start"),
    "user_memberships": ("foreign_key:user_id", "foreign_key:membership_id"),
    "attendance_logs": ("not_null:end_time", "foreign_key:user_id"),
    "loyalty_points": ("foreign_key:user_id", "points_not_negative"),
}


def default_rule_order(name: str) -> tuple[str, ...]:
    """Not-null, length, reference and row rules, then unique keys."""
    spec = TABLES[name]
    fks = foreign_keys(set(TABLES))
    return (
        *[f"not_null:{c}" for c in spec.required],
        *[f"too_long:{c}" for c in spec.max_lengths],
        *[f"foreign_key:{fk.column}" for fk in fks.get(name, [])],
        *[r.name for r in spec.row_rules],
        *["unique:" + ",".join(u) for u in spec.unique],
    )


@dataclass
class ChangeResult:
    """The new table, the accepted and rejected input rows, and a per-row report.

    ``rows`` is every input row with its ``reason`` (NULL when accepted); the other frames
    are derived from it. The rows are judged once and written, so all of them are cheap.
    """

    rows: DataFrame
    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame


def split_rows(rows: DataFrame, name: str, existing: DataFrame | None, order_by: str | None = None) -> ChangeResult:
    """Derive the accepted, rejected and report frames from rows annotated with ``reason``."""
    spec = TABLES[name]
    accepted = rows.where(F.col("reason").isNull()).select(*spec.columns)
    rejected = rows.where(F.col("reason").isNotNull()).select(*spec.columns, "reason")
    report_key = order_by or spec.key
    report = rows.select(report_key, F.col("reason").isNull().alias("accepted"), "reason")
    table = accepted if existing is None else existing.select(*spec.columns).unionByName(accepted)
    return ChangeResult(rows, table, accepted, rejected, report)


def settle_tables(tables: Tables, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Materialise tables (all, or ``names``) in the checkpoint folder, cutting their lineage.

    Each change nests joins over the tables it reads; between chained batches, settle the
    changed tables so that plans stay small and a lost executor never replays the chain.
    """
    return {n: (df.checkpoint() if names is None or n in names else df) for n, df in tables.items()}


def fill_defaults(
    rows: DataFrame, name: str, null_means_omitted: Sequence[str] = (), as_of: datetime | None = None
) -> DataFrame:
    """Give omitted columns their declared default; an explicit NULL stays NULL unless its
    column is listed in ``null_means_omitted``. Reviews read a coach or class id of 0 as
    "none"; an audit row naming neither entity loses its entity type, and its omitted time is
    ``as_of`` (by default the current time)."""
    spec = TABLES[name]
    out = rows
    defaults = dict(spec.defaults)
    if name == "audit_logs":
        defaults["performed_at"] = as_of or datetime.now()
    for column, value in defaults.items():
        if column not in out.columns:
            out = out.withColumn(column, F.lit(value))
        elif column in null_means_omitted:
            out = out.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    if name == "reviews":
        out = out.withColumns({c: F.nullif(F.col(c), F.lit(0)) for c in ("coach_id", "class_id")})
    if name == "audit_logs":
        neither = F.col("user_id").isNull() & F.col("entity_id").isNull()
        out = out.withColumn("entity_type", F.when(neither, F.lit(None)).otherwise(F.col("entity_type")))
    missing = [c for c in spec.columns if c not in out.columns]
    for column in missing:
        out = out.withColumn(column, F.lit(None).cast(spec.schema[column].dataType))
    return out.select(*[F.col(c).cast(spec.schema[c].dataType) for c in spec.columns])


def _reference_flags(
    rows: DataFrame, name: str, parents: Tables, wanted: set[str], numbers: Tables | None = None
) -> tuple[DataFrame, dict[str, Column]]:
    """Left-join a ``_hit_<col>`` flag per checked reference; return the failure conditions.

    Where ``numbers`` has the parent's keys (``old_id``, each once), the flag is their ``new_id``.
    """
    conds: dict[str, Column] = {}
    for fk in foreign_keys(set(parents) | {name}).get(name, []):
        rule = f"foreign_key:{fk.column}"
        if rule not in wanted:
            continue
        if fk.parent == COACH_ROSTER:
            if "classes" not in parents:
                continue
        elif fk.parent not in parents:
            continue
        flag = f"_hit_{fk.column}"
        if numbers and fk.parent in numbers:
            keys = numbers[fk.parent].select(F.col("old_id").alias(f"_pk_{fk.column}"), F.col("new_id").alias(flag))
        else:
            keys = parent_keys(parents, fk.parent, fk.parent_column).select(
                F.col(fk.parent_column).alias(f"_pk_{fk.column}"), F.lit(True).alias(flag)
            )
        rows = rows.join(keys, rows[fk.column] == keys[f"_pk_{fk.column}"], "left").drop(f"_pk_{fk.column}")
        conds[rule] = F.col(fk.column).isNotNull() & F.col(flag).isNull()
    return rows, conds


def _stateless_conditions(name: str) -> dict[str, Column]:
    spec = TABLES[name]
    conds: dict[str, Column] = {}
    for c in spec.columns:
        conds[f"not_null:{c}"] = F.col(c).isNull()
    for c, n in spec.max_lengths.items():
        conds[f"too_long:{c}"] = F.char_length(c) > n
    for r in spec.row_rules:
        conds[r.name] = r.broken()
    return conds


def _first_failure(rules: Sequence[str], conds: Mapping[str, Column]) -> Column:
    return F.coalesce(*[F.when(conds[r], F.lit(r)) for r in rules if r in conds], F.lit(None).cast("string"))


def append_rows(
    batch: DataFrame,
    name: str,
    parents: Tables,
    existing: DataFrame | None = None,
    order_by: str | None = None,
    rules: Sequence[str] | None = None,
    numbers: Tables | None = None,
) -> ChangeResult:
    """Insert ``batch`` into ``existing`` (empty when None) as the club's inserts would.

    ``batch`` must already hold every column (see :func:`fill_defaults`). A row is rejected
    for the first failing rule of ``rules``; unique keys are judged against ``existing``
    and against accepted rows earlier in ``order_by`` (default: the primary key), so a rejected
    row never blocks another.

    ``numbers`` may give parents' keys new numbers (``old_id``, ``new_id``). References are then
    looked up there, and the result's ``rows`` hold the number of each as ``_hit_<column>``.
    """
    spec = TABLES[name]
    order_by = order_by or spec.key
    rules = tuple(rules or INSERT_RULES.get(name) or default_rule_order(name))
    unique_rules = [r for r in rules if r.startswith("unique:")]
    if f"unique:{spec.key}" not in unique_rules:
        unique_rules.append(f"unique:{spec.key}")
    early = [r for r in rules if not r.startswith("unique:")]

    rows, fk_conds = _reference_flags(batch, name, parents, set(early), numbers)
    rows = rows.withColumn("_reason", _first_failure(early, {**_stateless_conditions(name), **fk_conds}))
    keys = [rule.split(":", 1)[1].split(",") for rule in unique_rules]
    rows = rows.withColumn("_stored", F.lit(None).cast("string"))
    for rule, cols in zip(unique_rules, keys) if existing is not None else []:
        held = existing.select(*cols).distinct().withColumn("_held", F.lit(True))
        rows = rows.join(held, cols, "left").withColumn("_stored", F.coalesce("_stored", F.when(F.col("_held"), F.lit(rule)))).drop("_held")

    extra = [] if order_by in spec.columns else [order_by]
    kept = [*spec.columns, *extra]
    found = [c for c in rows.columns if numbers and c.startswith("_hit_")]
    rows = settled(rows.select(*kept, *found, "_reason", "_stored"), f"append-{name}")
    # Rows of equal order take their turns by a hash and, as copies, by where they were written.
    in_turn = rows.withColumn("_turn", F.struct(order_by, F.xxhash64(*kept), "_metadata.file_name", "_metadata.row_index"))
    later = _later_claims(in_turn.where(F.col("_reason").isNull()), dict(zip(unique_rules, keys)))
    if later is None:
        reason = F.col("_reason") if existing is None else F.coalesce("_reason", "_stored")
        annotated = rows.select(*kept, *found, reason.alias("reason"))
    else:
        clash = [F.when((F.col("_stored") == rule) | (F.col("_clash") == rule), F.lit(rule)) for rule in unique_rules]
        annotated = in_turn.join(later, "_turn", "left").select(*kept, *found, F.coalesce("_reason", *clash).alias("reason"))
        # Written, as each result that is read from it would match all rows with their clashes again.
        annotated = settled(annotated, f"judged-{name}")
    return split_rows(annotated, name, existing, order_by if extra else None)


def _later_claims(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame | None:
    """``_turn`` of the rows that an earlier accepted row leaves no room, and as ``_clash`` the first of ``keys`` at fault.

    Rows take their turns in the order of ``_turn``; one is accepted if no accepted row has its
    value in any of ``keys`` (a value with a null clashes with none). Rows that clash with a
    stored row, named by ``_stored``, are out from the start. Only rows that share a value are
    looked at, in rounds: those that come first among all who want their values are accepted,
    those that want a value of an accepted one are not, and the others go on. None if no value is shared.
    """
    among, contested, unshared = rows, F.lit(False), True
    for i, cols in enumerate(keys.values()):
        # Written first, the shared values are known to be few when the join is planned, and the rows stay where they are.
        shared = settled(rows.groupBy(*cols).count().where("count > 1").select(*cols), "shared-values")
        unshared = unshared and shared.isEmpty()
        among = among.join(shared.withColumn(f"_shared_{i}", F.lit(True)), list(cols), "left")
        contested = contested | F.col(f"_shared_{i}").isNotNull()
    if unshared:
        return None
    among = among.where(contested)
    values = [F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in cols]), F.to_json(F.struct(*cols))) for cols in keys.values()]
    claims = among.select("_turn", "_stored", F.posexplode(F.array(*values)).alias("_rule", "_value")).where("_value is not null")
    claims = settled(claims, "claims")
    waiting = claims.where("_stored is null")
    holders = []
    while not waiting.isEmpty():
        firsts = waiting.groupBy("_rule", "_value").agg(F.min("_turn").alias("_first"))
        first_in_all = waiting.join(firsts, ["_rule", "_value"]).groupBy("_turn").agg(F.bool_and(F.col("_turn") == F.col("_first")).alias("_won"))
        holders.append(settled(waiting.join(first_in_all.where("_won").select("_turn"), "_turn", "left_semi"), "claims"))
        decided = waiting.join(holders[-1].select("_rule", "_value"), ["_rule", "_value"], "left_semi").select("_turn").distinct()
        waiting = settled(waiting.join(decided, "_turn", "left_anti"), "claims")
    if not holders:
        return claims.select("_turn", F.lit(None).cast("string").alias("_clash"))
    held = reduce(DataFrame.unionByName, holders).select("_rule", "_value", F.col("_turn").alias("_holder"))
    clashes = claims.join(held, ["_rule", "_value"]).where(F.col("_holder") < F.col("_turn"))
    names = F.array(*[F.lit(rule) for rule in keys])
    return settled(clashes.groupBy("_turn").agg(F.min("_rule").alias("_rule")).select("_turn", names[F.col("_rule")].alias("_clash")), "claims")


def insert_rows(
    batch: DataFrame,
    name: str,
    parents: Tables,
    existing: DataFrame | None,
    order_by: str,
    start_after: int | None = None,
    rules: Sequence[str] | None = None,
) -> ChangeResult:
    """Insert rows that carry no id yet, as an id sequence would number them.

    Rows are validated as in :func:`append_rows` (in ``order_by`` order); accepted rows
    then get dense new ids after ``start_after``, which defaults to the largest id of
    ``existing``. The report is keyed by ``order_by`` and also gives each accepted row's id.
    """
    spec = TABLES[name]
    if start_after is None:
        start_after = 0
        if existing is not None:
            start_after = existing.agg(F.coalesce(F.max(spec.key), F.lit(0))).first()[0]
    key_type = spec.schema[spec.key].dataType
    placeholder = batch.withColumn(spec.key, F.lit(None).cast(key_type))
    rules = tuple(r for r in (rules or INSERT_RULES.get(name) or default_rule_order(name))
                  if r != f"not_null:{spec.key}")
    checked = append_rows(placeholder, name, parents, existing, order_by, rules)
    numbered = row_positions(
        checked.rows.where(F.col("reason").isNull()).drop(spec.key), [order_by], spec.key, int(start_after)
    )
    ids = numbered.select(order_by, F.col(spec.key).alias("_new_id"))
    rows = checked.rows.join(ids, order_by, "left").withColumn(spec.key, F.col("_new_id").cast(key_type)).drop("_new_id")
    result = split_rows(rows, name, existing, order_by)
    result.report = rows.select(order_by, F.col("reason").isNull().alias("accepted"), "reason", spec.key)
    return result


def upsert_rows(
    batch: DataFrame,
    name: str,
    parents: Tables,
    existing: DataFrame,
    order_by: str,
    rules: Sequence[str] | None = None,
) -> ChangeResult:
    """Insert-or-replace by primary key: each accepted row replaces its key's row.

    The last accepted row per key in ``order_by`` wins; values are replaced, never added.
    ``batch`` carries ``order_by`` besides the table's columns. Keys whose rows are all
    rejected keep their current row.
    """
    spec = TABLES[name]
    rules = tuple(rules or INSERT_RULES.get(name) or default_rule_order(name))
    rules = tuple(r for r in rules if not r.startswith("unique:"))
    rows, fk_conds = _reference_flags(batch, name, parents, set(rules))
    conds = {**_stateless_conditions(name), **fk_conds}
    # Judged once: the new table, the rejected rows and the report all read the result.
    reason = _first_failure(rules, conds).alias("reason")
    annotated = settled(rows.select(order_by, *[c for c in spec.columns if c != order_by], reason), "upsert")
    good = annotated.where(F.col("reason").isNull())
    others = [c for c in spec.columns if c != spec.key]
    latest = good.groupBy(spec.key).agg(F.max(F.struct(order_by, *others)).alias("_last"))
    accepted = latest.select(spec.key, *[F.col(f"_last.{c}").alias(c) for c in others])
    table = existing.select(*spec.columns).join(accepted.select(spec.key), spec.key, "left_anti").unionByName(accepted)
    rejected = annotated.where(F.col("reason").isNotNull())
    report = annotated.select(order_by, F.col("reason").isNull().alias("accepted"), "reason")
    return ChangeResult(annotated, table, accepted, rejected, report)


def update_rows(
    table: DataFrame,
    name: str,
    condition: Column,
    values: Mapping[str, Column],
    parents: Tables | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``UPDATE name SET values WHERE condition`` as one projection, all or nothing.

    Returns ``(new_table, violations)``. Changed rows are checked against every rule that
    involves a changed column (NOT NULL, length, row rules, references, unique keys); the
    primary key may not change. If any changed row breaks one, the table is returned
    unchanged and ``violations`` lists ``(row_id, rule)``.
    """
    spec = TABLES[name]
    if spec.key in values:
        raise ValueError("the primary key cannot be updated")
    parents = parents or {}
    marked = table.withColumn("_hit", F.coalesce(condition, F.lit(False)))
    updated = marked.withColumns(
        {c: F.when(F.col("_hit"), v.cast(spec.schema[c].dataType)).otherwise(F.col(c)) for c, v in values.items()}
    )
    changed_cols = set(values)
    conds = {}
    for c in changed_cols:
        if c in spec.required:
            conds[f"not_null:{c}"] = F.col(c).isNull()
        if c in spec.max_lengths:
            conds[f"too_long:{c}"] = F.char_length(c) > spec.max_lengths[c]
    for r in spec.row_rules:
        if changed_cols & set(r.columns):
            conds[r.name] = r.broken()
    fk_rules = {f"foreign_key:{fk.column}" for fk in foreign_keys(set(parents) | {name}).get(name, []) if fk.column in changed_cols}
    checked, fk_conds = _reference_flags(updated.where("_hit"), name, parents, fk_rules)
    conds.update(fk_conds)
    tagged = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in conds.items()]))
    violations = checked.select(F.col(spec.key).alias("row_id"), F.explode(tagged).alias("rule"))
    for cols in spec.unique:
        if changed_cols & set(cols):
            repeated = updated.groupBy(*cols).count().where("count > 1").drop("count")
            clash = updated.where("_hit").join(repeated, list(cols), "left_semi")
            violations = violations.unionByName(
                clash.select(F.col(spec.key).alias("row_id"), F.lit("unique:" + ",".join(cols)).alias("rule"))
            )
    if violations.limit(1).count() > 0:
        return table, violations
    return updated.drop("_hit"), violations


def _children(fks: Mapping[str, list]) -> dict[str, list[tuple[str, object]]]:
    out: dict[str, list[tuple[str, object]]] = {}
    for child, refs in fks.items():
        for fk in refs:
            out.setdefault(fk.parent, []).append((child, fk))
    return out


def _union_all(parts: list[DataFrame], spark, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delete_rows(tables: Tables, name: str, keys: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the rows of ``name`` whose primary key is in ``keys`` (one column ``key``).

    Returns ``(new_tables, changes)`` where ``changes`` holds ``(table_name, row_id,
    change)`` with change ``deleted``, ``set_null:<col>`` or, for a refused key,
    ``blocked``. Every cascaded row carries the requested key it descends from, so a
    refusal found deep in the graph withdraws exactly that key's changes. Unknown keys
    change nothing. The graph is walked on the driver (a handful of tables); every step is
    a join.
    """
    spark = keys.sparkSession
    fks = foreign_keys(tables)
    children = _children(fks)
    spec = TABLES[name]
    roots = (
        tables[name].select(F.col(spec.key).alias("_row"))
        .join(keys.select(F.col("key").alias("_row")).distinct(), "_row", "left_semi")
        .distinct()
        .select(F.col("_row").alias("_root"), "_row")
    )
    deleted: dict[str, list[DataFrame]] = {name: [roots]}
    nulled: list[tuple[str, str, DataFrame]] = []
    blocked: list[DataFrame] = []
    frontier = [(name, roots)]
    while frontier:
        parent, gone = frontier.pop(0)
        for child, fk in children.get(parent, []):
            if child not in tables:
                continue
            cspec = TABLES[child]
            rows = tables[child].select(F.col(cspec.key).alias("_row"), F.col(fk.column).alias("_ref"))
            hit = rows.join(gone.select("_root", F.col("_row").alias("_ref")), "_ref").select("_root", "_row").distinct()
            if fk.on_delete == "cascade":
                deleted.setdefault(child, []).append(hit)
                frontier.append((child, hit))
            elif fk.on_delete == "restrict":
                blocked.append(hit.select("_root"))
            else:
                nulled.append((child, fk.column, hit))

    # A cleared column must not break a rule that held, unless the same key deletes that row.
    for child, column, hit in nulled:
        cspec = TABLES[child]
        rules = [r for r in cspec.row_rules if column in r.columns]
        if not rules:
            continue
        held = tables[child].withColumns({f"_held_{r.name}": ~r.broken() for r in rules})
        after = held.withColumn(column, F.lit(None).cast(cspec.schema[column].dataType))
        breaks = reduce(Column.__or__, [F.col(f"_held_{r.name}") & r.broken() for r in rules])
        bad = hit.join(after.where(breaks).select(F.col(cspec.key).alias("_row")), "_row", "left_semi")
        for gone in deleted.get(child, []):
            bad = bad.join(gone, ["_root", "_row"], "left_anti")
        blocked.append(bad.select("_root"))

    key_type = roots.schema["_root"].dataType.simpleString()
    blocked_roots = _union_all(blocked, spark, f"_root {key_type}").distinct()
    parts = []
    gone_by_table: dict[str, DataFrame] = {}
    for table, frames in deleted.items():
        rows = reduce(DataFrame.unionByName, frames).join(blocked_roots, "_root", "left_anti")
        gone_by_table[table] = rows.select("_row").distinct()
        parts.append(gone_by_table[table].select(F.lit(table).alias("table_name"), F.col("_row").alias("row_id"),
                                                 F.lit("deleted").alias("change")))
    for child, column, hit in nulled:
        rows = hit.join(blocked_roots, "_root", "left_anti").select("_row").distinct()
        if child in gone_by_table:
            rows = rows.join(gone_by_table[child], "_row", "left_anti")
        parts.append(rows.select(F.lit(child).alias("table_name"), F.col("_row").alias("row_id"),
                                 F.lit(f"set_null:{column}").alias("change")))
    parts.append(
        blocked_roots.select(F.lit(name).alias("table_name"), F.col("_root").alias("row_id"), F.lit("blocked").alias("change"))
    )
    changes = _union_all(parts, spark, CHANGE_SCHEMA)
    reachable = set(deleted) | {child for child, _, _ in nulled}
    return apply_changes(tables, changes, reachable), changes


def apply_changes(tables: Tables, changes: DataFrame, only: set[str] | None = None) -> dict[str, DataFrame]:
    """New tables from a change log of ``deleted`` and ``set_null:<col>`` rows.

    Tables outside ``only`` (when given) are returned unchanged, without a join.
    """
    new_tables = dict(tables)
    for table, df in tables.items():
        if only is not None and table not in only:
            continue
        spec = TABLES[table]
        mine = changes.where(F.col("table_name") == table)
        gone = mine.where(F.col("change") == "deleted").select(F.col("row_id").alias(spec.key))
        out = df.join(gone, spec.key, "left_anti")
        nullable = [c for c in spec.columns if c != spec.key and spec.schema[c].nullable]
        if nullable:
            cleared = mine.where(F.col("change").startswith("set_null:")).groupBy("row_id").agg(
                F.collect_set(F.substring_index("change", ":", -1)).alias("_cleared")
            )
            out = out.join(cleared.withColumnRenamed("row_id", spec.key), spec.key, "left")
            out = out.withColumns(
                {c: F.when(F.array_contains(F.coalesce("_cleared", F.array()), c), F.lit(None)).otherwise(F.col(c))
                 for c in nullable}
            ).select(*df.columns)
        new_tables[table] = out
    return new_tables


def remove_orphans(tables: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove rows whose non-NULL reference names no remaining parent row, transitively.

    ``set_null`` references never remove a row. The graph is acyclic, so one pass from
    parents to children reaches the fixed point that repeated passes would. Returns the
    cleaned tables and ``(table_name, row_id)`` of every removed row.
    """
    spark = next(iter(tables.values())).sparkSession
    fks = foreign_keys(tables)
    order = topological_order(fks, list(tables))
    cleaned: dict[str, DataFrame] = {}
    removed = []
    for name in order:
        spec = TABLES[name]
        df = tables[name]
        orphans = None
        for fk in fks.get(name, []):
            if fk.on_delete == "set_null" or fk.parent not in cleaned:
                continue
            missing = rows_without_parent(df, fk.column, cleaned[fk.parent].select(fk.parent_column)).select(spec.key)
            orphans = missing if orphans is None else orphans.unionByName(missing)
        if orphans is None:
            cleaned[name] = df
            continue
        orphans = settled(orphans.distinct(), "orphans")
        cleaned[name] = df.join(orphans, spec.key, "left_anti")
        removed.append(orphans.select(F.lit(name).alias("table_name"), F.col(spec.key).alias("row_id")))
    report = _union_all(removed, spark, "table_name string, row_id bigint")
    return cleaned, report


def apply_removals(tables: Tables, removed: DataFrame) -> dict[str, DataFrame]:
    """Tables without the rows listed in ``removed`` ``(table_name, row_id)``."""
    out = {}
    for table, df in tables.items():
        key = TABLES[table].key
        gone = removed.where(F.col("table_name") == table).select(F.col("row_id").alias(key))
        out[table] = df.join(gone, key, "left_anti")
    return out
