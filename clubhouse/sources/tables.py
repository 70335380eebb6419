"""Reading and writing club tables with their declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.utils import AnalysisException

from clubhouse.schema import CLUB_TABLES, TABLES
from clubhouse.session import new_output_dir, run_concurrently


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """One table read with its declared column types.

    The declared schema is applied at the scan, so projections and filters still reach the
    Parquet reader. With ``strict`` the file's own schema (footer metadata only) must
    match the declared names and types, otherwise :class:`SchemaMismatch` is raised.
    """
    spec = TABLES[name]
    path = table_path(root, name)
    if strict:
        stored = spark.read.parquet(path).schema
        got = [(f.name, f.dataType) for f in stored.fields]
        want = [(f.name, f.dataType) for f in spec.schema.fields]
        if got != want:
            raise SchemaMismatch(f"{name}: stored {got} but declared {want}")
    return spark.read.schema(spec.schema).parquet(path)


def load_tables(
    spark: SparkSession, root: str, names: Iterable[str] = CLUB_TABLES, strict: bool = False
) -> dict[str, DataFrame]:
    """The named tables under ``root`` (one ``<name>.parquet`` each), typed."""
    return {name: read_table(spark, root, name, strict) for name in names}


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """The table with exact repeated rows counted once.

    Raw exports may deliver a row twice; two rows with the same id are then whole copies, so
    grouping on the id is exact and columns a query does not use are pruned before the
    shuffle. Text columns join the grouping key (equal within copies, so still exact):
    a hash aggregate cannot keep a text value in its buffer and would fall back to sorting.
    Tables that never repeat pass unchanged.
    """
    spec = TABLES.get(name)
    if spec is None or not spec.may_repeat:
        return df
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != spec.key]
    return df.dropDuplicates([spec.key, *texts])


def clean_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """:func:`distinct_rows` applied to every table."""
    return {name: distinct_rows(df, name) for name, df in tables.items()}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder, even an empty one).

    Defining the read lists the path on the driver; no job runs and no file is opened.
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def committed_copy(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """The finished copy of ``path``, if any, and the next free place for one.

    A write that stopped while it committed can leave finished files in a folder without
    ``_SUCCESS``. Such a folder is neither trusted nor deleted: a new copy goes to the next free
    one of ``path``, ``path-2``, ``path-3`` and so on.
    """
    stem, attempt = path.removesuffix(".parquet"), 1
    while path_exists(spark, path):
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path, path
        attempt += 1
        path = f"{stem}-{attempt}.parquet"
    return None, path


_intermediate: list[str] = []  # folders that settled() made in this process


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: later jobs read the files, which outlive any executor, instead of
    repeating the work. The files stay, as the returned table is read lazily;
    :func:`removing_intermediate_tables` removes them once the result is written.
    """
    path = new_output_dir(df.sparkSession, purpose)
    _intermediate.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removing_intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end of the block the intermediate tables that :func:`settled` wrote in it.

    Write or collect the results inside the block: a job's DataFrame may still read such tables.
    Run one block at a time in a process. After an error the tables are removed as well.
    """
    before = len(_intermediate)
    try:
        yield
    finally:
        made = _intermediate[before:]
        del _intermediate[before:]
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in made:
            path = hadoop.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def save_once(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` unless a finished copy is there already; return where it stands."""
    done, free = committed_copy(spark, path)
    if not done:
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(free)
    return free


def _marked(spark: SparkSession, root: str, mark: str, names: Iterable[str]) -> None:
    spark.createDataFrame([(name,) for name in sorted(names)], "table_name string").coalesce(1).write.parquet(f"{root}/{mark}")


def write_tables(tables: Mapping[str, DataFrame], root: str, mode: str = "errorifexists") -> None:
    """Save each table as ``<root>/<name>.parquet``; by default refuse an existing target.

    The target is refused as a whole, before anything is written. The tables are independent,
    so their writes run as concurrent jobs. ``<root>/_STARTED`` lists the tables and is written
    first, ``<root>/_COMPLETE`` last: a folder without the latter is not to be used yet. Where a
    write stopped in between, calling it again with the same tables writes those that are missing.
    A table that was cut off while its files were put in place can't be completed and is refused.
    Other values of ``mode`` are handed to Spark for each table, without marks.
    """
    if not tables:
        return
    writes = {name: table_path(root, name) for name in tables}
    if mode == "errorifexists":
        spark = next(iter(tables.values())).sparkSession
        if path_exists(spark, root):
            if path_exists(spark, f"{root}/_COMPLETE") or not path_exists(spark, f"{root}/_STARTED/_SUCCESS"):
                raise FileExistsError(f"{root} exists; choose a new folder")
            if {r["table_name"] for r in spark.read.parquet(f"{root}/_STARTED").collect()} != set(tables):
                raise FileExistsError(f"{root} was started with other tables; choose a new folder")
            writes = {name: path for name, path in writes.items() if not path_exists(spark, f"{path}/_SUCCESS")}
            cut_off = [p for p in writes.values() if path_exists(spark, p) and spark.read.format("binaryFile").load(p).inputFiles()]
            if cut_off:
                raise FileExistsError(f"{cut_off} hold parts of a table; choose a new folder")
        else:
            _marked(spark, root, "_STARTED", tables)
    # What is left of a stopped write holds no rows, so appending to it gives the whole table.
    how = "append" if mode == "errorifexists" else mode
    run_concurrently((lambda df=tables[name], path=path: df.write.mode(how).parquet(path)) for name, path in writes.items())
    if mode == "errorifexists":
        _marked(spark, root, "_COMPLETE", tables)


def compare_copy(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Per table: rows read back from ``root`` and whether they equal the input as a multiset.

    Input rows count +1 and copy rows -1, grouped on all columns: the copy is exact when
    every group sums to zero, so a lost, doubled or altered row shows. All tables are
    checked in one job, each as one aggregation.
    """
    parts = []
    for name, df in tables.items():
        back = read_table(spark, root, name, strict=True)
        cols = df.columns
        tagged = df.select(*cols, F.lit(1).alias("_side")).unionByName(back.select(*cols, F.lit(-1).alias("_side")))
        groups = tagged.groupBy(*cols).agg(
            F.sum("_side").alias("_balance"), F.sum(F.when(F.col("_side") < 0, 1).otherwise(0)).alias("_copied")
        )
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_copied"), F.lit(0)).cast("long").alias("rows_written"),
                F.coalesce(F.max(F.abs("_balance")), F.lit(0)).alias("_worst"),
            ).select(F.lit(name).alias("table_name"), "rows_written", (F.col("_worst") == 0).alias("matches"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'sports' AS table_name, COUNT(*) AS row_count FROM sports
UNION ALL SELECT 'rooms', COUNT(*) FROM rooms
UNION ALL SELECT 'memberships', COUNT(*) FROM memberships
UNION ALL SELECT 'classes', COUNT(*) FROM classes
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'loyalty_points', COUNT(*) FROM loyalty_points
UNION ALL SELECT 'user_memberships', COUNT(*) FROM user_memberships
UNION ALL SELECT 'payments', COUNT(*) FROM payments
UNION ALL SELECT 'schedules', COUNT(*) FROM schedules
UNION ALL SELECT 'bookings', COUNT(*) FROM bookings
UNION ALL SELECT 'attendance_logs', COUNT(*) FROM attendance_logs
UNION ALL SELECT 'reviews', COUNT(*) FROM reviews
"""


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` of every table, all rows counted as stored."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
