"""Small helpers shared by the corpus operators: reading tables, gapless numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Numbering splits every group into this many slices, each sorted by one task.
_SLICES = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(table: DataFrame, group: Sequence[str], order: Sequence[str], number: str) -> DataFrame:
    """``table`` with a gapless ``number`` from 0 inside every ``group``.

    A group may hold most of the table: it is cut into hash slices of ``order``, each slice is
    numbered by its own task, and the sizes of the slices before it are added. Rows equal in
    all ``order`` columns take neighbouring numbers in either order. ``table`` is read twice,
    so pass a settled one where it is costly.
    """
    sliced = table.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(_SLICES)))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, "_slice"]
    starts = (
        sliced.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        sliced.withColumn("_within", within)
        .join(starts, keys)
        .withColumn(number, F.col("_start") + F.col("_within"))
        .drop("_slice", "_start", "_within")
    )


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]
