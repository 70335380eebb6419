"""Streaming jobs: stopped and restarted between arrivals, the results equal batch counts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from clubhouse.functions.columns import hour_start
from tests.brute import rows


def _arrivals(data_dir, table, folder, parts):
    """Split a table into ``parts`` files in stored order; each file is one arrival."""
    data = pq.read_table(os.path.join(data_dir, "odd", f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = data.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, chunk))
    return files


def _deliver(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def test_hour_start_stays_zone_free(spark):
    df = spark.createDataFrame([("2024-03-10 02:59:59",)], "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS t")
    row = df.select(hour_start("t").alias("h")).first()
    assert str(row["h"]) == "2024-03-10 02:00:00"
    assert dict(df.select(hour_start("t").alias("h")).dtypes)["h"] == "timestamp_ntz"
