"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from measured sizes,
# splits skewed join partitions and merges small shuffle partitions; times carry no zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a heavy key even where two joins in a row share its partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "clubhouse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate and final tables below it, so that every executor and a
    restarted driver can read them. When the setting is missing on a local-mode session
    (tests, a laptop), a private temporary folder is used; on a cluster the setting is
    required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="clubhouse-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{work_root(spark)}/clubhouse/{job}/{uuid.uuid4().hex}"


def run_concurrently(actions: Iterable[Callable[[], object]], max_workers: int = 6) -> list[object]:
    """Run independent Spark actions (for example, writes of separate tables) at once.

    One session accepts jobs from several threads; the scheduler then fills cores that a
    single small job would leave idle. Results come back in input order; the first error
    is raised.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        return [f.result() for f in [pool.submit(action) for action in actions]]
