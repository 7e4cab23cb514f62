"""Session settings the jobs rely on: shared folders for checkpoints and tables."""

from __future__ import annotations

import gc
import logging
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

WAREHOUSE_CONF = "starmart.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the session names none (a local run), a private folder is created and registered,
    so that reliable checkpoints still work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layered warehouse: starmart.warehouse.dir, else Spark's warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """df written once to the shared checkpoint folder, for plans that read it more than once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of plans that nothing refers to any more.

    Spark finds out which these are when the driver's memory is next collected; between many short jobs that may
    not happen for long, and their files add up on the executors' disks.
    """
    gc.collect()  # Python's own references to plans go first
    spark.sparkContext._jvm.System.gc()


def run_together(spark: SparkSession, jobs: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Runs independent jobs at the same time and returns their results by name.

    The last tasks of one job then leave no executor idle that another could use. If a job fails, its error is raised
    after the others have ended.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
    return {name: job.result() for name, job in running.items()}
