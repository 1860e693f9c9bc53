"""Session construction and shared working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "questionnaire_spark",
                  target_partition_bytes: int = 64 * 1024 * 1024) -> SparkSession:
    """A session tuned for the library's jobs.

    AQE stays on so joins against small dimension tables become broadcasts
    only after their runtime size is measured, skewed join partitions are
    split, and shuffle partitions are coalesced to the data actually produced.
    For a large landing, give ``shuffle_partitions`` about input bytes divided
    by ``target_partition_bytes``: AQE starts from that many and coalesces
    down towards partitions of the target size, so no shuffle partition has
    to hold more than an executor can sort in memory.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_partition_bytes))
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is only read here.
    Only a local-mode session without the setting (tests, a laptop) gets a
    fresh folder of its own, which is then recorded in the session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or None
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder for this cluster")
        current = sc.getCheckpointDir()
        if current:
            # a local session already given a folder earlier in this process
            return os.path.dirname(current.rstrip("/")) if _is_rdd_subdir(current) else current
        root = tempfile.mkdtemp(prefix="questionnaire-spark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _is_rdd_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random uuid folder to the given root
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    return len(tail) == 36 and tail.count("-") == 4


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path
