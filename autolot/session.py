"""Session helpers: a local session for tools and tests, and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "autolot", cores: str = "*", shuffle_partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """A local session tuned for small runs: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When it is unset and Spark runs in local mode, a folder is made and set;
    on a cluster an unset folder is an error, because machine-local folders
    are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running autolot jobs")
    current = tempfile.mkdtemp(prefix="autolot-ckpt-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's outputs, beside the checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, "autolot-work", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def ship_with_tasks(*modules) -> None:
    """Send these modules' functions to Python workers by value.

    Functions run inside tasks (mapInArrow, applyInPandas) are otherwise
    pickled by reference and need the package installed on every executor.
    """
    from pyspark import cloudpickle

    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass
