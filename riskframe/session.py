"""Session helpers: shared work folders and a session for local runs."""
from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, phase outputs and stream state below it, so that a lost
    executor or a restarted driver finds them again. When the session names no
    checkpoint folder, a folder below the SQL warehouse is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # The warehouse folder is shared storage on a cluster as well.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/riskframe-work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`work_root`, unique to this call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "riskframe", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A ``local[cores]`` session with the settings the jobs assume (UTC, AQE, no UI).

    ``checkpoint_dir`` is used only when the session does not name one already.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("RISKFRAME_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
