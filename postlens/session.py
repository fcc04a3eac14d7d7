"""Session settings the jobs rely on: UTC time and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; post days are UTC calendar days."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running on a cluster")
        root = tempfile.mkdtemp(prefix="postlens-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/postlens/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder (set up on first use).

    Used where a plan is reused several times or grows round after round:
    the data is written once, and a lost executor recomputes only from the
    checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
