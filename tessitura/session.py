"""Session helpers: where shared scratch output and checkpoints go."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a file system every executor can reach, so the
    setting is required there.  Only a local session without the setting gets a
    fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tessitura-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run's output."""
    return f"{shared_root(spark)}/tessitura/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared root."""
    shared_root(spark)


def materialize(df):
    """Checkpoint a small intermediate that several jobs read, cutting its lineage.

    The checkpoint lands in the shared folder, so a lost executor does not
    force the scan and shuffle that produced it to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
