"""Where jobs put their staged tables, published tables and stream checkpoints.

Everything a job writes goes under the shared folder that the cluster names in
`spark.checkpoint.dir`, so any executor can read it back and a lost executor never takes data with
it. Each run gets a folder of its own, so one run never touches another run's files.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder.

    On a local session without one, a fresh folder is made and registered as the checkpoint folder,
    which is what tests do. A cluster session must name its own shared folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="refinery-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a shared folder to write to, and return it."""
    root = shared_root(spark)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique to this call."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/refinery-runs/{job}-{stamp}-{uuid.uuid4().hex[:10]}"


def new_version(folder: str) -> str:
    """A new version folder below an output folder.

    Replacing a folder's rows means adding a version: readers take the newest complete one, so a write
    that stops halfway changes nothing for them, and no files of an earlier run are deleted.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{folder.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:6]}"


def latest_version(spark: SparkSession, folder: str) -> str:
    """The newest version below an output folder whose write was completed."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/v-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"{folder} holds no complete version")
    return max(str(status.getPath().getParent()) for status in found)
