"""Session helpers: shared work folders and lineage cuts.

Jobs that write intermediate or output tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  On a local master with no
folder configured, a fresh temporary folder is used so that tests and
single-machine runs work; on a real cluster the setting is required, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIR_KEY = "clinseg.localCheckpointFallback"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "clinseg writes its work tables and lineage cuts there"
        )
    folder = tempfile.mkdtemp(prefix="clinseg-checkpoint-")
    sc.setCheckpointDir(folder)
    spark.conf.set(_LOCAL_DIR_KEY, folder)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/clinseg-work/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder.

    Iterative jobs (k-means) and multi-step writes use this so that a lost
    executor recomputes from the checkpoint, not from the start of the job.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def now_ts() -> _dt.datetime:
    """Current UTC time without zone, truncated to microseconds (timestamp_ntz)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
