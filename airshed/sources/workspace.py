"""Where jobs write: a folder under the session's ``spark.checkpoint.dir``.

On a cluster that setting names a shared folder every executor can reach, so
written tables and streaming checkpoints survive the loss of any executor. A
local session without it (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only if unset.

    Also makes sure ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    d = spark.conf.get(_CONF, None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        d = tempfile.mkdtemp(prefix="airshed-")
        spark.conf.set(_CONF, d)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; nothing else writes there."""
    return f"{shared_dir(spark)}/airshed/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"
