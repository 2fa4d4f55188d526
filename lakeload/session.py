"""Session helpers: where jobs keep their work files.

Jobs that write (snapshots, checkpoints, streaming state) need a folder that
every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``.  Only a local session without that setting, as in
tests, gets a private folder created here.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads the session's checkpoint folder (``spark.checkpoint.dir`` or the
    one already set on the SparkContext).  A local session with neither gets
    a fresh folder; any other session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="lakeload-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder.

    The same job over the same inputs reuses its folder, so a rerun replaces
    its own snapshot instead of piling up copies.
    """
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:10]
    return f"{work_root(spark)}/jobs/{tag}/{job}"


def database_name(job: str, data_dir: str) -> str:
    """A catalog database name unique to one job over one input folder."""
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:10]
    return re.sub(r"[^a-z0-9_]", "_", f"lake_{job}_{tag}".lower())
