"""Where the library writes: a shared folder named by the session's `spark.checkpoint.dir`.

Jobs that publish tables (snapshots, warehouse builds, stream state) write
under that folder, in a new sub-folder per run, so every executor can read
what another wrote and a lost executor's work can be recomputed. Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="silbato-")
    spark.conf.set(_CONF, root)
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with another run."""
    return os.path.join(shared_root(spark), "silbato", f"{name}-{uuid.uuid4().hex}")


def state_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The lasting folder of a job that resumes where it stopped, one for each folder of tables."""
    return os.path.join(shared_root(spark), "silbato", f"{name}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}")


def new_version() -> str:
    """A folder name that sorts after those of earlier calls."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def complete_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each table written in full under `folder`, which has a folder for each run; the last run wins."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "*", "_SUCCESS"))
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    paths = sorted(f.getPath().getParent().toString() for f in files.globStatus(pattern) or [])
    return {os.path.basename(p): p for p in paths}


def path_status(spark: SparkSession, path: str) -> str | None:
    """`folder`, `file` or None for a path that does not exist; storage faults are raised."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(jvm_path):
        return None
    return "folder" if files.getFileStatus(jvm_path).isDirectory() else "file"
