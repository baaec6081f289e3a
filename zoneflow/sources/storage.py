"""Where jobs put the tables they write when the caller names no folder.

Jobs write their outputs (and cut lineage) under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. On a cluster that setting must
name a shared filesystem; only a local-mode session without one gets a fresh
temporary folder, because there every task runs on this machine.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("zoneflow")


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs only."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for zoneflow jobs on a cluster")
        base = tempfile.mkdtemp(prefix="zoneflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's output of ``name`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/zoneflow/{name}-{uuid.uuid4().hex[:12]}"
