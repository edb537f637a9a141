"""Where jobs keep what they write: stored tables, models, stream checkpoints.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it after another is lost.
Only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None)
    sc = spark.sparkContext
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="supplyscope-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared root, e.g. ``shared_path(spark, "models", "risk")``."""
    return "/".join([shared_root(spark), "supplyscope", *parts])
