"""Session helpers: shared work folders and run identity."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here so they survive the loss of
    an executor. Raises when the setting is missing, because a machine-local
    folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/starloom/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_time() -> dt.datetime:
    """The run time stamped on warehouse rows: fixed once per run on the driver."""
    return dt.datetime.now().replace(microsecond=0)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by the Python data sources).

    On a cluster the package normally arrives with ``--py-files``; this adds
    it once per session otherwise.
    """
    import os
    import tempfile
    import zipfile

    key = "starloom.shipped"
    if spark.conf.get(key, "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="starloom-pyfiles-")
    target = os.path.join(folder, "starloom.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(key, "true")
