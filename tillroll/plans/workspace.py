"""Where a job keeps its own intermediate and output folders.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; a job only reads that setting. Where it is unset
(a local session, as in tests) a fresh folder is created for the session and
registered as its checkpoint folder, so later jobs of the same session share
it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(folder)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return str(current.get()).rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable in the executors' Python workers by
    zipping it into the shared folder and adding the zip to the session
    (once per session and package). Needed where a task runs functions of the
    package, e.g. in ``mapInPandas``, when it is not installed on the
    cluster."""
    import os
    import zipfile

    key = (spark.sparkContext.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    root, name = os.path.split(os.path.abspath(package_dir))
    folder = shared_folder(spark)
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    if not os.path.isdir(folder):
        folder = tempfile.mkdtemp(prefix="run-")
    target = os.path.join(folder, f"{name}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(os.path.join(root, name)):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
