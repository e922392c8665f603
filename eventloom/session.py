"""Session settings every job relies on, and the shared work folder.

Jobs receive a session they did not build, so each entry point calls
``prepare_session`` to pin the settings its semantics depend on:

* UTC session time zone: event times are epoch values and dates are UTC dates.
* duplicate JSON keys keep their last value, as a document parser would.
* map construction keeps the last value of a repeated key (flattened paths).
* adaptive execution with skew-join splitting: one user may hold a large
  share of all events.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


_SHIPPED: set[str] = set()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need and make the package importable
    on executors; returns the same session."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Add this package to the session's Python files, once per application.

    Jobs that unpack archives and CSV files run package code inside tasks; this is
    the ``--py-files`` step done from the session, for deployments that have not
    installed the package on the executors.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="eventloom-pkg-"), "eventloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("eventloom", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep stream progress or write intermediate tables put
    them here. The setting must point at storage every executor can reach.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running "
            "jobs that write tables or checkpoints"
        )
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint dir for one run of one job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/eventloom/{name}-{uuid.uuid4().hex[:12]}"
