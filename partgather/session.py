"""Session and scratch-space helpers.

Jobs that write tables keep them under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster must name a shared folder.
Only a local-mode session without that setting gets a private temporary
folder, so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    app: str = "partgather", cores: str = "*", shuffle_partitions: int = 8, memory: str = "16g"
) -> SparkSession:
    """A local-mode session with the settings the jobs assume (UI off, AQE on,
    UTC). In local mode every task runs inside the driver JVM, so its heap is
    the memory of the whole "cluster"."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the context).
    When neither is set and the session runs in local mode, a fresh temporary
    folder is created and registered; on a cluster this is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table-writing jobs")
    path = tempfile.mkdtemp(prefix="partgather-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Jobs that run Python inside tasks (pandas folds, streaming state) send
    functions that refer to this package; workers import it by name. In local
    mode the package is zipped once per application and added with
    ``addPyFile``, so the workers find it wherever the driver was started. On
    a cluster the package is deployed with the job (``spark-submit
    --py-files`` or an installed wheel), and nothing is written here.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="partgather-pyfiles-"), "partgather.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
