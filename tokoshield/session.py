"""Session helpers shared by every job.

All timestamps in the data model are UTC instants, so jobs pin the session
time zone to UTC before deriving dates or hours. Work folders (checkpoints,
staging tables, job outputs) live under the shared folder that the cluster
names in ``spark.checkpoint.dir``; only a local session without that setting
gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tokoshield", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours are UTC by definition."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh folder, which is then also set
    as its checkpoint folder; a cluster session without one is an error,
    because machine-local folders do not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no context
            configured = None
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    local = tempfile.mkdtemp(prefix="tokoshield-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    folder = shared_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tokoshield/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tokoshield`` importable in Python workers of a local session.

    Jobs with pandas functions (``applyInPandas``, ``mapInPandas``) run code
    from this package on the workers. A cluster deployment passes the package
    with ``--py-files`` or installs it; a local session started from anywhere
    gets a zip of the package added to its context once.
    """
    import importlib.util
    import os
    import zipfile

    try:
        sc = spark.sparkContext
    except Exception:   # Spark Connect: no context; ship through artifacts
        sc = None
    token = id(sc) if sc is not None else id(spark)
    if token in _SHIPPED:
        return
    if sc is not None and not spark.conf.get("spark.master", "").startswith("local"):
        _SHIPPED.add(token)
        return
    package_dir = os.path.dirname(importlib.util.find_spec("tokoshield").origin)
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tokoshield-py-"), "tokoshield.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    if sc is not None:
        sc.addPyFile(archive)
    else:
        spark.addArtifacts(archive, pyfile=True)
    _SHIPPED.add(token)
