"""Session helpers: building a session for local runs and finding the checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "lloydkit") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved fit state.

    Uses ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder) when the cluster
    names one. Only a local-mode session without one gets a fresh temporary folder, since a
    machine-local folder is not visible to the executors of a real cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lloydkit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for tables written by one job run."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    token = os.urandom(6).hex()
    return f"{base.rstrip('/')}/{name}-{token}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lloydkit`` importable in the Python workers of this SparkContext.

    The Arrow kernels are functions of this package, so executors must be able to import it.
    When it is not installed on the executors, a zip of the package is added with
    ``addPyFile`` once per SparkContext.
    """
    import shutil

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="lloydkit-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "lloydkit"), "zip", os.path.dirname(pkg_dir), "lloydkit")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
