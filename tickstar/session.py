"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tickstar job relies on: UTC wall clock for the time-zone-free
# tick times, adaptive execution for skewed commodity keys, and ANSI mode so
# bad casts surface instead of silently turning into NULLs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tickstar",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings tickstar expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Only a local-mode session without that setting gets a fresh
    folder of its own; on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor"
        )
    root = tempfile.mkdtemp(prefix="tickstar-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")



_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tickstar`` importable by Python workers of this session.

    Steps that run Python on executors (archive decompression, the implied
    volatility solver) need the package there.  When it is not installed
    site-wide, a zip of it is written below the checkpoint root (local
    file system only) and added with ``addPyFile``; on a cluster, install the
    package on the executors or pass it with ``--py-files``.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = Path(__file__).resolve().parent
    if "site-packages" in pkg.parts or "dist-packages" in pkg.parts:
        _SHIPPED.add(key)
        return
    root = checkpoint_root(spark)
    if not is_local_fs(root):
        _SHIPPED.add(key)
        return
    target = Path(local_path(root)) / f"tickstar-{key}.zip"
    if not target.exists():
        target.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(target, "w") as zf:
            for path in pkg.rglob("*.py"):
                zf.write(path, path.relative_to(pkg.parent))
    sc.addPyFile(str(target))
    _SHIPPED.add(key)
