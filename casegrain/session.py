"""Session helpers: a tuned local session and the shared working folder of a job.

Jobs that cut lineage or write stage outputs use the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh folder of
its own, made once per session.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OUTPUT_CONF = "spark.casegrain.outputDir"


def build_session(master: str = "local[*]", app_name: str = "casegrain",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with AQE on, the UI off and UTC time, sized for local runs."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh one is made only for local sessions without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        configured = tempfile.mkdtemp(prefix="casegrain-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).removeprefix("file:")


def output_root(spark: SparkSession) -> str:
    """Root folder for stage outputs: ``spark.casegrain.outputDir``, else under the checkpoint folder."""
    root = spark.conf.get(_OUTPUT_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "outputs")
        spark.conf.set(_OUTPUT_CONF, root)
    return root


def output_path(spark: SparkSession, name: str) -> str:
    """Path of one named stage output below :func:`output_root`."""
    return os.path.join(output_root(spark), name)


def run_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's output ``name``, so a later run never replaces it."""
    return output_path(spark, f"{name}/run-{uuid.uuid4().hex[:12]}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path no earlier run used, for intermediate tables that cut lineage."""
    return os.path.join(checkpoint_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


_DELETING = {"lock": threading.Lock(), "blocks": 0, "before": None}


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes the shuffle files of each query as soon as it has ended.

    Blocks of several threads may overlap; the last one to end restores the setting.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _DELETING["lock"]:
        if not _DELETING["blocks"]:
            _DELETING["before"] = spark.conf.get(name, None)
            spark.conf.set(name, "true")
        _DELETING["blocks"] += 1
    try:
        yield
    finally:
        with _DELETING["lock"]:
            _DELETING["blocks"] -= 1
            if not _DELETING["blocks"]:
                before = _DELETING["before"]
                spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application, whichever thread asks first)."""
    with _SHIPPING:
        _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package unless this application has it.

    Pandas UDFs run in worker processes; where the package is not installed on every node,
    it is zipped in memory, written to the shared checkpoint folder through the Hadoop file
    system (so any scheme works), and added with ``addPyFile``.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    target = os.path.join(checkpoint_dir(spark), "pyfiles", app, "casegrain.zip")
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(str(fs.makeQualified(hpath).toString()))
    _SHIPPED.add(app)
