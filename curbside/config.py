"""Where jobs keep the tables they write.

Jobs that land, clean or model data write real tables. They put them under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``), so every executor can read them and lineage is
cut at each written layer. Each run takes its own sub-folder, so concurrent or
repeated runs never clash. With an explicit ``lake_dir`` a job keeps its tables in one
lasting place there, and the next run replaces their contents.
"""

from __future__ import annotations

import os
import site
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.curbside.lake.dir"
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once, unless they find it by themselves."""
    context = spark.sparkContext
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    known = [*os.environ.get("PYTHONPATH", "").split(os.pathsep), *site.getsitepackages()]
    if context.applicationId in _shipped_to or root in known:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="curbside-package-"), "curbside.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, root))
    context.addPyFile(archive)
    _shipped_to.add(context.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder.

    On a cluster the session must name one (``spark.checkpoint.dir`` or
    ``spark.curbside.lake.dir``). In local mode, where driver and executors share
    one machine, a fresh temporary folder is made and set as the checkpoint
    folder when none is named.
    """
    path = spark.conf.get(LAKE_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="curbside-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or spark.curbside.lake.dir) on the session"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder (the shared one)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/curbside/{job}-{uuid.uuid4().hex[:12]}"


def tables_dir(spark: SparkSession, job: str, lake_dir: str | None) -> str:
    """Where ``job`` keeps its tables: always the same folder of ``lake_dir``, or a fresh one without it."""
    return f"{lake_dir.rstrip('/')}/{job}" if lake_dir else new_run_dir(spark, job)


def feed_path(data_dir: str, name: str) -> str:
    """Path of a landed feed table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
