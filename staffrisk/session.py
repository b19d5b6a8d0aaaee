"""Session settings and shared scratch space.

Jobs never pick a machine-local folder: anything they must materialise (lineage
cuts, model folders, result tables) goes below the folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are written for; a cluster sets them at submit time
# (``builder.config(k, v)`` for each, or ``--conf`` on spark-submit).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a folder local to one machine would be lost
    with that executor, so the library never invents one.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/staffrisk/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table below the checkpoint root and read it back.

    Cuts the lineage in one computation (an eager ``checkpoint`` runs the plan
    once to count and again to save), survives the loss of executors, and later
    reads prune columns and push filters into the stored files.
    """
    path = scratch_path(df.sparkSession, name)
    _INTERMEDIATE.append(path)
    return store(df, path)


def store(df, path: str):
    """Write ``df`` to a new folder and return the stored table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Folders that ``materialize`` wrote in this process and that still exist.
_INTERMEDIATE: list[str] = []


def intermediate_tables() -> int:
    """How many tables ``materialize`` has written in this process that still exist."""
    return len(_INTERMEDIATE)


def drop_intermediate_tables(spark: SparkSession, since: int = 0) -> int:
    """Delete the tables that ``materialize`` wrote in this process; returns their number.

    Call it once the results of the jobs run so far are written: frames that they
    returned may read these tables. Saved models and result tables stay. ``since`` keeps
    as many of the first tables, see ``intermediate_tables``.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dropped = 0
    while len(_INTERMEDIATE) > since:
        path = hadoop(_INTERMEDIATE.pop())
        dropped += bool(path.getFileSystem(conf).delete(path, True))
    return dropped


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Sends a zip of its modules once per Spark application, so jobs with Python
    functions run on clusters where nothing was installed beforehand.
    """
    context = spark.sparkContext
    if getattr(context, "_staffrisk_shipped", None):
        return
    home = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="staffrisk-")
    path = os.path.join(folder.name, "staffrisk.zip")
    with zipfile.ZipFile(path, "w") as z:
        for at, _, names in os.walk(home):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(at, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(home)))
    context.addPyFile(path)
    context._staffrisk_shipped = folder  # removed with the application
