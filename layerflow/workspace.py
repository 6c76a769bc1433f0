"""Where jobs keep their tables, checkpoints and landing folders.

Jobs work under the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor sees the same files and a lost executor loses nothing.  Only a
local session that names no such folder (as in tests) gets a scratch folder; on a
cluster a missing setting is an error, because a machine-local folder would be
invisible to the other machines.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="layerflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, named after what it holds."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# Spark then deletes the shuffle files of a finished write.  Otherwise they stay until the driver happens to collect garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Writes made within leave no shuffle files behind.  For results that are read back from files, so that
    no later stage needs the shuffles again."""
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)


class SavedTable:
    """A DataFrame written once as Parquet in the shared folder, which cuts its
    lineage: later stages reread files instead of recomputing, also after executors
    are lost.  ``df`` reads it back; ``discard`` deletes the files that this object
    wrote, once nothing reads them any more."""

    def __init__(self, df: DataFrame, purpose: str):
        self._spark = df.sparkSession
        self.path = new_run_folder(self._spark, purpose)
        with released_shuffles(self._spark):
            df.write.option("compression", "zstd").parquet(self.path)
        self.df = self._spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    return SavedTable(df, purpose).df


def ship_library(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (for grouped pandas
    functions) by adding a zip of it to the session, once per Spark context."""
    import os
    import shutil

    import layerflow

    sc = spark.sparkContext
    if getattr(sc, "_layerflow_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(layerflow.__file__))
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='layerflow-lib-')}/layerflow", "zip", os.path.dirname(pkg_dir), "layerflow"
    )
    sc.addPyFile(archive)
    sc._layerflow_shipped = True
