"""Session defaults and the shared folder for written tables.

Jobs that write tables (loads, exports, streaming upserts) place them under
the folder named by ``spark.checkpoint.dir``: on a cluster that is shared,
fault-tolerant storage, so written tables and checkpoints survive the loss of
any executor. The folder is read from the session and never invented here.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on; applied by ``build_session`` and recommended on clusters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cytolake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session.

    Only a single-machine (``local``) session without the setting gets a
    fresh folder of its own; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for written tables and checkpoints"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cytolake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder as the RDD checkpoint folder if the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_dir(spark), "checkpoints"))


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a written table under the shared folder."""
    return posixpath.join(shared_dir(spark), "cytolake", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared folder, unique to one run."""
    return table_path(spark, *parts, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used before a table is rewritten from its own contents, and for inputs
    that iterative model fitting scans many times.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` written once to a Parquet table of its own and read from there, for wide rows that several steps read.

    A table takes a fraction of the space of a checkpoint, which keeps whole uncompressed rows.
    """
    path = run_path(df.sparkSession, "copies")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
