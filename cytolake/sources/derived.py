"""Derived tables and fitted models, kept under the shared folder and keyed by what they were made from.

A derived table (for example the current sheet rows) is written once and
read by every later job while its inputs are unchanged. The key is a hash of
the input files' paths, sizes and modification times as reported by the
Hadoop file system, so a new or rewritten input file yields a new table, and
of a version: the parameters and the edition of the method. Tables and models
are written to a temporary folder and renamed into place, so a reader never
sees a partly written one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cytolake.session import table_path


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of every file under ``paths``: name, length and modification time."""
    jvm, conf = _hadoop(spark)
    digest = hashlib.sha256()
    for p in sorted(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:32]


def stored_once(spark: SparkSession, kind: str, name: str, inputs: list[str], version: str, write: Callable[[str], None]) -> str:
    """Path of something written once for ``inputs`` and ``version``; ``write`` makes it if it isn't there."""
    jvm, conf = _hadoop(spark)
    key = hashlib.sha256(f"{fingerprint(spark, inputs)} {version}".encode()).hexdigest()[:32]
    target = table_path(spark, kind, name, key)
    tpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = tpath.getFileSystem(conf)
    if not fs.exists(tpath):
        staging = f"{target}.staging-{uuid.uuid4().hex}"
        write(staging)
        fs.mkdirs(tpath.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), tpath):
            # Another job published the same first; its content is identical.
            fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return target


def cached_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame], version: str = "1") -> DataFrame:
    """The derived table ``name`` for ``inputs`` and ``version``: read it if present, else build, write and read it."""
    return spark.read.parquet(stored_once(spark, "derived", name, inputs, version, lambda path: build().write.parquet(path)))


def stored_model(spark: SparkSession, name: str, inputs: list[str], fit: Callable[[], PipelineModel], version: str = "1") -> PipelineModel:
    """The fitted model ``name`` for ``inputs`` and ``version``: load it if it was saved, else fit, save and load it."""
    return PipelineModel.load(stored_once(spark, "models", name, inputs, version, lambda path: fit().write().save(path)))
