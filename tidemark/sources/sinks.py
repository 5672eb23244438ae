"""Durable outputs: staged log, ledger, quarantine and replica table versions.

Plain Parquet cannot update in place, so every replica is published as a new
version folder and a small JSON pointer names the current one. Staged-log
writes overwrite whole ``(source, batch_id)`` partitions, so a retried batch
replaces itself instead of adding copies.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_dir


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "tidemark-work", f"{name}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_staged(df: DataFrame, path: str) -> None:
    """Write staged-log rows, replacing exactly the ``(source, batch_id)``
    partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "batch_id")
        .parquet(path)
    )


def new_version_id() -> str:
    """Sortable, unique version id: milliseconds then a random suffix."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"


def add_pointer(spark: SparkSession, root: str, doc: dict) -> dict:
    """Make ``doc`` the current version of ``root`` (newest pointer wins)."""
    name = new_version_id() + ".json"
    _fs_write(spark, os.path.join(root, "_pointers", name), json.dumps(doc, sort_keys=True))
    return doc


def publish_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], meta: dict) -> dict:
    """Write each table to a new version folder under ``root``, then add a
    pointer naming it. Readers take the newest pointer, so a crash before the
    pointer leaves the previous version current. Nothing is overwritten."""
    version = new_version_id()
    paths = {}
    for name, df in tables.items():
        p = os.path.join(root, name, version)
        df.write.mode("errorifexists").parquet(p)
        paths[name] = p
    return add_pointer(spark, root, {"version": version, "tables": paths, **meta})


def read_pointer(spark: SparkSession, root: str) -> dict | None:
    """The newest published version under ``root``, or None."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_pointers"))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(folder) if st.getPath().getName().endswith(".json")
    )
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_pointers", names[-1])))
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(data)


def _fs_write(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file through the Hadoop file system; fails if it exists."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
