"""Session settings and the shared working folder.

Jobs that write intermediate output (published layers, stream checkpoints)
put it under the folder the cluster names in ``spark.checkpoint.dir``, which
must be shared storage (HDFS, S3, ...), never a machine-local path.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings that suit this workload: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions such as the shared id that carries a large share of results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Streaming state on disk, without reserving megabytes for each of many small partitions.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "podiumkit", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Jobs started inside run with these session settings; the former ones are restored after."""
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disk_backed_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streaming queries started inside keep their state on disk; the session's settings are restored after."""
    return settings(spark, DISK_STATE_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint()`` write under the shared folder and returns that folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/podiumkit/{job}/{uuid.uuid4().hex}"


def layers_root(spark: SparkSession, data_dir: str) -> str:
    """The stable root of the layers published from one data folder.

    Every run from the same folder writes to the same root, so a rerun
    replaces the earlier output of each table it publishes.
    """
    name = re.sub(r"[^A-Za-z0-9._-]+", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/podiumkit/layers/{name}-{digest}"
