"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # account maps, file headers and fund lists stay broadcast up to this size
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "allocstar", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder the cluster names; create a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` points at shared storage and is used
    as is. Only a session without that setting (a laptop or a unit test) gets a
    fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="allocstar-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _base_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/allocstar"


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder under the shared checkpoint location for tables that a job writes.

    Each folder of input tables has its own, and a rerun over the same tables
    replaces what the earlier run wrote.
    """
    name = os.path.basename(tables_dir.rstrip("/"))
    table_set = f"{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
    return "/".join([_base_dir(spark), table_set, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work folder (for one run's snapshots)."""
    return "/".join([_base_dir(spark), *parts, uuid.uuid4().hex])


def path_join(*parts: str) -> str:
    return os.path.join(*parts)
