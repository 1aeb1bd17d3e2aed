"""Spark session and shared storage locations.

Every table that a job writes (CORE and MART tables, load ledgers, stream
checkpoints) lives under the folder that the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so written
tables and checkpoints survive the loss of any executor. A job never picks a
machine-local folder on a cluster: without the setting it refuses to run,
except in local mode where a fresh scratch folder is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "talentlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Range partitions used to number surrogate keys (defaults to the shuffle partitions).
KEY_PARTITIONS_CONF = "talentlake.keys.partitions"


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 ** 2) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Scans are split into ``partition_bytes`` pieces; shuffles start with
    enough partitions for pieces of that size (at least three waves of the
    cores) and adaptive execution coalesces small ones, splits skewed ones and
    broadcasts join sides whose measured size is below the threshold. Key
    numbering uses the same partition count for its range partitioning.
    """
    partitions = max(3 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 ** 2),
        KEY_PARTITIONS_CONF: str(partitions),
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh scratch folder is created and set as
    the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="talentlake-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/talentlake/{job}/{uuid.uuid4().hex}"
