"""Session construction and shared storage locations.

Jobs never assume a machine-local scratch folder: lineage cuts and job state live under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent *and* the
session runs in local mode (tests, a laptop) do we create a private folder for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job benefits from: adaptive execution re-plans joins and shuffle sizes at run
#: time, splits skewed join partitions and coalesces small shuffle outputs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


#: Target bytes of input or shuffle data per task: large enough to amortise task start-up, small
#: enough that a task's sort and aggregation buffers fit in executor memory without heavy spilling.
TASK_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, cores: int, task_bytes: int = TASK_BYTES) -> dict[str, str]:
    """Partitioning settings for a job reading about ``input_bytes`` on ``cores`` task slots.

    Scans are cut into ``task_bytes`` splits.  Shuffles start with one partition per
    ``task_bytes`` of input (at least two waves of tasks) and adaptive execution coalesces them
    towards half that size once the real shuffle sizes are known, since pre-aggregation usually
    shrinks the data well below the input.
    """
    partitions = max(2 * cores, -(-input_bytes // task_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(task_bytes),
    }


def build_session(app_name: str = "likelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the adaptive-execution defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When neither is set
    and the session is local, a fresh private folder is created and registered; on a cluster an
    unset value is an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="likelens-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's durable state under the checkpoint root.

    Passing the same ``run_id`` again returns the same folder, which is how a stopped job
    resumes; leaving it out starts a fresh run.
    """
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/likelens/{job}/{run}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own under the checkpoint root and read it back.

    For results used several times.  Unlike a checkpoint, the files are compressed columns whose
    size Spark knows when it plans the joins that follow.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
