"""Session construction and the shared folder jobs write into.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), each run in a
fresh sub-folder, so a reader of an older output never sees a half-written
one.  Nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "pulsesync",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SCALE_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs, as named by the session.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) comes
    first; without it, a sub-folder of the session's warehouse
    (``spark.sql.warehouse.dir``), unless a cluster has that on local disks.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        on_one_machine = spark.sparkContext.master.split("[")[0] == "local"
        if warehouse and (on_one_machine or ("://" in warehouse and not warehouse.startswith("file:"))):
            path = f"{warehouse.rstrip('/')}/_pulsesync_shared"
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint()`` use the shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def ship_by_value(*modules) -> None:
    """Pickle the given modules' functions and classes by value.

    Code that runs inside Python tasks (``mapInPandas`` callbacks, senders)
    then reaches the executors with the task itself, so the package does not
    have to be installed on every worker.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pulsesync/{job}/{uuid.uuid4().hex}"
