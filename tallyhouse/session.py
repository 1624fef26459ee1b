"""Session helpers: building a session for the command line and finding shared storage.

Jobs that need scratch or output space use the folder the cluster names as
its checkpoint directory (``spark.checkpoint.dir``), which every executor
can reach. Where none is named they use the session's warehouse, which is
shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SCALE_DEFAULTS = {
    # Adaptive execution re-plans joins and shuffles from runtime sizes:
    # coalesces small partitions and splits skewed join partitions such as
    # the guest-checkout customer.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Dynamic overwrite replaces only the partitions a write produces.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "tallyhouse", master: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_DEFAULTS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a folder of the warehouse when there is none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tallyhouse/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` into the shared folder and return the checkpointed frame.

    Used where one intermediate result feeds several branches of a plan, so
    the expensive work above it runs once and its lineage is cut.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
