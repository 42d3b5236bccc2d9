"""Session-level helpers: where jobs that write tables put their output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    This is `spark.checkpoint.dir` when the cluster names one; otherwise the
    SQL warehouse folder. On a cluster, a warehouse on the local disk is refused,
    since executors could not read it. The result is also registered as the
    checkpoint folder so `DataFrame.checkpoint` works.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"{warehouse.rstrip('/')}/_fleetcare_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a writing job."""
    return f"{shared_dir(spark)}/fleetcare/{purpose}/{uuid.uuid4().hex}"
