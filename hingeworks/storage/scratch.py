"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hingeworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, grouped by application so that a retention policy can expire it."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/hingeworks-{app_id}/{purpose}-{uuid4().hex[:12]}"


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
