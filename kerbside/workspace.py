"""Scratch, checkpoint and default output locations for jobs."""

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder, which all executors can access and which survives executor loss.

    It may be unset only in local mode, where it defaults to a folder in the warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = f"{spark.conf.get(WAREHOUSE_SETTING)}/kerbside-checkpoints"
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for scratch files."""
    return f"{get_shared_folder(spark)}/kerbside-{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if given, or else a new path in the warehouse.

    Output is kept separate from scratch files, which may be left to expire.
    """
    if output_folder:
        return output_folder.rstrip("/")
    warehouse = spark.conf.get(WAREHOUSE_SETTING).rstrip("/")
    if _is_local_path(warehouse) and not _is_local_path(get_shared_folder(spark)):
        raise RuntimeError(
            f"name an output folder, or set {WAREHOUSE_SETTING} to a shared one"
        )
    return f"{warehouse}/kerbside-output-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, materializing it and truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _is_local_path(path: str) -> bool:
    """Return whether a path is on the local file system rather than in remote storage."""
    return urlsplit(path).scheme in ("", "file")
