"""The shared folder where jobs store intermediate tables and, by default, their outputs."""

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. It must be configured unless the session is local."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path. An application's paths share a parent folder so they can be cleaned up together."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/blotter-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, which truncates the lineage and survives executor loss."""
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="blotter-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
