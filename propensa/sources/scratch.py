"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from propensa.sources.paths import qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if not (current_dir or "").startswith(
                f"{qualify_path(spark, configured_dir)}/"
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder all executors share."
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="propensa-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            sc.setCheckpointDir(temp_dir.name)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a reliable checkpoint for reuse by downstream steps."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
