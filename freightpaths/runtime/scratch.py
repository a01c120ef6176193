"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import posixpath
import tempfile
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_folder(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir and not (
        current_dir
        and _normalize_path(f"{current_dir}/..").endswith(_normalize_path(shared_dir))
    ):
        sc.setCheckpointDir(shared_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="freightpaths-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def _normalize_path(location: str) -> str:
    return posixpath.normpath(urlsplit(location).path or "/")
