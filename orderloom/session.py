"""Spark session setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

from orderloom.errors import InvalidArgument

# These settings affect performance only, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A pipeline reuses the same plans on every run and exceeds the default of 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders so streaming and batch jobs share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Local files are cheap to open, so smaller splits perform better.
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    app_name: str = "orderloom",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Without ``local_cores``, ``spark-submit`` sets master and sizing."""
    builder = SparkSession.builder.appName(app_name).config(map=SETTINGS)
    if local_cores is not None:
        builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a local session may leave it out, and then gets its own."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidArgument(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_checkpoint_dir()


@functools.cache
def _local_checkpoint_dir() -> str:
    return tempfile.mkdtemp(prefix="orderloom-")
