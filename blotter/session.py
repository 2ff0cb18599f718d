"""Spark session set-up and the shared folder that jobs write into."""

from __future__ import annotations

import functools
import hashlib
import posixpath
import re
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: adaptive execution (partition coalescing and
# skew-join splitting), a fixed session time zone, dynamic partition overwrite
# for idempotent partitioned writes, no web UI, and removal of lineage cuts
# that nothing uses any more.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


_LOCAL_KEY = "blotter.local.shared.dir"


def build_session(master: str | None = None, app_name: str = "blotter",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their outputs, stream checkpoints and lineage cuts below it, so
    every executor can reach them and they survive the loss of any machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_KEY, None)
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example on HDFS or object storage)")
        # A single-machine session has no shared storage to name; its own
        # scratch folder serves, and is remembered for the session's lifetime.
        base = tempfile.mkdtemp(prefix="blotter-")
        spark.conf.set(_LOCAL_KEY, base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs below :func:`shared_dir`."""
    return posixpath.join(shared_dir(spark), "blotter", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below :func:`shared_dir`."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(shared_dir(spark), "lineage"))


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def releases_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Remove shuffle files within ``job`` as soon as the query that wrote them ends.

    For jobs of many steps that each end in a checkpoint or a table, which would
    otherwise keep the shuffles of all steps on disk until the driver collects
    its garbage. The first argument of ``job`` is a DataFrame.
    """
    @functools.wraps(job)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(_CLEANUP, "false")
        conf.set(_CLEANUP, "true")
        try:
            return job(df, *args, **kwargs)
        finally:
            conf.set(_CLEANUP, before)
    return run


def source_tag(path: str) -> str:
    """A short stable tag of an input path, to keep outputs of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def new_version(folder: str) -> str:
    """A folder of its own below ``folder`` for the output of one run.

    Earlier runs' outputs stay as they are, so results that still read them
    keep working. Names sort by time.
    """
    return posixpath.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, folder: str, last_table: str) -> str | None:
    """The newest version below ``folder`` that is complete, or None.

    A version is complete once ``last_table``, which its run writes last, is.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, "*", last_table, "_SUCCESS"))
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    versions = [file.getPath().getParent().getParent().toString() for file in files or []]
    return max(versions, default=None)


def model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where the job over ``tables_dir`` saves the versions of model ``name``."""
    return job_dir(spark, "models", source_tag(tables_dir), name)
