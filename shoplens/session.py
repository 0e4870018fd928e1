"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job session should carry: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folder made for a local session that sets none, by application id.
_own_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and models written by jobs.

    It is the cluster's ``spark.checkpoint.dir``, which also becomes the
    context's checkpoint folder for ``DataFrame.checkpoint``.  Only a
    local-mode session without that setting gets a fresh folder of its own,
    the same one for as long as the session lives; a cluster session without
    it is an error, because a machine-local folder is not visible to every
    executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or _own_folders.get(sc.applicationId)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        configured = _own_folders[sc.applicationId] = tempfile.mkdtemp(prefix="shoplens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside this block a query's shuffle files go when it is over, not when the driver happens to collect garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` on whatever file system holds it, or None if there is no such file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    return fs.getFileStatus(target) if fs.exists(target) else None


# Version of the on-disk layout of job outputs and streaming checkpoints.  A
# new layout gets new folders, so a query never resumes a checkpoint written
# by a differently shaped query.
LAYOUT_VERSION = 4


def job_dir(spark: SparkSession, job: str, source: str, inputs: list[str] | None = None) -> str:
    """A stable folder for one job over one input folder, under the shared dir.

    Incremental jobs (streams, the landed-file loader, the buyer merge) are
    bound to their source path, so a rerun resumes from what they already
    processed.  A job whose outputs are reused as a cache passes ``inputs``
    (e.g. ``DataFrame.inputFiles()``); their names, sizes and times also
    key the folder, so a rewritten table gets fresh outputs.
    """
    key = os.path.abspath(source) if "://" not in source else source
    if inputs:
        key += "|" + "\n".join(sorted(_file_key(spark, p) for p in inputs))
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/shoplens/v{LAYOUT_VERSION}/{job}/{tag}"


def new_run_dir(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of a job, under the job's own."""
    return f"{job_dir(spark, job, source)}/{uuid.uuid4().hex}"


def _file_key(spark: SparkSession, path: str) -> str:
    status = file_status(spark, path)
    return f"{path}:{status.getLen()}:{status.getModificationTime()}" if status else path
