"""Where jobs write: the shared folder and per-job folders."""

from __future__ import annotations

import os

from shoplens.session import job_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_incremental_jobs_are_bound_to_their_source_path(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    first = job_dir(spark, "stream", src)
    with open(os.path.join(src, "new-file"), "w") as f:
        f.write("x")
    assert job_dir(spark, "stream", src) == first  # new input resumes the same job
    assert job_dir(spark, "other", src) != first
    assert job_dir(spark, "stream", src + "2") != first


def test_cached_outputs_are_keyed_by_input_files(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t.parquet")
    spark.range(5).write.parquet(table)
    files = spark.read.parquet(table).inputFiles()
    before = job_dir(spark, "model", scratch_dir, inputs=files)
    assert job_dir(spark, "model", scratch_dir, inputs=files) == before
    spark.range(6).write.mode("overwrite").parquet(table)
    after = job_dir(spark, "model", scratch_dir, inputs=spark.read.parquet(table).inputFiles())
    assert after != before
