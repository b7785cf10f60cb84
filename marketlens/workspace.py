"""Where jobs keep intermediate tables, checkpoints and progress markers, and the sessions they use.

Jobs write their working state below the folder that the cluster names in
``spark.checkpoint.dir``; on a cluster that is a shared file system, so state
survives the loss of any executor. Callers that want a job to resume after a
stop pass the same ``work_dir`` again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (a shared file system "
            "path) or call SparkContext.setCheckpointDir before running this job."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` with its settings, in which names that differ only by case are different columns."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session
