"""Checkpoints that also free the disk their shuffles took."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.session import work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it from there.

    Later steps no longer need the shuffle files behind it, so Spark removes them at once and not at some later
    garbage collection. The session's own setting is put back.
    """
    work_dir(frame.sparkSession)
    conf = frame.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()
    finally:
        if before is None:
            conf.unset(_CLEANUP)
        else:
            conf.set(_CLEANUP, before)
