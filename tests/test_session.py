"""The shared working folder comes from the session's checkpoint setting."""

from marquee.session import fresh_path, work_dir


def test_work_dir_uses_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = work_dir(spark)
    assert configured and folder == configured.rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(folder + "/x/")
