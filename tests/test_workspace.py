"""The work folder comes from the session's checkpoint setting; each run gets its own folder."""

from qualcube.sources.workspace import new_run_dir, shared_dir


def test_shared_folder_is_the_session_setting(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark) + "/job/")
