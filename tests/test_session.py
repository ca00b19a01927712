"""Where jobs write: the storage root read from the session."""

from chronolake.session import CHECKPOINT_CONF, new_workspace, storage_root


def test_root_comes_from_the_checkpoint_setting(spark):
    root = storage_root(spark)
    assert root == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")
