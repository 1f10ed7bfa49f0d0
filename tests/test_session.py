"""The shared working folder: named by the session, else below the warehouse."""

import pytest

from dealersync.session import shared_dir


class _Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a session, so that a cluster master can be named without one."""

    def __init__(self, master, **settings):
        self.sparkContext = _Context(master)
        self._settings = settings
        self.conf = self

    def get(self, key, default=None):
        return self._settings.get(key.replace(".", "_"), default)


def test_uses_the_named_folder():
    session = _Session("yarn", spark_checkpoint_dir="hdfs:///shared", spark_sql_warehouse_dir="/w")
    assert shared_dir(session) == "hdfs:///shared"


def test_falls_back_to_the_warehouse():
    assert shared_dir(_Session("local[2]", spark_sql_warehouse_dir="file:/w")).startswith("file:/w/")
    assert shared_dir(_Session("yarn", spark_sql_warehouse_dir="s3a://lake/w")).startswith("s3a://lake/w/")


def test_refuses_a_local_disk_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn", spark_sql_warehouse_dir="file:/w"))
