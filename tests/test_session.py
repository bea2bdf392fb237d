"""The shared checkpoint folder: taken from the session, never made up on a cluster."""

from __future__ import annotations

import pytest

from tollspark.session import checkpoint_root, work_dir


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a SparkSession: only the parts the folder rule reads."""

    def __init__(self, master, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, folder)


def test_cluster_without_checkpoint_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_configured_folder_is_used_and_given_to_the_context():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/ckpt/"
    assert work_dir(session, "job").startswith("hdfs:///shared/ckpt/runs/job-")


def test_local_session_without_folder_fails_too():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("local[2]"))
