"""The shared folder of sessions with and without the setting."""

from types import SimpleNamespace

import pytest

from stratus.session import shared_folder


def session(master, setting=None):
    """A stand-in with the parts of a session that the helper reads."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: setting or default), sparkContext=context)


def test_local_session_gets_one_folder_and_keeps_it():
    local = session("local[2]")
    assert shared_folder(local) == shared_folder(local) == local.sparkContext.folder


def test_setting_wins_and_a_cluster_needs_it():
    assert shared_folder(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn"))
