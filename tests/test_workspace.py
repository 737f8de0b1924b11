"""The shared folder comes from the session, with a per-application folder only in local mode."""

from __future__ import annotations

import itertools

from voltide import workspace

_APPS = itertools.count()


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.applicationId = f"app-test-{next(_APPS)}"
        self._dir = checkpoint

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path


class _Session:
    def __init__(self, conf_value, master="local[2]", checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_setting_is_used(tmp_path):
    s = _Session(str(tmp_path) + "/")
    assert workspace.shared_root(s) == str(tmp_path)
    assert s.sparkContext.getCheckpointDir() == str(tmp_path) + "/"


def test_local_fallback_is_stable():
    s = _Session(None)
    first = workspace.shared_root(s)
    assert workspace.shared_root(s) == first
    assert s.sparkContext.getCheckpointDir().startswith(first)


def test_cluster_without_setting_fails():
    s = _Session(None, master="yarn")
    try:
        workspace.shared_root(s)
    except RuntimeError:
        return
    raise AssertionError("expected a RuntimeError")


def test_output_paths_are_per_input_folder(tmp_path):
    s = _Session(str(tmp_path))
    a = workspace.output_path(s, "/data/a", "clean_bars")
    b = workspace.output_path(s, "/data/b/", "clean_bars")
    assert a != b and a.startswith(str(tmp_path)) and a.endswith("/clean_bars")
    assert workspace.output_path(s, "/data/a/", "x").startswith(workspace.dataset_dir(s, "/data/a"))
