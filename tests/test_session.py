import pytest

from panelspark.session import checkpoint_root, materialized, session_setting


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value

    def unset(self, key):
        self.values.pop(key, None)


class _Context:
    master = "yarn"

    def getCheckpointDir(self):
        return None


class _Session:
    def __init__(self, values=None):
        self.conf = _Conf(dict(values or {}))
        self.sparkContext = _Context()


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session())


def test_session_setting_restores_previous_value():
    session = _Session({"k": "1"})
    with session_setting(session, "k", "2"):
        assert session.conf.get("k") == "2"
    assert session.conf.get("k") == "1"
    with session_setting(session, "new", "x"):
        assert session.conf.get("new") == "x"
    assert session.conf.get("new") is None
    with session_setting(session, "k", None):
        assert session.conf.get("k") == "1"


def test_intermediates_are_stored_densely(spark):
    with materialized(spark.range(10), "session-test") as kept:
        assert all(name.endswith(".zstd.parquet") for name in kept.inputFiles())
