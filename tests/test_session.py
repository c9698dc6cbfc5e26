from types import SimpleNamespace

import pytest

from tagflow.session import work_root


def session(master, folder=None):
    """As much of a session as the choice of the work folder looks at (made up for the test)."""
    get = {"spark.checkpoint.dir": folder}.get
    conf = SimpleNamespace(get=lambda key, default=None: get(key) or default)
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master, getConf=lambda: conf), conf=conf)


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(session("spark://head:7077"))
    assert work_root(session("spark://head:7077", "s3a://bucket/work/")) == "s3a://bucket/work"
