from types import SimpleNamespace

import pytest

from fleetrisk import session


def _fake(master, settings):
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key, default))
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session._configured_dir(_fake("spark://head:7077", {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session._configured_dir(_fake("local-cluster[2,1,1024]", {}))


def test_configured_folder_is_used_as_it_is():
    assert session._configured_dir(_fake("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})) == "hdfs:///shared"


def test_unused_checkpoints_are_cleaned(spark):
    assert spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints") == "true"
