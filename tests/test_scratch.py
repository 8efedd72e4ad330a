from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from listenhouse import scratch


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def fake_cluster_session(conf):
    """Return a SparkSession stub with a non-local master."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_folder(configured_session, "edges").startswith(
        "hdfs:///shared/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(fake_cluster_session({}), "edges")


def test_cleanup_removes_only_folders_created_inside_context(spark):
    existing_folder = get_input_folder(scratch.materialize(spark.range(3), "earlier"))
    with pytest.raises(InterruptedError), scratch.cleared_afterwards(spark):
        scoped_folder = get_input_folder(scratch.materialize(spark.range(3), "within"))
        scratch.new_folder(spark, "never-written")
        raise InterruptedError
    assert existing_folder.exists() and not scoped_folder.exists()
