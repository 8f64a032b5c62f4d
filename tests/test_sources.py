"""Tests for the scratch location of materialized intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tramline.sources.scratch import materialize_with_count, new_scratch_path


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "edges").startswith(
        "hdfs:///shared/tramline-edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "edges")


def test_materialized_table_is_backed_by_files_in_scratch_dir(spark):
    df = spark.range(10)
    materialized_df, match_count = materialize_with_count(df, "numbers", df.id >= 7)
    assert (materialized_df.count(), match_count) == (10, 3)
    root_dirs = {
        Path(urlparse(file).path).parents[1] for file in materialized_df.inputFiles()
    }
    assert root_dirs == {Path(urlparse(new_scratch_path(spark, "any")).path).parent}
