from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from dialworth.sources.published import (
    SnapshotPublisher,
    new_version,
    publish_tables,
    read_published,
)
from dialworth.sources.scratch import ScratchTable, materialize, create_scratch_dir
from tests.comparison import rows


def test_republish_replaces_result_without_affecting_existing_readers(spark, tmp_path):
    publish_tables(spark, {"numbers": spark.range(2)}, str(tmp_path))
    previous_df = read_published(spark, str(tmp_path), "numbers")
    publish_tables(spark, {"numbers": spark.range(5, 6)}, str(tmp_path))
    assert rows(read_published(spark, str(tmp_path), "numbers")) == [(5,)]
    assert rows(previous_df) == [(0,), (1,)]


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    publish_tables(spark, {"numbers": spark.range(1)}, str(tmp_path))
    with pytest.raises(OSError), new_version(spark, str(tmp_path)) as version_dir:
        spark.range(9).write.parquet(f"{version_dir}/numbers")
        raise OSError("the run breaks off")
    assert rows(read_published(spark, str(tmp_path), "numbers")) == [(0,)]


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path / "nowhere"), "numbers")


def test_snapshot_publisher_deletes_only_its_own_versions(spark, tmp_path):
    publish_tables(spark, {"numbers": spark.range(1)}, str(tmp_path))
    sink = SnapshotPublisher(str(tmp_path), "numbers", versions_kept=1)
    for batch_id in range(3):
        sink(spark.range(batch_id + 1), batch_id)
    assert sorted(path.name[:9] for path in tmp_path.iterdir()) == [
        "v00000001",
        "v00000004",
    ]
    assert read_published(spark, str(tmp_path), "numbers").count() == 3


def test_materialize_uses_reliable_checkpoint(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_discarding_scratch_table_deletes_its_files(spark):
    scratch_table = ScratchTable(spark.range(3))
    files = [Path(urlparse(uri).path) for uri in scratch_table.rows.inputFiles()]
    assert files and all(file.exists() for file in files)
    scratch_table.discard()
    assert not any(file.exists() for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "work")
