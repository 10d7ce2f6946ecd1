import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from picturemill import scratch
from picturemill.sources import filesystem
from picturemill.sources.folders import read_folder, read_sidecars, write_folder
from picturemill.sources.stored import BatchLog, KeyedTable, StoredTable, read_stored
from picturemill.sources.tables import check_schema
from tests.support.tables import (
    make_timestamp,
    write_files,
    read_files,
    collect_rows,
    write_table,
)

SPECIAL_NAME_FILES = {
    name: name.encode()
    for name in (
        "_DSC1.jpg",
        ".hidden",
        "a b+c,d%20.png",
        "x:y[1]{2}*.gz",
        "crème\n饼",
        "z" * 255,
    )
} | {"empty.png": b""}


def test_folder_round_trip_preserves_files_and_names(spark, tmp_path):
    files_df = spark.createDataFrame(
        list(SPECIAL_NAME_FILES.items()), "file_name string, file_bytes binary"
    )
    folder = tmp_path / "new [folder] 100%"
    assert write_folder(files_df, str(folder)) == len(SPECIAL_NAME_FILES)
    assert sorted(os.listdir(folder)) == sorted(SPECIAL_NAME_FILES)
    write_files(folder / "sub", {"nested.png": b"x"})
    os.utime(folder / "empty.png", (0, 1704067200))
    rows = read_folder(spark, str(folder)).collect()
    assert {row.file_name: bytes(row.file_bytes) for row in rows} == SPECIAL_NAME_FILES
    assert min(row.modified_at for row in rows) == make_timestamp()


def test_folder_listing_does_not_read_file_contents(spark, tmp_path, capsys):
    read_folder(spark, write_files(tmp_path, SPECIAL_NAME_FILES)).select(
        "file_name", "modified_at"
    ).explain()
    assert "EvalPython" not in capsys.readouterr().out


@pytest.mark.parametrize("name", ["../outside", "..", "", None])
def test_write_folder_rejects_unsafe_file_names(spark, tmp_path, name):
    files_df = spark.createDataFrame(
        [(name, b"x")], "file_name string, file_bytes binary"
    )
    with pytest.raises(PySparkException, match="not a plain file name"):
        write_folder(files_df, str(tmp_path / "target"))
    assert [path.name for path in tmp_path.rglob("*")] == ["target"]


def test_overlay_overrides_archived_sidecars(spark, tmp_path):
    archive = write_table(
        tmp_path / "a.parquet",
        "sidecar_files",
        [("a.json", make_timestamp(), "old"), ("b.json", make_timestamp(), "old")],
    )
    overlay = write_files(tmp_path / "overlay", {"b.json": "new", "c.json": "new"})
    merged_df = read_sidecars(spark, archive, overlay).select("file_name", "json_text")
    assert dict(collect_rows(merged_df)) == {
        "a.json": "old",
        "b.json": "new",
        "c.json": "new",
    }
    assert read_files(overlay).keys() == {"b.json", "c.json"}


def test_path_without_scheme_uses_default_filesystem(spark, monkeypatch):
    monkeypatch.setattr(
        filesystem, "_default_filesystem", lambda _: "hdfs://cluster.example/"
    )
    assert (
        filesystem.qualify(spark, "/data/images/")
        == "hdfs://cluster.example/data/images"
    )
    assert filesystem.qualify(spark, "file:/mnt/images") == "file:/mnt/images"
    with pytest.raises(ValueError, match="absolute"):
        filesystem.qualify(spark, "images")


def test_check_schema_rejects_mismatched_table(spark, empty_dir):
    check_schema(spark, f"{empty_dir}/selections.parquet", "selections")
    with pytest.raises(ValueError, match="entry_id should be bigint but is absent"):
        check_schema(spark, f"{empty_dir}/selections.parquet", "tag_entries")


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table[1]"))
    table.write(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert sorted(collect_rows(table.read())) == [(0,), (1,)]
    table.write(spark.range(1))
    assert collect_rows(table.read()) == [(0,)]


def test_batch_log_overwrites_existing_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log[1]"), "id bigint")
    assert (log.last_batch(), collect_rows(log.read())) == (-1, [])
    for batch_id, id_range in [(0, (0, 2)), (1, (5, 9)), (1, (5, 6))]:
        log.write(spark.range(*id_range), batch_id)
    assert sorted(collect_rows(log.read())) == [(0,), (1,), (5,)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=3
    )
    batches = [
        {"a": 1, None: 1, "x": None},
        {"a": 2, "b": 2},
        {"a": None, None: 3},
        {"c": 4},
        {"a": 5, "b": None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        for _ in range(2):
            table.merge(
                spark.createDataFrame(
                    rows, "key string, value int, is_deleted boolean"
                ),
                batch_id,
            )
        assert dict(collect_rows(table.read(before=batch_id))) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(collect_rows(table.read()), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert dict(collect_rows(read_stored(spark, str(tmp_path)))) == expected
    assert table.next_batch() == len(batches)
    assert sorted(os.listdir(tmp_path / "snapshots")) == ["batch=0", "batch=3"]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        checkpoint_dir in Path(filesystem.resolve(uri)[1]).parents for uri in files
    )


def test_short_lived_scratch_deletes_only_scoped_tables_on_exit(spark):
    retained_files = scratch.materialize(spark.range(3)).inputFiles()
    with scratch.short_lived_scratch():
        (scoped_files,) = scratch.run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)).inputFiles()
        )
        assert all(map(filesystem.exists, scoped_files))
    assert all(map(filesystem.exists, retained_files)) and not any(
        map(filesystem.exists, scoped_files)
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    second_df = checkpointer.advance(first_df.selectExpr("id + 1 AS id"))
    assert sorted(collect_rows(second_df)) == [(1,), (2,), (3,)]
    assert not any(map(filesystem.exists, first_df.inputFiles()))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
