import json
import random
import re
from picturemill.sources import stored
from picturemill.sources.stored import KeyedTable, read_stored
from tests.support.stops import stopped_at
from tests.support.tables import make_timestamp, collect_rows, write_table

CHANGES_SCHEMA = "key bigint, value bigint, is_deleted boolean"


def extract_partitions(paths):
    return {
        match[0] for path in paths if (match := re.search(r"key_part=\d+", str(path)))
    }


def create_large_table(spark, table_dir):
    table = KeyedTable(
        spark,
        str(table_dir),
        "key bigint, value bigint",
        ["key"],
        snapshot_every=2,
        part_bytes=20_000,
    )
    table.merge(spark.range(20_000).selectExpr("id AS key", "id AS value"), 0)
    return table


def test_single_key_batch_reads_and_rewrites_one_partition(spark, tmp_path):
    table = create_large_table(spark, tmp_path)
    key_df = spark.sql("SELECT 7 AS key")
    assert len(extract_partitions(table.read().inputFiles())) >= 6
    for batch_id in range(1, 5):
        pruned_df = table.read(batch_id, near=key_df)
        assert len(extract_partitions(pruned_df.inputFiles())) == 1
        table.merge(
            pruned_df.filter("key = 7").selectExpr("key", "value + 1 AS value"),
            batch_id,
        )
    for snapshot in ("batch=2", "batch=4"):
        assert (
            len(extract_partitions((tmp_path / "snapshots" / snapshot).rglob("*"))) == 1
        )
    assert dict(collect_rows(read_stored(spark, str(tmp_path)))) == {
        key: key for key in range(20_000)
    } | {7: 11}
    active_dirs = tuple(
        folder.removeprefix("file:") for folder in table.folders_in_use()
    )
    input_files = table.read().inputFiles() + table.read(before=4).inputFiles()
    assert all(
        path.removeprefix("file://").startswith(active_dirs) for path in input_files
    )


def test_merge_handles_emptied_partitions_growth_interruptions_and_replays(
    spark, tmp_path
):
    table, expected = create_large_table(spark, tmp_path), {
        key: key for key in range(20_000)
    }
    n_partitions = len(extract_partitions(table.read().inputFiles()))
    keys_in_partition = [
        row.key for row in table.read(near=spark.sql("SELECT 7L AS key")).collect()
    ]
    batches = [
        dict.fromkeys(keys_in_partition),
        {},
        {None: 1, 7: 2},
        {key: -key for key in range(10_000, 70_000)},
    ]
    for batch_id, changes in enumerate(batches, 1):
        df = spark.createDataFrame(
            [(key, value, value is None) for key, value in changes.items()],
            CHANGES_SCHEMA,
        )
        if batch_id % 2 == 0:
            with stopped_at(
                "pyspark.sql.DataFrameWriter.parquet",
                lambda _, path: "snapshots" in path,
            ):
                table.merge(df, batch_id)
        table.merge(df, batch_id)
        assert dict(collect_rows(table.read(before=batch_id))) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        actual = collect_rows(read_stored(spark, str(tmp_path)))
        assert len(actual) == len(expected) and dict(actual) == expected
    assert len(extract_partitions(table.read().inputFiles())) >= 2 * n_partitions


def create_megabyte_table(spark, table_dir, snapshot_every):
    """Create a table of about 1 MB in roughly ten partitions and return it with a dict of its rows."""
    table = KeyedTable(
        spark,
        str(table_dir),
        "key bigint, value bigint",
        ["key"],
        snapshot_every,
        part_bytes=100_000,
    )
    df = spark.range(80_000).selectExpr("id AS key", "xxhash64(id) AS value")
    table.merge(df, 0)
    return table, as_dict(df)


def as_dict(df):
    keys, values = df.toArrow().to_pydict().values()
    assert len(set(keys)) == len(keys)
    return dict(zip(keys, values))


def make_changes_df(spark, keys, value):
    return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
        "id AS key", f"bigint({value or 0}) AS value", f"{value is None} AS is_deleted"
    )


def extract_batch_ids(paths, subdir):
    return sorted(
        {
            int(match[1])
            for path in paths
            if (match := re.search(rf"{subdir}/batch=(\d+)", str(path)))
        }
    )


def test_scattered_changes_are_compacted_until_rewrite_threshold(
    spark, tmp_path, capsys
):
    table, expected = create_megabyte_table(spark, tmp_path, snapshot_every=2)
    batches = [
        (range(5000), 1),
        (range(50), None),
        (range(25, 75), 3),
        (range(70, 120), None),
    ]
    batches += [
        (range(100, 150), 5),
        (range(79_990, 80_040), 6),
        (range(60_000), 7),
        (range(10), None),
    ]
    expected_change_batches = [
        [1],
        [2],
        [2, 3],
        [2, 4],
        [2, 4, 5],
        [2, 6],
        [2, 6, 7],
        [],
    ]
    for batch_id, (keys, value) in enumerate(batches, 1):
        table.merge(make_changes_df(spark, keys, value), batch_id)
        expected = {
            k: v
            for k, v in (expected | dict.fromkeys(keys, value)).items()
            if v is not None
        }
        assert (
            extract_batch_ids(table.read().inputFiles(), "changes")
            == expected_change_batches[batch_id - 1]
        )
        active_dirs = tuple(
            folder.removeprefix("file:") for folder in table.folders_in_use()
        )
        input_files = (
            table.read().inputFiles() + table.read(before=batch_id).inputFiles()
        )
        assert all(
            path.removeprefix("file://").startswith(active_dirs) for path in input_files
        )
        if batch_id % 2 == 0:
            assert as_dict(read_stored(spark, str(tmp_path))) == expected
    assert extract_batch_ids(tmp_path.rglob("*"), "snapshots") == [0, 8]

    pruned_df = table.read(
        before=7, near=spark.sql("SELECT explode(array(7, 30, 72, 110, 4000)) AS key")
    )
    assert as_dict(pruned_df.filter("key IN (7, 30, 72, 110, 4000)")) == {
        30: 3,
        110: 5,
        4000: 1,
    }
    pruned_df.explain("formatted")
    assert re.search(r"PushedFilters: .*In\(key_part", capsys.readouterr().out)


def test_replay_overwrites_interrupted_compacted_or_snapshotted_batch(
    spark, tmp_path, monkeypatch
):
    table, expected = create_megabyte_table(spark, tmp_path, snapshot_every=1)
    table.merge(make_changes_df(spark, range(100), 1), 1)
    expected |= dict.fromkeys(range(100), 1)
    with stopped_at(
        "pyspark.sql.DataFrameWriter.parquet",
        lambda _, path: path.endswith("version=2"),
    ):
        table.merge(make_changes_df(spark, range(500), None), 2)
    for attempt, ratio in enumerate((8, 10**6, 8), 1):
        monkeypatch.setattr(stored, "REWRITE_RATIO", ratio)
        keys = range(50 * attempt, 50 * attempt + 50)
        table.merge(make_changes_df(spark, keys, 2), 2)
        assert as_dict(table.read()) == expected | dict.fromkeys(keys, 2)
        assert extract_batch_ids(tmp_path.rglob("*"), "snapshots") == (
            [0] if attempt == 1 else [0, 2]
        )
    assert as_dict(table.read(before=2)) == expected
