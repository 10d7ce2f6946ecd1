import itertools
import random

import pytest

from picturemill.plans import streams
from picturemill.plans.inputs import Inputs
from picturemill.sources.stored import read_stored
from picturemill.streaming import collection, favorites, runner, tags
from tests.support.pictures import (
    convert,
    build_exif_block,
    noise,
    encode_png,
    with_exif_segment,
)
from tests.support.stops import SimulatedInterruption
from tests.support.tables import (
    assert_same_rows,
    make_timestamp,
    read_rows,
    collect_rows,
    get_sql_rows,
    write_table,
    write_tables,
)

ONE_FILE_PER_BATCH = runner.Pace(files_per_batch=1)


def write_input_batch(data_dir, input_dir, tables, batch_index):
    """Write a third of each table to its input directory. The random split simulates late and duplicate rows."""
    for table in tables:
        rows = read_rows(data_dir, table)
        random.Random(5).shuffle(rows)
        write_table(
            input_dir / table / f"{batch_index}.parquet", table, rows[batch_index::3]
        )


def run_with_restart(job, module, data_dir, input_dir, tables):
    """Run two batches, fail after the second is written but before it commits, then add a third and restart."""

    def run_stream_with_failure(stream_df, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise SimulatedInterruption("stopped on purpose")

        runner.run_stream(stream_df, write_then_fail, *args)

    write_input_batch(data_dir, input_dir, tables, 0)
    write_input_batch(data_dir, input_dir, tables, 1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(module, "run_stream", run_stream_with_failure)
        job()
    write_input_batch(data_dir, input_dir, tables, 2)
    return collect_rows(job())


@pytest.mark.parametrize(
    ("module", "name", "tables", "static"),
    [
        (tags, "stream_tag_counts", ["tag_entries"], []),
        (tags, "stream_trending_tags", ["tag_entries"], []),
        (tags, "stream_tagging_sessions", ["tag_entries"], []),
        (favorites, "stream_favorites", ["selections"], []),
        (favorites, "stream_favorite_tags", ["selections"], ["sidecar_files"]),
        (favorites, "stream_tagged_picks", ["selections", "tag_entries"], []),
        (collection, "stream_collection_counts", ["sidecar_files"], []),
    ],
)
def test_stream_matches_batch_query_despite_late_rows_and_replays(
    spark, awkward_dir, tmp_path, module, name, tables, static
):
    input_paths = [str(tmp_path / table) for table in tables] + Inputs(
        spark, awkward_dir
    ).paths(*static)

    def run_job():
        return getattr(module, name)(
            spark, *input_paths, str(tmp_path / "output"), ONE_FILE_PER_BATCH
        )

    assert_same_rows(
        run_with_restart(run_job, module, awkward_dir, tmp_path, tables),
        get_sql_rows(awkward_dir, name),
    )


def test_salted_join_spreads_hot_key_across_tasks_and_matches_each_pair_once(
    spark, tmp_path
):
    skewed_tables = {
        "selections": [
            (event_id, make_timestamp(), 1, "./images/a.png", True)
            for event_id in range(60)
        ],
        "tag_entries": [
            (entry_id, make_timestamp(), 1, "a.png", "sweet") for entry_id in range(40)
        ],
    }
    input_paths = Inputs(spark, write_tables(tmp_path / "data", **skewed_tables)).paths(
        *skewed_tables
    )
    joined_df = favorites.stream_tagged_picks(
        spark, *input_paths, str(tmp_path / "output"), lanes=4
    )
    assert sorted(collect_rows(joined_df.select("event_id", "entry_id"))) == list(
        itertools.product(range(60), range(40))
    )
    rows_per_task_df = (
        joined_df.selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert max(count for _, count in rows_per_task_df.collect()) < 0.7 * 60 * 40


def test_each_url_is_fetched_once(spark, awkward_dir, tmp_path):
    requested_urls = []
    output = str(tmp_path / "output")

    def record_and_fetch(urls_df):
        requested_urls.extend(row.url for row in urls_df.collect())
        return Inputs(spark, awkward_dir).web()(urls_df)

    def run_job():
        return collection.stream_downloads(
            spark,
            str(tmp_path / "catalog_responses"),
            output,
            record_and_fetch,
            ONE_FILE_PER_BATCH,
        )

    expected = get_sql_rows(awkward_dir, "stream_downloads")
    assert_same_rows(
        run_with_restart(
            run_job, collection, awkward_dir, tmp_path, ["catalog_responses"]
        ),
        expected,
    )
    stored_urls = [row.url for row in read_stored(spark, f"{output}/bodies").collect()]
    assert (
        sorted(requested_urls)
        == sorted(stored_urls)
        == sorted(row[0] for row in expected)
    )
    assert "<html>" in {
        row.detail for row in read_stored(spark, f"{output}/errors").collect()
    }


def test_image_metadata_comes_from_latest_readable_file(spark, tmp_path):
    photo = with_exif_segment(
        convert(spark, encode_png(noise(8, 16)), "jpeg"),
        build_exif_block({271: "Maker", 272: "Cam "}),
    )
    batches = [
        [
            ("a.png", make_timestamp(2), encode_png(noise(3, 2))),
            ("b.png", make_timestamp(1), encode_png(noise(1, 1))),
            ("c.png", make_timestamp(1), encode_png(noise(1, 1))),
        ],
        [
            ("a.gif", make_timestamp(1), encode_png(noise(9, 9))),
            ("b.jpg", make_timestamp(2), photo),
            ("d.png", make_timestamp(1), None),
        ],
        [
            ("a.bmp", make_timestamp(3), b"junk"),
            ("c.gif", make_timestamp(1), encode_png(noise(2, 2))),
        ],
    ]
    expected = [
        ("a", "a.png", 3, 2, "landscape", None, 0),
        ("b", "b.jpg", 8, 16, "portrait", "Cam ", 2),
        ("c", "c.gif", 2, 2, "square", None, 0),
    ]
    for batch_index, files in enumerate(batches):
        write_table(tmp_path / "in" / f"{batch_index}.parquet", "image_files", files)
        result_df = collection.stream_new_images(
            spark, str(tmp_path / "in"), str(tmp_path / "output")
        )
    assert sorted(collect_rows(result_df)) == expected
    assert {
        row.subject for row in read_stored(spark, f"{tmp_path}/output/errors").collect()
    } == {"a.bmp", "d.png"}
    combined_dir = write_tables(tmp_path / "all", image_files=sum(batches, []))
    assert (
        sorted(collect_rows(streams.stream_new_images(spark, combined_dir))) == expected
    )


def test_late_entry_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*minutes):
        rows = [
            (minute, make_timestamp(0, minute), 1, "a.png", "x") for minute in minutes
        ]
        write_table(tmp_path / "in" / f"{minutes[0]}.parquet", "tag_entries", rows)
        return sorted(
            collect_rows(
                tags.stream_tagging_sessions(
                    spark, str(tmp_path / "in"), str(tmp_path / "output")
                )
            )
        )

    assert len(ingest_and_get_sessions(0, 60, 91)) == 3
    assert ingest_and_get_sessions(30) == [
        (1, make_timestamp(0, 0), make_timestamp(0, 60), 3, 3, 1),
        (1, make_timestamp(0, 91), make_timestamp(0, 91), 1, 1, 1),
    ]
