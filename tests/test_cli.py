import pytest

from picturemill import cli
from picturemill.sources.stored import read_stored
from tests.support.tables import (
    assert_same_rows,
    read_files,
    collect_rows,
    get_sql_rows,
)


@pytest.mark.parametrize("job", cli.COMMANDS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_report_and_audit_run_on_download_output(spark, awkward_dir, tmp_path):
    images_dir, sidecars_dir, output_dir = (
        str(tmp_path / name) for name in ("images", "datas", "output")
    )
    replay_args = ["--recorded-web", f"{awkward_dir}/http_responses.parquet"]
    cli.main(
        [
            "download-images",
            f"{awkward_dir}/catalog_responses.parquet",
            images_dir,
            sidecars_dir,
            output_dir,
            *replay_args,
        ]
    )
    cli.main(["collection-report", sidecars_dir, output_dir])
    assert collect_rows(read_stored(spark, f"{output_dir}/orientations")) == [
        (None, len(read_files(sidecars_dir)))
    ]
    cli.main(
        ["query", "audit_sidecars", str(tmp_path), "--output", f"{output_dir}/audit"]
    )
    assert {
        (row.state, row.tags_form)
        for row in read_stored(spark, f"{output_dir}/audit").collect()
    } == {("ok", "map")}


def test_stream_processes_available_input_and_terminates(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "stream-tag-counts",
            f"{awkward_dir}/tag_entries.parquet",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    tag_counts_df = read_stored(spark, f"{tmp_path}/tag_counts")
    assert_same_rows(
        collect_rows(tag_counts_df), get_sql_rows(awkward_dir, "stream_tag_counts")
    )


def test_query_command_prints_results(spark, awkward_dir, capsys):
    cli.main(["query", "orientation_counts", awkward_dir])
    assert "landscape" in capsys.readouterr().out
