import hashlib

import pytest

from picturemill.jobs import refresh
from picturemill.sources.stored import read_stored
from picturemill.sources.web import HttpResponse, LiveWeb, read_bodies
from picturemill.streaming.collection import stream_downloads
from tests.support.awkward import HOST, make_catalog_response
from tests.support.pictures import noise, encode_png
from tests.support.tables import (
    make_timestamp,
    write_files,
    read_files,
    collect_rows,
    write_table,
)


def make_spooling_client(bodies):
    """Return a fetcher that receives ``bodies`` in chunks from a fake host and spools those over 500 bytes."""

    def get(url):
        body = bodies.get(url.removeprefix(HOST))
        return (
            HttpResponse(404)
            if body is None
            else HttpResponse(
                200, None, (body[n : n + 99] for n in range(0, len(body), 99))
            )
        )

    return LiveWeb(tasks=2, inline_bytes=500, connect=lambda *_: get)


def write_responses(base_dir, names):
    response = make_catalog_response(*({"url": HOST + name} for name in names))
    write_table(
        base_dir / "responses" / "first.parquet",
        "catalog_responses",
        [(1, make_timestamp(), response)],
    )
    return str(base_dir / "responses")


@pytest.mark.parametrize(("job", "table"), [(stream_downloads, "bodies")])
def test_archive_stores_large_bodies_as_files_and_round_trips_all_bodies(
    spark, tmp_path, job, table
):
    bodies = {"large": b"0123456789" * 500, "small": b"tiny", "empty": b""}
    output_dir = tmp_path / "output"
    result = job(
        spark,
        write_responses(tmp_path, [*bodies, "gone"]),
        str(output_dir),
        make_spooling_client(bodies),
    )
    checksums = {
        HOST + name: hashlib.sha256(body).hexdigest() for name, body in bodies.items()
    }
    assert dict(collect_rows(result.select("url", "sha256"))) == checksums | {
        f"{HOST}gone": None
    }

    archive_df = read_stored(spark, str(output_dir / table))
    assert archive_df.selectExpr("max(length(payload))").first()[0] == len(
        bodies["small"]
    )
    assert list(read_files(output_dir / "large_bodies").values()) == [bodies["large"]]
    assert sorted(collect_rows(read_bodies(archive_df))) == sorted(
        (HOST + name, body) for name, body in bodies.items()
    )


def test_refresh_streams_large_bodies_and_decodes_only_changed_bodies(
    spark, tmp_path, monkeypatch
):
    old_png = encode_png(noise(30, 30))
    new_png = encode_png(noise(40, 20))
    # Synthetic payload that cannot be decoded as an image.
    corrupt = b"<html>" * 200
    files = {
        "same": old_png,
        "changed": old_png,
        "spoiled": old_png,
        "mended": corrupt,
        "still junk": corrupt,
    }
    bodies = {
        "same": old_png,
        "changed": new_png,
        "spoiled": corrupt,
        "mended": new_png,
        "still junk": corrupt,
    }
    images_dir = write_files(tmp_path / "images", files)
    decoded_names = []
    summarize = refresh.summarize_pixels

    def summarize_spy(df):
        decoded_names.append(
            {row.file_name for row in df.select("file_name").collect()}
        )
        return summarize(df)

    monkeypatch.setattr(refresh, "summarize_pixels", summarize_spy)
    responses_dir = write_responses(tmp_path, bodies)
    output_dir = str(tmp_path / "output")
    result = refresh.refresh_downloads(
        spark, responses_dir, images_dir, output_dir, make_spooling_client(bodies)
    )
    assert sorted(
        collect_rows(result.select("file_name", "outcome", "decoded", "n_bytes"))
    ) == [
        ("changed", "replaced", True, len(new_png)),
        ("mended", "repaired", True, len(new_png)),
        ("same", "unchanged", True, len(old_png)),
        ("spoiled", "failed", True, len(old_png)),
        ("still junk", "failed", False, len(corrupt)),
    ]
    assert min(map(len, bodies.values())) > 500
    assert read_files(images_dir) == files | {"changed": new_png, "mended": new_png}
    assert decoded_names == [
        set(files),
        {HOST + name for name in ("changed", "spoiled", "mended")},
    ]
