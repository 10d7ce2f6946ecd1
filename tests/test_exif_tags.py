"""All GPS coordinates and camera metadata in these tests are synthetic."""

import json

import pytest

from picturemill.jobs.annotate import annotate_full_exif
from picturemill.plans import images as plans
from picturemill.plans.inputs import Inputs
from picturemill.sources.stored import read_stored
from tests.support.pictures import (
    EmbeddedDirectory,
    convert,
    build_exif_block,
    plain,
    encode_png,
    with_exif_segment,
)
from tests.support.tables import (
    assert_same_rows,
    make_timestamp,
    write_files,
    read_files,
    collect_rows,
    write_tables,
)

GPS_TAGS = {
    1: "S",
    2: [(48, 1), (30, 1), (36, 2)],
    3: "E",
    4: [(180, 1), (0, 1), (0, 1)],
}


@pytest.fixture(scope="module")
def photo(spark):
    jpeg = convert(spark, encode_png(plain(16, 8, (10, 120, 230))), "jpeg")
    return lambda *directories: with_exif_segment(jpeg, build_exif_block(*directories))


def test_converts_gps_to_decimal_degrees_and_flags_invalid_coordinates(
    spark, photo, tmp_path
):
    gps_cases = {
        "plain": GPS_TAGS,
        "below": GPS_TAGS | {5: b"\1", 6: [(25, 2)]},
        "no_height": GPS_TAGS | {6: [(1, 0)]},
        "beyond": GPS_TAGS | {4: [(180, 1), (0, 1), (1, 9)], 6: [(5, 1)]},
        "two_numbers": GPS_TAGS | {2: [(48, 1), (30, 1)]},
        "zero_denominator": GPS_TAGS | {2: [(48, 1), (30, 1), (0, 0)]},
        "wrong_side": GPS_TAGS | {3: "N"},
        "unset": {0: b"\2\2\0\0"},
    }
    originals = [
        (f"{name}.jpg", make_timestamp(), photo({34853: tags}))
        for name, tags in gps_cases.items()
    ]
    files = [
        ("plain.jpg", make_timestamp(), photo({34853: {1: "N"}})),
        ("none.jpg", make_timestamp(), photo({272: "Cam"})),
    ]
    files += [("null", make_timestamp(), None)]
    result = plans.photo_locations(
        spark, write_tables(tmp_path, camera_files=originals, image_files=files)
    )
    valid_altitudes = {"plain": None, "below": -12.5, "no_height": None}
    expected = [
        (name, True, -48.505, 180.0, altitude)
        for name, altitude in valid_altitudes.items()
    ]
    expected += [
        (name, False, None, None, None) for name in gps_cases.keys() - valid_altitudes
    ]
    assert_same_rows(collect_rows(result.drop("file_name")), expected)


def test_reads_each_exif_directory_once_and_looks_up_names_and_labels(
    spark, photo, tmp_path
):
    exif_tags = {
        36864: b"0230",
        37385: 16,
        37500: EmbeddedDirectory({6: "firmware 1.0"}),
        40965: {1: "R98"},
        50000: b"",
    }
    full_jpeg = photo(
        {274: 6, 34665: exif_tags, 34853: {1: "N", 2: [(96, 2), (51, 0), (59, 2)]}},
        {259: 6},
    )
    cyclic_jpeg = photo({272: "Cam", 34665: {37500: b"Maker\0\1\0"}, 34853: 8})
    data_dir = write_tables(
        tmp_path,
        camera_files=[
            ("full", make_timestamp(), full_jpeg),
            ("hidden", make_timestamp(), None),
        ],
        image_files=[
            ("looped", make_timestamp(), cyclic_jpeg),
            ("hidden", make_timestamp(), full_jpeg),
        ],
        exif_tag_names=[
            ("Image Tag 0x0112", "Image Orientation"),
            ("GPS Tag 0x0002", "GPS GPSLatitude"),
        ],
        exif_value_labels=[
            ("Image Tag 0x0112", "6", "Rotated 90 CW"),
            ("EXIF Tag 0x9209", "1", "Flash fired"),
        ],
    )
    actual = {
        row[:2]: row[2:] for row in plans.extract_full_exif(spark, data_dir).collect()
    }
    pointers = [
        ("full", f"{ifd} Tag 0x{tag}")
        for ifd, tag in [("Image", 8769), ("Image", 8825), ("EXIF", "A005")]
    ]
    assert all(
        actual.pop(key)[0].isdigit()
        for key in [*pointers, ("looped", "Image Tag 0x8769")]
    )
    assert actual.pop(("full", "EXIF Tag 0x927C"))[0].startswith("[1, 0, 6, 0, ")
    assert actual.pop(("full", "Image Tag 0x0112")) == (
        "6",
        "Image Orientation",
        "Rotated 90 CW",
    )
    assert actual.pop(("full", "GPS Tag 0x0002")) == (
        "[48, 51/0, 59/2]",
        "GPS GPSLatitude",
        "[48, 51/0, 59/2]",
    )
    unmapped_tags = {
        ("full", "EXIF Tag 0x9000"): "[48, 50, 51, 48]",
        ("full", "EXIF Tag 0x9209"): "16",
        ("full", "EXIF Tag 0xC350"): "[]",
        ("full", "GPS Tag 0x0001"): "N",
        ("full", "Interoperability Tag 0x0001"): "R98",
        ("full", "MakerNote Tag 0x0006"): "firmware 1.0",
        ("full", "Thumbnail Tag 0x0103"): "6",
        ("looped", "Image Tag 0x0110"): "Cam",
        ("looped", "Image Tag 0x8825"): "8",
        ("looped", "EXIF Tag 0x927C"): "[77, 97, 107, 101, 114, 0, 1, 0]",
    }
    assert actual == {
        key: (value, key[1], value) for key, value in unmapped_tags.items()
    }


def test_sidecar_entries_match_extracted_exif(spark, sample_dir):
    stored = plans.annotate_full_exif(spark, sample_dir).filter("from_file").collect()
    source_files = {row.file_name for row in stored}
    extracted = collect_rows(
        plans.extract_full_exif(spark, sample_dir).select(
            "file_name", "exif_key", "exif_value"
        )
    )
    written = {
        (row.file_name, row.entry_key, row.entry_value)
        for row in stored
        if row.section == "exif"
    }
    assert len(written) > 1000 and written == {
        row for row in extracted if row[0] in source_files
    }


def test_writes_all_tags_to_sidecar_with_names_and_labels(spark, photo, tmp_path):
    tags = {
        271: "",
        272: "New",
        274: 6,
        305: "loses",
        34665: {36864: b"0230", 37500: EmbeddedDirectory({6: "v1"})},
    }
    tag_names = {
        "Image Tag 0x010F": "Image Make",
        "Image Tag 0x0110": "Twice",
        "Image Tag 0x0131": "Twice",
    }
    data_dir = write_tables(
        tmp_path,
        camera_files=[
            ("a.jpg", make_timestamp(), photo(tags, {259: 6})),
            ("lost.jpg", make_timestamp(), photo(tags)),
        ],
        image_files=[
            (name, make_timestamp(), encode_png(plain(1, 2, (0,))))
            for name in ("a.jpg", "a.png", "b.png")
        ],
        exif_tag_names=list(tag_names.items()),
        exif_value_labels=[
            ("Image Tag 0x0112", "6", "Rotated"),
            ("EXIF Tag 0x9000", "[48, 50, 51, 48]", "0230"),
        ],
    )
    sidecar = {
        "exif": {"Image Make": "Old", "Note": "kept"},
        "metadata": {"dominant_colors": ["#fff"]},
        "tags": ["x"],
    }
    sidecar_dir = write_files(
        tmp_path / "datas",
        {"a.json": json.dumps(sidecar), "b.json": "{}", "c.json": "{}"},
    )
    images, originals, *lookup_paths = Inputs(spark, data_dir).paths(
        "image_files", "camera_files", "exif_tag_names", "exif_value_labels"
    )

    def run_job():
        return annotate_full_exif(
            spark,
            images,
            sidecar_dir,
            *lookup_paths,
            str(tmp_path / "output"),
            originals,
        ).collect()

    result = run_job()
    assert {(row.image_id, row.file_name) for row in result} == {
        ("a", "a.jpg"),
        ("b", "b.png"),
    }
    assert [row[1:4] for row in result if row.image_id == "b"] == [
        ("metadata", "orientation", "portrait")
    ]
    preserved_entries = {
        ("exif", "Note", "kept"),
        ("colors", "0", "#fff"),
        ("tags", "x", "0"),
    }
    assert {row[1:4] for row in result if not row.from_file} == preserved_entries
    extracted = {
        row.entry_key: row.entry_value
        for row in result
        if row.from_file and row.image_id == "a"
    }
    assert extracted.pop("Image Tag 0x8769").isdigit() and extracted.pop(
        "EXIF Tag 0x927C"
    ).startswith("[1, 0, 6, 0, ")
    assert extracted == {
        "orientation": "landscape",
        "Image Make": "",
        "Twice": "New",
        "Image Tag 0x0112": "Rotated",
        "EXIF Tag 0x9000": "0230",
        "MakerNote Tag 0x0006": "v1",
        "Thumbnail Tag 0x0103": "6",
    }
    errors = read_stored(spark, f"{tmp_path}/output/errors").select("subject", "reason")
    assert dict(collect_rows(errors)) == {"a.png": "collision", "lost.jpg": "no_record"}
    written = read_files(sidecar_dir)
    assert (
        sorted(run_job()) == sorted(result)
        and read_files(sidecar_dir) == written
        and written["c.json"] == b"{}"
    )
