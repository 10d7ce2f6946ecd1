import collections
import datetime

import pytest

from picturemill.operators import sketches
from picturemill.plans import collection, tags
from picturemill.plans.inputs import Inputs
from tests.support.tables import collect_rows, run_sql_file, get_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_audiences(entries):
    users_by_tag = collections.defaultdict(set)
    images_by_tag = collections.defaultdict(set)
    for _, _, user, tag, image_id in entries:
        users_by_tag[tag].add(user)
        images_by_tag[tag].add(image_id)
    return {
        tag: (len(users_by_tag[tag] - {None}), len(images_by_tag[tag]))
        for tag in images_by_tag
        if tag is not None
    }


def assert_audience_estimates(estimates_df, expected):
    assert {row[0]: row[1:] for row in collect_rows(estimates_df)} == {
        tag: pytest.approx(counts, rel=0.05) for tag, counts in expected.items()
    }


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    assert_audience_estimates(
        tags.approx_tag_audience(spark, data_dir),
        compute_exact_audiences(get_sql_rows(data_dir, "distinct_entries")),
    )


def test_daily_sketches_support_date_range_queries(spark, sample_dir):
    daily_sketches_df = sketches.build_daily_tag_sketches(
        Inputs(spark, sample_dir).table("tag_entries")
    )
    february_df = sketches.estimate_tag_audience(
        daily_sketches_df, datetime.date(2024, 2, 1), datetime.date(2024, 2, 29)
    )
    entries = get_sql_rows(sample_dir, "distinct_entries")
    assert_audience_estimates(
        february_df,
        compute_exact_audiences(row for row in entries if row[1].month == 2),
    )


def assert_frequency_estimates(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.tag: row.approx_votes for row in rows}
    assert {row.total_votes for row in rows} == {total}
    assert {
        tag for tag, n in exact_counts.items() if n >= 0.002 * total
    } <= estimates.keys()
    assert all(
        exact_counts[tag] >= 0.001 * total >= abs(n - exact_counts[tag])
        for tag, n in estimates.items()
    )


def test_finds_all_frequent_tags(spark, data_dir):
    exact_counts = collections.Counter(
        row[3]
        for row in get_sql_rows(data_dir, "distinct_entries")
        if row[3] is not None
    )
    assert_frequency_estimates(
        tags.approx_frequent_tags(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    entries_df = spark.range(300_000, numPartitions=5).selectExpr(
        "id AS entry_id",
        "'a.png' AS image_file",
        "string(if(id % 2 = 0, id, -int(sqrt(id % 90001)))) AS tag",
    )
    exact_counts = collections.Counter(
        dict(collect_rows(entries_df.groupBy("tag").count()))
    )
    assert_frequency_estimates(
        sketches.estimate_frequent_tags(entries_df).collect(), exact_counts
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    columns, rows = run_sql_file(data_dir, "image_attributes")
    groups = collections.defaultdict(list)
    for row in (dict(zip(columns, values)) for values in rows):
        for setting in ("width", "iso", "exposure_s", "f_number", "focal_mm"):
            if row[setting] is not None:
                groups[row["taken_at"] and row["taken_at"].year, setting].append(
                    row[setting]
                )
    result = collection.approx_setting_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        ranked = list(enumerate(sorted(groups[row.taken_year, row.setting]), 1))
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert any(
                value == estimate and abs(rank - quantile * row.n) <= 0.01 * row.n + 1
                for rank, value in ranked
            )
