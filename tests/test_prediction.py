import collections
import hashlib
import json
import math
import posixpath

import pandas as pd
import pytest

from picturemill.operators import prediction
from picturemill.plans import tags, users
from tests.support.awkward import make_edge_case_tables
from tests.support.counting import counted_rows
from tests.support.tables import (
    assert_same_rows,
    make_timestamp,
    collect_rows,
    get_sql_rows,
    write_tables,
)


def held_out(key):
    return hashlib.md5(key.encode()).hexdigest()[0] in "012"


def test_favorite_predictions_beat_random_baseline(spark, sample_dir):
    sidecar_image_ids = {row[0] for row in get_sql_rows(sample_dir, "scan_sidecars")}
    examples = [
        row[:3]
        for row in get_sql_rows(sample_dir, "stream_favorites")
        if row[1] in sidecar_image_ids
    ]
    result = collect_rows(users.predict_favorites(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [example for example in examples if held_out(f"{example[0]}:{example[1]}")],
    )
    labels = pd.Series([row[2] for row in result])
    probabilities = pd.Series([row[3] for row in result])
    area_under_roc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert probabilities.between(0, 1).all()
    assert area_under_roc >= 0.69
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    tables["selections"] = [
        (
            event_id,
            timestamp,
            user,
            path,
            bool(selected)
            ^ held_out(f"{user}:{posixpath.splitext(posixpath.basename(path))[0]}"),
        )
        for event_id, timestamp, user, path, selected in tables["selections"]
    ]
    original = sorted(users.predict_favorites(spark, awkward_dir).collect())
    flipped = sorted(
        users.predict_favorites(spark, write_tables(tmp_path, **tables)).collect()
    )
    assert (
        [not row.is_favorite for row in original]
        == [row.is_favorite for row in flipped]
        != []
    )
    assert [row.probability for row in original] == pytest.approx(
        [row.probability for row in flipped]
    )


def test_leave_one_out_features_match_reference_without_join_fan_out(spark):
    attributes = {
        str(n): [(0, n % 3), (0, 3 + n % 4), (1, 10 + n % 2), (2, 20 + n % 5)]
        for n in range(8)
    }
    examples = [
        (user, str(n), int(n < 3 * user), int(n < 3 * user and n % 3 > 0))
        for user in range(4)
        for n in range(8)
    ]

    def compute_expected_features(example):
        training_rows = [row for row in examples if row[2] and row != example]
        groups = [
            [row for row in training_rows if row[key_index] == example[key_index]]
            for key_index in (0, 1)
        ]
        rates = [
            (sum(row[3] for row in group) + 4) / (len(group) + 10) for group in groups
        ]
        affinities = [0.0] * 3
        for attribute in attributes[example[1]]:
            labels = [row[3] for row in groups[0] if attribute in attributes[row[1]]]
            affinities[attribute[0]] += (sum(labels) - rates[0] * len(labels)) / (
                len(labels) + 10
            )
        return [math.log(rate / (1 - rate)) for rate in rates] + affinities

    def normalize_rows(rows):
        return sorted(
            (user, shown, label, [round(x, 9) for x in features])
            for user, _, shown, label, features in rows
        )

    examples_df = spark.createDataFrame(
        examples, "user_id bigint, image_id string, shown int, ticked int"
    )
    images_df = spark.createDataFrame(
        list(attributes.items()),
        "image_id string, cues array<struct<kind:int,cue:bigint>>",
    )
    with counted_rows(prediction, "attach") as counts:
        features_df = prediction._with_favorite_features(examples_df, images_df, 0.4)
    assert normalize_rows(features_df.collect()) == normalize_rows(
        (*example, compute_expected_features(example)) for example in examples
    )
    assert max(counts) == len(examples)


def test_probabilities_are_low_without_positive_labels(spark, tmp_path):
    selections = [(user, make_timestamp(), user, "a.png", False) for user in range(40)]
    data_dir = write_tables(
        tmp_path,
        selections=selections,
        sidecar_files=[("a.json", make_timestamp(), "{}")],
    )
    assert {
        0 < row.probability < 0.05
        for row in users.predict_favorites(spark, data_dir).collect()
    } == {True}


def test_tag_predictions_beat_most_frequent_baseline(spark, sample_dir):
    tags_by_image = {
        row[0]: set() for row in get_sql_rows(sample_dir, "all_dominant_colors")
    }
    for image_id, tag, _ in get_sql_rows(sample_dir, "image_tag_frequency"):
        tags_by_image.get(image_id, set()).add(tag)
    test_images = {
        image
        for image, image_tags in tags_by_image.items()
        if image_tags and held_out(image)
    }
    train_tag_counts = collections.Counter(
        tag
        for image, image_tags in tags_by_image.items()
        if image not in test_images
        for tag in image_tags
    )

    result = sorted(tags.predict_tags(spark, sample_dir).collect())
    targets = sorted(
        image
        for image, image_tags in tags_by_image.items()
        if image in test_images or not image_tags
    )
    assert [row[:3] for row in result] == [
        (image, rank, image in test_images) for image in targets for rank in (1, 2, 3)
    ]
    assert all(row.tag in train_tag_counts for row in result)
    assert all(
        previous.score >= current.score
        for previous, current in zip(result, result[1:])
        if current.rank > 1
    )
    baseline_hits = sum(
        tag in tags_by_image[image]
        for image in test_images
        for tag, _ in train_tag_counts.most_common(3)
    )
    assert (
        sum(row.tag in tags_by_image[row.image_id] for row in result)
        >= 1.15 * baseline_hits
    )


def test_candidate_tag_pruning_preserves_top_three(spark, sample_dir):
    features_by_image = collections.defaultdict(set)
    tags_by_image = collections.defaultdict(dict)
    for image_id, _, _, *rgb in get_sql_rows(sample_dir, "all_dominant_colors"):
        features_by_image[image_id].add(str([channel // 43 for channel in rgb[:3]]))
    for image_id, country, orientation, *_ in get_sql_rows(sample_dir, "scan_sidecars"):
        features_by_image.get(image_id, set()).update(
            [f"country {country!r}", f"orientation {orientation!r}"]
        )
    for image_id, tag, _ in get_sql_rows(sample_dir, "image_tag_frequency"):
        if image_id in features_by_image and not held_out(image_id):
            tags_by_image[image_id][tag] = 1
    feature_matrix = (
        pd.DataFrame(
            {
                image_id: dict.fromkeys(features, 1)
                for image_id, features in features_by_image.items()
            }
        )
        .fillna(0)
        .T
    )
    tag_matrix = pd.DataFrame(tags_by_image).fillna(0).T
    train_features = feature_matrix.loc[tag_matrix.index]
    priors = tag_matrix.mean()
    scores = (
        feature_matrix
        @ (train_features.T @ (tag_matrix - priors))
        .div(train_features.sum() + 5, axis=0)
        .clip(lower=0)
        + priors
    )

    for row in tags.predict_tags(spark, sample_dir).collect():
        image_scores = scores.loc[row.image_id]
        assert [
            image_scores[row.tag],
            image_scores.nlargest(3).iloc[row.rank - 1],
        ] == pytest.approx([row.score] * 2)


def test_held_out_tags_are_excluded_from_training(spark, tmp_path):
    def make_sidecar_row(name):
        document = {
            "metadata": {"dominant_colors": ["#102030"]},
            "tags": ["hidden" if held_out(name) else "seen"],
        }
        return f"{name}.json", make_timestamp(), json.dumps(document)

    data_dir = write_tables(
        tmp_path, sidecar_files=[make_sidecar_row(str(i)) for i in range(30)]
    )
    assert {
        (row.rank, row.tag) for row in tags.predict_tags(spark, data_dir).collect()
    } == {(1, "seen")}
