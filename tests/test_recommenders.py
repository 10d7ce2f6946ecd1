import collections
import json
import random

import numpy as np
import pytest
from picturemill.operators import overlap
from picturemill.recommenders import collaborative
from picturemill.scratch import materialize
from tests.support.counting import counted_rows
from tests.support.tables import make_timestamp, collect_rows, get_sql_rows

PREFERENCE_TABLES = ("selections", "sidecar_files", "color_names")


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_favorites_by_user(data_dir):
    favorites = collections.defaultdict(set)
    for user, image_id, *_ in get_sql_rows(data_dir, "select_favorites"):
        favorites[user].add(image_id)
    return favorites


def compute_expected_metrics(train_dir, held_out_by_user, query):
    recommendations = [
        row[:3] for row in get_sql_rows(train_dir, query) if row[0] in held_out_by_user
    ]
    hit_ranks = [
        rank
        for user, rank, image_id in recommendations
        if held_out_by_user[user] == image_id
    ]
    n_users = len(held_out_by_user)
    coverage = len({row[2] for row in recommendations}) / len(
        get_sql_rows(train_dir, "fan_counts")
    )
    return (
        n_users,
        len(hit_ranks),
        len(hit_ranks) / n_users,
        len(hit_ranks) / (10 * n_users),
        sum(1 / rank for rank in hit_ranks) / n_users,
        coverage,
    )


def test_neighbors_avoid_all_pairs_join_when_users_favorite_every_image(spark):
    # All 800 million image pairs are co-favorited by the same three users.
    favorites_df = spark.range(40_000).selectExpr(
        "lpad(id, 5, '0') AS image_id", "explode(array(1L, 2L, 3L)) AS user_id"
    )
    neighbors_df = collaborative.find_co_favorite_neighbors(favorites_df).where(
        "image_id = '00003' OR image_id = '39999'"
    )
    assert [int(row.neighbor_id) for row in sorted(neighbors_df.collect())] == [
        0,
        1,
        2,
        *range(4, 11),
        *range(10),
    ]


def test_neighbors_avoid_all_pairs_join_when_users_favorite_random_half(spark):
    favorites_df = (
        spark.range(40_000)
        .selectExpr("id", "explode(sequence(0L, 13L)) AS user_id")
        .where("hash(id, user_id) > 0")
    )
    neighbors_df = collaborative.find_co_favorite_neighbors(
        favorites_df.selectExpr("lpad(id, 5, '0') AS image_id", "user_id")
    )
    actual = sorted(
        neighbors_df.where("image_id LIKE '%00'")
        .select("image_id", "rank", "neighbor_id")
        .collect()
    )

    image_user_matrix = np.zeros((40_000, 14))
    expected = []
    image_user_matrix[tuple(favorites_df.toPandas().to_numpy().T)] = 1
    favorite_counts = image_user_matrix.sum(axis=1).clip(1)
    for image in range(0, 40_000, 100):
        co_occurrences = image_user_matrix @ image_user_matrix[image]
        order = np.argsort(
            -(co_occurrences / np.sqrt(favorite_counts * favorite_counts[image])).round(
                9
            ),
            kind="stable",
        )
        top_neighbors = order[(co_occurrences[order] >= 2) & (order != image)][:10]
        expected += [
            (f"{image:05}", rank, f"{neighbor:05}")
            for rank, neighbor in enumerate(top_neighbors, 1)
        ]
    assert actual == expected


def test_similar_users_avoid_all_pairs_join_on_hot_keys(spark):
    # Every user favorites the same three popular images, plus twenty shared with exactly one other user.
    images_expr = "explode(concat(array(-1L, -2L, -3L), sequence(id div 2 * 20, id div 2 * 20 + 19))) AS image_id"
    with counted_rows(overlap, "_count_meetings") as counts:
        pairs_df = collaborative.find_similar_users(
            spark.range(4000).selectExpr("id AS user_id", images_expr)
        )
    assert sorted(collect_rows(pairs_df)) == [
        (user, user + 1, 23, 1.0) for user in range(0, 4000, 2)
    ]
    assert counts == [2000]
