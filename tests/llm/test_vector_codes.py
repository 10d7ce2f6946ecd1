import collections
import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from picturemill.llm.queries import vector_codes
from picturemill.llm.vector_codes import (
    compress_vectors,
    group_entries,
    read_compression,
    reassign,
    init_bounds,
)
from tests.support.tables import assert_same_rows, collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def distances(parts, codebook):
    return ((parts[:, None] - codebook) ** 2).sum(axis=2)


def update_centroids(parts, codebook):
    codes = distances(parts, codebook).argmin(axis=1)
    clusters = [parts[codes == index] for index in range(len(codebook))]
    return np.array(
        [
            cluster.sum(axis=0) // len(cluster) if len(cluster) else centroid
            for cluster, centroid in zip(clusters, codebook)
        ]
    )


def reference_vector_codes(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in valid_rows
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    codes, errors, codebook_values = [""] * len(valid_rows), 0, []
    for parts in np.split(np.array([row[1] for row in valid_rows]), 4, axis=1):
        codebook = parts[:256]
        for _ in range(4):
            codebook = update_centroids(parts, codebook)
        codes = [
            f"{code}{index:02x}"
            for code, index in zip(codes, distances(parts, codebook).argmin(axis=1))
        ]
        errors += distances(parts, codebook).min(axis=1)
        codebook_values += codebook.ravel().tolist()
    error_by_label = collections.Counter()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for row, error in zip(valid_rows, errors.tolist()):
        error_by_label[row[2]] += error
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors.tolist())
    ]


def write_embeddings(data_dir, rows):
    columns = [list(column) for column in zip(*rows)] or [[]] * 3
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table = {
        name: pa.array(column, dtype)
        for (name, dtype), column in zip(types.items(), columns)
    }
    table |= {
        name: pa.array([name] * len(rows), pa.string())
        for name in ("row", "vector", "bounds", "code", "error")
    }
    pq.write_table(pa.table(table), data_dir / "embeddings.parquet")
    return str(data_dir)


def test_sample_codes_match_reference_kmeans(spark, large_sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{large_sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert_same_rows(
        collect_rows(vector_codes(spark, large_sample_dir)),
        reference_vector_codes(rows),
    )


@pytest.mark.parametrize("n_rows", [1, 900])
def test_handles_ties_duplicates_nulls_and_invalid_vectors(spark, tmp_path, n_rows):
    grid = (np.random.default_rng(0).integers(-9, 9, (n_rows, 12)) / 2048).tolist()
    rows = [
        (index // 2 - 9, vector, (None, 1, 2)[index % 3])
        for index, vector in enumerate(grid)
    ]
    rows += [rows[0], (None, [0.5] * 12, None), (-99, None, 1)]
    rows += [
        (-99, [0.0] * 11 + [invalid_value], 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    assert_same_rows(
        collect_rows(vector_codes(spark, write_embeddings(tmp_path, rows))),
        reference_vector_codes(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert vector_codes(spark, write_embeddings(tmp_path, rows)).collect() == []


def test_short_vectors_are_zero_padded_and_small_inputs_decode_exactly(spark):
    vectors_df = spark.createDataFrame(
        [(1, [0.5, -1.0, 2.0]), (2, [0.25]), (3, [])], VECTORS_SCHEMA
    )
    compressed = compress_vectors(vectors_df, parts=2, rounds=1)
    decoded = dict(collect_rows(compressed.rows.select("vec_id", compressed.decode())))
    assert decoded == {1: [0.5, -1, 2, 0], 2: [0.25, 0, 0, 0], 3: [0] * 4}


def test_loaded_codebooks_decode_rows_and_assign_new_vectors_to_nearest_centroids(
    spark, tmp_path
):
    def make_vectors_df(values, *extra_rows):
        return spark.createDataFrame(
            [*enumerate(values.tolist()), *extra_rows], VECTORS_SCHEMA
        )

    train_vectors, new_vectors = np.random.default_rng(0).normal(size=(2, 300, 6))
    trained = compress_vectors(
        make_vectors_df(train_vectors), parts=2, entries=20, rounds=2, scale=100
    )
    trained.write(str(tmp_path / "[codes]"))
    loaded = read_compression(spark, str(tmp_path / "[codes]"))
    decoded = [
        dict(collect_rows(model.rows.select("vec_id", model.decode())))
        for model in (trained, loaded)
    ]
    assert decoded[0] == decoded[1] and len(decoded[0]) == len(train_vectors)

    parts = np.split(
        np.floor(100 * np.vstack([new_vectors, [1, 0, 0, 0, 0, 0]])).astype(int),
        2,
        axis=1,
    )
    sq_distances = np.stack(list(map(distances, parts, trained.codebooks)), axis=1)
    expected = zip(
        [*range(len(new_vectors)), None],
        sq_distances.argmin(axis=2).tolist(),
        sq_distances.min(axis=2).sum(axis=1).tolist(),
    )
    assert_same_rows(
        collect_rows(
            loaded.encode(
                make_vectors_df(new_vectors, (None, [1.0]), (7, None), (8, [math.nan]))
            )
        ),
        expected,
    )
    assert loaded.encode(make_vectors_df(new_vectors[:0])).collect() == []
    with pytest.raises(ValueError, match="cannot encode"):
        loaded.encode(make_vectors_df(np.zeros((1, 7))))


def test_empty_codebooks_round_trip_and_reject_encoding(spark, tmp_path):
    compress_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).write(str(tmp_path))
    loaded = read_compression(spark, str(tmp_path))
    assert loaded.codebooks.shape == (4, 0, 1) and loaded.rows.collect() == []
    with pytest.raises(ValueError, match="cannot encode"):
        loaded.encode(spark.createDataFrame([(1, [0.5])], VECTORS_SCHEMA))


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 4)], VECTORS_SCHEMA))


@pytest.mark.parametrize(("spread", "offset"), [(2, 0), (1000, 0), (3, 2**29)])
def test_distance_bound_pruning_does_not_change_assignments(spread, offset):
    parts = (
        np.random.default_rng(spread).integers(-spread, spread + 1, (3000, 3)) + offset
    )
    history = parts[None, :40]
    groups = group_entries(parts[:40])
    bounds = init_bounds(len(parts), len(groups))
    costs = []
    for _ in range(12):
        costs.append(reassign(parts, bounds, history, groups))
        assert (
            bounds.code.tolist()
            == distances(parts, history[-1]).argmin(axis=1).tolist()
        )
        history = np.concatenate([history, [update_centroids(parts, history[-1])]])
    assert costs[-1] < costs[0] / 3


def test_oscillating_centroid_does_not_trigger_distance_recomputation():
    # The centroid's cumulative drift far exceeds the gap of 80 between the two distances.
    parts = np.array([[10]])
    groups = [np.array([0]), np.array([1])]
    bounds = init_bounds(1, 2)
    history = np.array([[[0], [100 + 60 * (step % 2)]] for step in range(9)])
    assert [reassign(parts, bounds, history[:end], groups) for end in range(1, 10)] == [
        3
    ] + [0] * 8
    assert bounds.lower_round.tolist() == [[0, 0]]
