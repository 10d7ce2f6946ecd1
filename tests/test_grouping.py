import itertools
import random

import pytest
from pyspark.sql.functions import col, desc, floor

from picturemill.operators import grouping
from picturemill.operators.overlap import find_overlapping_pairs
from picturemill.plans import collection, images, users
from picturemill.scratch import materialize
from tests.support.settings import configured
from tests.support.tables import assert_same_rows, collect_rows


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_joining_hot_key_to_its_count_uses_skew_join(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    df = spark.range(90_000, numPartitions=6).selectExpr(
        "xxhash64(id)", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    with configured(spark, skew_join_conf):
        joined_df = grouping.attach(df, grouping.count_by(df, ["key"]), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    plan = get_query_plan(
        grouping.top_per_group(
            spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 2
        ),
        capsys,
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("2, Partial")


def test_scans_prune_columns_push_down_filters_and_parse_json_once(
    spark, sample_dir, capsys
):
    assert "ReadSchema: struct<file_name:string>" in get_query_plan(
        images.sample_for_tagging(spark, sample_dir), capsys
    )
    assert "file_bytes" not in get_query_plan(
        collection.enrichment_backlog(spark, sample_dir), capsys
    )
    plan = get_query_plan(users.favorite_orientation_share(spark, sample_dir), capsys)
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    assert plan.count("parseJson") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_positions_are_consecutive_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = grouping.with_position(spark.range(1000), [desc("id")])
    assert sorted(collect_rows(numbered_df)) == [
        (row_id, 1000 - row_id) for row_id in range(1000)
    ]


def test_running_totals_accumulate_across_chunks(spark):
    df = spark.range(100).selectExpr("id", "nullif(id % 2, 0) AS key")
    totals_df = grouping.with_running_total(
        df, ["key"], floor(col("id") / 7), ["id"], "id", "total"
    )
    assert dict(collect_rows(totals_df.select("id", "total"))) == {
        n: sum(range(n, -1, -2)) for n in range(100)
    }


@pytest.mark.parametrize(
    ("min_common", "min_jaccard"), [(2, 0.0), (3, 0.0), (3, 0.1), (2, 0.6)]
)
def test_overlapping_pairs_match_brute_force(
    spark, monkeypatch, min_common, min_jaccard
):
    monkeypatch.setattr("picturemill.operators.overlap.BLOCK_SIZE", 8)
    rng = random.Random(3)
    weights = [1 / (rank + 1) for rank in range(150)]
    sets = [
        set(rng.choices(range(150), weights, k=rng.choice([1, 3, 5, 12, 30, 400])))
        for _ in range(90)
    ]
    sets += sets[:5]
    expected = [
        (
            a,
            b,
            len(set_a & set_b),
            len(set_a),
            len(set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (a, set_a), (b, set_b) in itertools.combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= min_common
        and len(set_a & set_b) / len(set_a | set_b) >= min_jaccard
    ]
    memberships = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    memberships_df = materialize(
        spark.createDataFrame(memberships, "id int, element int")
    )
    pairs_df = find_overlapping_pairs(memberships_df, min_common, min_jaccard)
    assert expected
    assert_same_rows(collect_rows(pairs_df), expected)


def test_element_shared_by_all_sets_does_not_cause_join_explosion(spark):
    # A self-join on element -1 would produce five billion pairs.
    memberships_df = spark.range(100_000).selectExpr(
        "id", "explode(array(-1, id DIV 2)) AS element"
    )
    assert find_overlapping_pairs(memberships_df, 2).count() == 50_000
