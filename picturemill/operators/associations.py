"""Tag co-occurrence and association rules between image traits and tags. Stored tags count regardless of votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr

from picturemill.operators.colors import NamedColor, with_color_names
from picturemill.operators.graph import connected_components
from picturemill.operators.grouping import (
    attach,
    count_by,
    repartition_for_compute,
    top_per_group,
)
from picturemill.operators.overlap import symmetrize_pairs, find_overlapping_pairs
from picturemill.scratch import materialize

MIN_COOCCURRENCES = 3


def _explode_tags(records: DataFrame) -> DataFrame:
    """Explode tags into a materialized DataFrame of ``image_id, n_tags, position, tag``."""
    tag_lists = records.selectExpr("image_id", "map_keys(tags) AS tags")
    return materialize(
        tag_lists.selectExpr(
            "image_id", "size(tags) AS n_tags", "posexplode(tags) AS (position, tag)"
        )
    )


def tag_cooccurrence(
    records: DataFrame, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Return tag pairs that share at least ``min_cooccurrences`` records, with their Jaccard similarity and lift."""
    image_tags = _explode_tags(records)
    n_tagged = image_tags.filter("position = 0").count()
    return find_overlapping_pairs(
        image_tags.select("tag", "image_id"), min_cooccurrences
    ).selectExpr(
        "id_a AS tag_a",
        "id_b AS tag_b",
        "n_common AS n_both",
        "n_a",
        "n_b",
        "jaccard",
        f"n_common * {n_tagged}D / (double(n_a) * n_b) AS lift",
    )


def suggest_tags(
    records: DataFrame, k: int = 3, min_cooccurrences: int = MIN_COOCCURRENCES
) -> DataFrame:
    """Suggest the top ``k`` new tags per image, ranked by the best rule confidence from any of its existing tags.

    An image with ``m`` tags needs only the top ``m + k - 1`` rules per tag. Rules are therefore bucketed by
    rank into tiers of doubling size, and each image is joined only to the tiers it may need.
    """
    image_tags = _explode_tags(records)
    (max_tags,) = image_tags.agg(F.max("n_tags")).first()
    pairs = find_overlapping_pairs(
        image_tags.select("tag", "image_id"), min_cooccurrences
    )
    rules = symmetrize_pairs(pairs, "n_common").selectExpr(
        "id AS because_of", "other AS tag", "n_common / n AS score"
    )
    ranked_rules = top_per_group(
        rules, ["because_of"], [desc("score"), "tag"], (max_tags or 1) + k - 1
    )
    tier_template = "length(bin((%s) + 7))"
    probes = image_tags.selectExpr(
        "image_id", "tag AS because_of", f"n_tags + {k - 1} AS depth"
    ).selectExpr(
        "*",
        f"explode(sequence({tier_template % 1}, {tier_template % 'depth'})) AS tier",
    )
    candidates = (
        repartition_for_compute(probes, "image_id", "because_of")
        .join(
            ranked_rules.selectExpr("*", f"{tier_template % 'rank'} AS tier"),
            ["because_of", "tier"],
        )
        .filter("rank <= depth")
        .join(image_tags.select("image_id", "tag"), ["image_id", "tag"], "left_anti")
        .groupBy("image_id", "tag")
        .agg(expr("min(struct(-score AS loss, because_of)) AS best"))
        .selectExpr("image_id", "tag", "-best.loss AS score", "best.because_of")
    )
    return top_per_group(candidates, ["image_id"], [desc("score"), "tag"], k).select(
        "image_id", "rank", "tag", "score", "because_of"
    )


def tag_groups(
    records: DataFrame,
    min_jaccard: float = 0.15,
    min_cooccurrences: int = MIN_COOCCURRENCES,
) -> DataFrame:
    """Group strongly co-occurring tags into connected components, each labelled with its smallest tag."""
    image_tags = _explode_tags(records).select("tag", "image_id")
    edges = find_overlapping_pairs(image_tags, min_cooccurrences, min_jaccard).select(
        "id_a", "id_b"
    )
    non_root_tags = connected_components(edges).toDF("tag", "leader")
    grouped_tags = count_by(image_tags, ["tag"], "n_images").join(
        non_root_tags, "tag", "left"
    )
    grouped_tags = grouped_tags.selectExpr(
        "tag", "coalesce(leader, tag) AS group_tag", "n_images"
    )
    non_root_counts = count_by(
        non_root_tags, [col("leader").alias("group_tag")], "n_followers"
    )
    return attach(grouped_tags, non_root_counts, ["group_tag"], "left").selectExpr(
        "tag", "group_tag", "coalesce(n_followers, 0) + 1 AS group_size", "n_images"
    )


_TRAIT_COLUMNS = ["trait_1", "trait_2", "trait_3"]


def _count_trait_sets(df: DataFrame, count_col: str, *group_cols: str) -> DataFrame:
    """Count the rows containing each itemset of one to three ``traits``. The ``traits`` arrays must be sorted."""
    tail_template = "array_prepend(slice(traits, %s, size(traits)), NULL)"
    return (
        repartition_for_compute(count_by(df, ["traits", *group_cols]))
        .selectExpr("*", "posexplode(traits) AS (first, trait_1)")
        .selectExpr(
            "*", f"posexplode({tail_template % 'first + 2'}) AS (second, trait_2)"
        )
        .selectExpr(
            "*",
            f"explode(if(second = 0, array(NULL), {tail_template % 'first + second + 2'})) AS trait_3",
        )
        .groupBy(*_TRAIT_COLUMNS, *group_cols)
        .agg(F.sum("n").alias(count_col))
    )


def mine_tagging_rules(
    records: DataFrame,
    named_colors: Sequence[NamedColor],
    min_records: int = 5,
    support_divisor: int = 500,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules that predict a tag from up to three traits (colour names, orientation, country).

    A rule must be supported by at least ``min_records`` records and ``1 / support_divisor`` of all tagged records.
    Traits are combined for a tag only if each meets that support with the tag on its own (Apriori pruning).
    """
    traits_expr = """sort_array(array_compact(concat(
        transform(color_names, name -> 'color:' || name),
        array('orientation:' || orientation, 'country:' || origin_country))))"""
    baskets = with_color_names(records, named_colors).selectExpr(
        f"{traits_expr} AS traits", "map_keys(tags) AS tags"
    )
    baskets = materialize(baskets.filter("size(tags) > 0"))
    n_tagged = baskets.count()
    min_support = max(min_records, -(-n_tagged // support_divisor))

    tag_traits = baskets.selectExpr("traits", "explode(tags) AS tag")
    frequent_traits_by_tag = (
        count_by(
            tag_traits.selectExpr(
                "tag", "explode(array_append(traits, NULL)) AS trait"
            ),
            ["tag", "trait"],
        )
        .filter(f"n >= {min_support}")
        .groupBy("tag")
        .agg(collect_list("trait").alias("partners"), F.max("n").alias("n_tag"))
    )
    candidates = attach(tag_traits, frequent_traits_by_tag, ["tag"], "left").withColumn(
        "traits", expr("filter(traits, trait -> array_contains(partners, trait))")
    )
    rule_counts = _count_trait_sets(candidates, "n_both", "tag", "n_tag").filter(
        f"n_both >= {min_support}"
    )
    antecedent_counts = _count_trait_sets(baskets, "n_traits").filter(
        f"n_traits >= {min_support}"
    )
    return (
        attach(rule_counts, antecedent_counts, _TRAIT_COLUMNS)
        .selectExpr(
            *_TRAIT_COLUMNS,
            "tag",
            "n_traits",
            "n_both",
            "n_both / n_traits AS confidence",
            f"confidence * {n_tagged} / n_tag AS lift",
        )
        .filter(col("confidence") >= min_confidence)
    )
