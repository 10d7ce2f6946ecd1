"""Models that predict user favourites and image tags."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    desc,
    exp,
    expr,
    floor,
    inline,
    lit,
    map_keys,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from picturemill.functions.colors import extract_channels
from picturemill.operators.grouping import (
    attach,
    count_by,
    repartition_for_compute,
    top_per_group,
)
from picturemill.scratch import materialize

FEATURE_KINDS = ("color", "orientation", "country")
# Pseudocounts that smooth each rate towards its prior, so that small samples cannot dominate it.
FAVORITE_SMOOTHING = 10
TAG_SMOOTHING = 5


def is_held_out(key: Column) -> Column:
    """Return whether a key is in the holdout set (3/16 of keys), using a hash to make the split deterministic."""
    return md5(key) < "3"


def _extract_features(levels: int) -> Column:
    """Return a record's distinct ``kind, cue`` features: hashes of its quantized colours, orientation and country."""
    bin_width = -(-256 // levels)

    def encode_color(color: Column) -> Column:
        bin_hash = xxhash64(
            *(floor(channel / bin_width) for channel in extract_channels(color))
        )
        return struct(lit(0).alias("kind"), bin_hash.alias("cue"))

    metadata_features = expr(
        "array((1 AS kind, xxhash64(1, orientation) AS cue), (2 AS kind, xxhash64(2, origin_country) AS cue))"
    )
    return concat(array_distinct(transform("palette", encode_color)), metadata_features)


def predict_favorites(states: DataFrame, records: DataFrame) -> DataFrame:
    """Predict the ``probability`` that a user favourites an image, for the holdout split of the checkbox ``states``.

    Fits a logistic regression on the user's favourite rate, the image's favourite rate, and the user's affinity for
    its colours, orientation and country. Training examples use leave-one-out features to avoid target leakage.
    """
    images = materialize(
        records.select("image_id", _extract_features(levels=4).alias("cues"))
    )
    examples = materialize(
        states.join(images, "image_id", "left_semi")
        .withColumn(
            "shown", (~is_held_out(concat_ws(":", "user_id", "image_id"))).cast("int")
        )
        .selectExpr(
            "user_id",
            "image_id",
            "is_favorite",
            "shown",
            "shown * int(is_favorite) AS ticked",
        )
    )
    n_train, n_positive = (
        n or 0 for n in examples.agg(F.sum("shown"), F.sum("ticked")).first()
    )
    base_rate = (n_positive + 0.5) / (n_train + 1)
    output_cols = ["user_id", "image_id", "is_favorite"]
    if n_positive in (0, n_train):
        return examples.filter("shown = 0").select(
            *output_cols, lit(base_rate).alias("probability")
        )

    featurized = materialize(_with_favorite_features(examples, images, base_rate))
    training = featurized.filter("shown = 1").select(
        "ticked", array_to_vector(col("features")).alias("features")
    )
    model = LogisticRegression(
        labelCol="ticked", maxIter=20, regParam=1e-4, tol=1e-4
    ).fit(training)
    terms = (
        col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return featurized.filter("shown = 0").select(
        *output_cols, probability.alias("probability")
    )


def _count_training_outcomes(examples: DataFrame, *keys: str) -> DataFrame:
    """Count training examples (``shown``) and positive labels (``ticked``) per group, as a ``tally`` struct."""
    return examples.groupBy(*keys).agg(
        expr("(sum(shown) AS shown, sum(ticked) AS ticked) AS tally")
    )


def _with_favorite_features(
    examples: DataFrame, images: DataFrame, base_rate: float
) -> DataFrame:
    """Add a ``features`` column. Only holdout examples keep their ``image_id``.

    Each image's features and each user's per-feature counts are packed into a single row, which avoids shuffling
    an example once per feature.
    """

    def leave_one_out_counts(counts_expr: str) -> tuple[str, str]:
        return (
            f"(nvl({counts_expr}.shown, 0) - shown)",
            f"(nvl({counts_expr}.ticked, 0) - ticked)",
        )

    n_train, n_positive = leave_one_out_counts("tally")
    smoothed_rate = f"({n_positive} + {FAVORITE_SMOOTHING * base_rate}D) / ({n_train} + {FAVORITE_SMOOTHING})"
    enriched = materialize(
        attach(
            examples,
            images.join(_count_training_outcomes(examples, "image_id"), "image_id"),
            ["image_id"],
        )
        .withColumn("image_id", expr("if(shown = 0, image_id, NULL)"))
        .selectExpr(
            *examples.columns,
            "cues",
            f"{smoothed_rate} AS image_rate",
            "monotonically_increasing_id() AS case_id",
        )
    )
    training = enriched.filter("shown = 1").selectExpr(
        "user_id", "shown", "ticked", "explode(cues.cue) AS cue"
    )
    counts_map = expr("map_from_entries(collect_list((cue, tally))) AS by_cue")
    feature_counts = (
        repartition_for_compute(
            _count_training_outcomes(training, "user_id", "cue"), "user_id"
        )
        .groupBy("user_id")
        .agg(counts_map)
    )
    user_stats = materialize(
        _count_training_outcomes(enriched, "user_id").join(
            feature_counts, "user_id", "left"
        )
    )
    exploded = (
        enriched.join(user_stats, "user_id")
        .withColumn("user_rate", expr(smoothed_rate))
        .select("*", inline("cues"))
    )

    n_train, n_positive = leave_one_out_counts("by_cue[cue]")
    residual = (
        f"({n_positive} - user_rate * {n_train}) / ({n_train} + {FAVORITE_SMOOTHING})"
    )
    affinities = (
        expr(f"sum(if(kind = {kind}, {residual}, 0)) AS {name}")
        for kind, name in enumerate(FEATURE_KINDS)
    )
    aggregated = exploded.groupBy(
        *examples.columns, "case_id", "user_rate", "image_rate"
    ).agg(*affinities)
    log_odds = [
        f"ln({entity}_rate / (1 - {entity}_rate))" for entity in ("user", "image")
    ]
    return aggregated.selectExpr(
        *examples.columns,
        f"array({', '.join([*log_odds, *FEATURE_KINDS])}) AS features",
    )


def predict_tags(records: DataFrame, k: int = 3) -> DataFrame:
    """Predict the top ``k`` tags for each untagged or holdout record with a palette.

    A tag's score is its base rate plus the sum of all positive gains in that rate from the record's features.
    A tag is pruned only if it would score below the ``k`` most frequent tags even if every feature of the record
    contributed the tag's largest gain.
    """
    images = materialize(
        records.filter("size(palette) > 0")
        .select(
            "image_id",
            sort_array(_extract_features(levels=6)["cue"]).alias("cues"),
            map_keys("tags").alias("tags"),
        )
        .withColumn("held_out", (size("tags") > 0) & is_held_out(col("image_id")))
        .selectExpr("*", "size(tags) > 0 AND NOT held_out AS trains")
    )
    training = images.filter("trains")
    base_rates = count_by(training.selectExpr("explode(tags) AS tag"), ["tag"])
    base_rates = materialize(
        base_rates.selectExpr("tag", f"n / {max(training.count(), 1)} AS rate")
    )
    train_features = training.selectExpr("explode(cues) AS cue", "tags")
    cooccurrences = count_by(
        train_features.selectExpr("cue", "explode(tags) AS tag"), ["cue", "tag"]
    )
    gains = attach(
        cooccurrences.join(base_rates, "tag"),
        count_by(train_features, ["cue"], "n_cue"),
        ["cue"],
    ).selectExpr(
        "cue", "tag", "rate", f"(n - rate * n_cue) / (n_cue + {TAG_SMOOTHING}) AS gain"
    )
    model = materialize(gains.filter("gain > 0"))
    frequent_tags = base_rates.orderBy(desc("rate"), "tag").limit(k)

    targets = images.filter("NOT trains")
    feature_sets = materialize(
        targets.select("cues")
        .distinct()
        .withColumn("key", monotonically_increasing_id())
    )
    target_features = feature_sets.selectExpr(
        "key", "size(cues) AS n_cues", "explode(cues) AS cue"
    )
    can_reach_top_k = (
        expr("rate + n_cues * gain + 1e-9")
        >= frequent_tags.select(F.min("rate")).scalar()
    )
    pruned_gains = (
        target_features.drop("key")
        .distinct()
        .join(model, "cue")
        .filter(can_reach_top_k)
    )
    defaults = feature_sets.withColumn(
        "commonest", frequent_tags.selectExpr("collect_list((tag, rate))").scalar()
    )
    candidates = attach(
        repartition_for_compute(target_features, "key"), pruned_gains, ["cue", "n_cues"]
    ).select("key", "tag", "rate")
    scores = (
        candidates.union(defaults.select("key", inline("commonest")))
        .distinct()
        .join(target_features, "key")
        .join(model.drop("rate"), ["cue", "tag"], "left")
        .groupBy("key", "tag", "rate")
        .agg(expr("round(rate + coalesce(sum(gain), 0), 9) AS score"))
    )
    top_tags = top_per_group(scores, ["key"], [desc("score"), "tag"], k).join(
        feature_sets, "key"
    )
    return attach(targets, top_tags, ["cues"]).select(
        "image_id", "rank", "held_out", "tag", "score"
    )
