"""Personal data (PII) detection with weak supervision (Ratner et al., 2016), using only native Spark expressions.

Regexes extract candidate spans, and labeling functions vote on them. Expectation-maximisation estimates each
function's accuracy from the votes alone, and the resulting soft labels train the final classifier. Both models are
fitted on a bounded-size table of counts per distinct combination of votes and features, aggregated in Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from picturemill.llm.corpus import (
    contains_any,
    bind_once,
    materialize_and_cleanup,
    text_or_empty,
)
from picturemill.llm.logistic import fit_logistic, sigmoid
from picturemill.llm.personal_data_labelers import (
    FINDERS,
    CandidateFinder,
    is_well_formed,
    labeling_functions,
    shape_features,
)
from picturemill.operators.grouping import count_by

KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))
BASE_KINDS = tuple(finder.kind for finder in FINDERS if finder.is_base)

_CONTEXT_CHARS = 40


@dataclass(frozen=True)
class LabelModel:
    """Models each labeling function's accuracy, assuming independent errors (Dawid and Skene, 1979).

    ``balance`` is the prior probability that a candidate is personal data. Each labeling function has a prior
    accuracy of ``trust``, weighted by a pseudo-count of ``prior_votes``.
    """

    balance: float = 0.3
    trust: float = 0.85
    prior_votes: float = 20.0

    def posterior(self, votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
        return sigmoid(
            votes @ np.log(accuracies / (1 - accuracies))
            + math.log(self.balance / (1 - self.balance))
        )

    def fit(
        self, votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
    ) -> np.ndarray:
        """Estimate accuracies from vote patterns and their counts, ignoring single-vote rows as uninformative."""
        counts = counts * (np.abs(votes).sum(axis=1) > 1)
        accuracies = np.full(votes.shape[1], self.trust)
        while True:
            posteriors = self.posterior(votes, accuracies)[:, None]
            expected_correct = counts @ (
                (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
            )
            updated = (expected_correct + self.trust * self.prior_votes) / (
                counts @ np.abs(votes) + self.prior_votes
            )
            if np.abs(updated - accuracies).max() < tolerance:
                return updated
            accuracies = updated


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a candidate's ``votes`` and ``traits``. Also stores the label model's ``accuracies``."""

    accuracies: dict[str, float]
    weights: tuple[float, ...]

    def probability(self) -> Column:
        terms = zip_with(
            concat("votes", "traits"),
            lit(list(self.weights)),
            lambda value, weight: value * weight,
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def train_span_classifier(
    candidates: DataFrame, label_model: LabelModel = LabelModel()
) -> SpanClassifier:
    """Fit the label model to the output of ``label_candidates``, then train the classifier on its soft labels."""
    labeler_names = list(labeling_functions())
    n_features = len(KINDS) + len(shape_features())
    pattern_counts = count_by(candidates, ["votes", "traits"]).collect()
    table = np.array(
        sorted([*votes, *traits, n] for votes, traits, n in pattern_counts), float
    )
    table = table.reshape(-1, len(labeler_names) + n_features + 1)
    votes = table[:, : len(labeler_names)]
    features = table[:, :-1]
    counts = table[:, -1]
    accuracies = label_model.fit(votes, counts)
    weights = fit_logistic(
        features,
        label_model.posterior(votes, accuracies),
        counts * votes.any(axis=1),
        ridge=0.05,
    )
    return SpanClassifier(
        dict(zip(labeler_names, accuracies.tolist())), tuple(weights.tolist())
    )


def find_personal_data(
    docs: DataFrame, threshold: float = 0.5, label_model: LabelModel = LabelModel()
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``, sorted by start offset and then in ``KINDS`` order.

    A span has ``start`` and an exclusive ``end`` in code points, ``kind``, ``is_base`` and ``probability``.
    Well-formed e-mail and IP addresses, card numbers and international phone numbers are base spans: they are always
    reported, even if they overlap. The classifier adds candidates that score above ``threshold``, except those
    fully contained in another span.

    Null and empty texts have no spans. Each row gets its own result, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows. Texts are read once, without truncation, and only
    candidates are shuffled.
    """
    rows = materialize_and_cleanup(
        extract_candidates(docs).withColumn("row", monotonically_increasing_id())
    )
    candidates = materialize_and_cleanup(label_candidates(rows))
    scored = candidates.withColumn(
        "probability", train_span_classifier(candidates, label_model).probability()
    )
    accepted = scored.filter(col("is_base") | (col("probability") > threshold))

    span_window = Window.partitionBy("row").orderBy(
        "start", *map(desc, ("end", "is_base", "probability")), "finder"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = accepted.withColumn("reached", max_previous_end).filter(
        "is_base OR reached IS NULL OR reached < end"
    )

    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("kind_order")
    sorted_spans = sort_array(
        collect_list(
            struct("start", kind_order, "end", "kind", "is_base", "probability")
        )
    )
    spans = deduplicated.groupBy("row").agg(
        transform(sorted_spans, lambda span: span.dropFields("kind_order")).alias(
            "spans"
        )
    )
    return rows.join(spans, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def extract_candidates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and, for each finder, the matched ``values`` and the unmatched ``gaps`` around them."""

    def find_matches(finder: CandidateFinder) -> Column:
        text = text_or_empty()
        may_match = contains_any(text, finder.clues)

        def with_gaps(values: Column) -> Column:
            gaps = when(
                size(values) > 0, transform(split(text, finder.pattern), _describe_gap)
            )
            return struct(values.alias("values"), gaps.alias("gaps"))

        return bind_once(
            when(may_match, regexp_extract_all(text, lit(finder.pattern), 0)), with_gaps
        )

    return docs.select("doc_id", array(*map(find_matches, FINDERS)).alias("searches"))


def _describe_gap(gap: Column) -> Column:
    head = substring(gap, 1, _CONTEXT_CHARS)
    tail = substring(gap, -_CONTEXT_CHARS, _CONTEXT_CHARS)
    return struct(length(gap).alias("length"), head.alias("head"), tail.alias("tail"))


def label_candidates(rows: DataFrame) -> DataFrame:
    """Return one row per match from ``extract_candidates``, with its offsets, ``votes`` and features (``traits``)."""
    searches = rows.select(
        "row", posexplode("searches").alias("finder", "search")
    ).filter("search.gaps IS NOT NULL")
    searches = searches.selectExpr(
        "row", "finder", "search.values AS value", "search.gaps AS gap"
    )
    searches = searches.withColumn("after", F.slice("gap.head", 2, size("value")))
    matches = searches.select(
        "row", "finder", posexplode(arrays_zip("value", "gap", "after"))
    )
    matches = matches.select("row", "finder", "pos", "col.*").filter(
        "value IS NOT NULL"
    )
    cumulative_window = (
        Window.partitionBy("row", "finder")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = matches.withColumns(
        {
            "end": F.sum(col("gap.length") + length("value")).over(cumulative_window),
            "kind": lit([finder.kind for finder in FINDERS])[col("finder")],
            "before": col("gap.tail"),
        }
    )
    features = [*(col("kind") == kind for kind in KINDS), *shape_features().values()]
    return spans.withColumn("well_formed", is_well_formed()).select(
        "row",
        "finder",
        "kind",
        (col("end") - length("value")).alias("start"),
        "end",
        (
            lit([finder.is_base for finder in FINDERS])[col("finder")]
            & col("well_formed")
        ).alias("is_base"),
        array(*labeling_functions().values()).alias("votes"),
        array(*features).cast("array<int>").alias("traits"),
    )
