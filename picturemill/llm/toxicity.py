"""Toxicity scoring using maximal-scoring segments of token log-odds, calibrated with extreme-value statistics."""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    greatest,
    lit,
    log,
    log1p,
    transform,
)

from picturemill.llm.arrays import (
    GOLDEN_RATIO,
    WIDE_BATCH_BYTES,
    batch_udf,
    split_batches_by_size,
    hash_bytes,
    list_array,
    offsets_to_run_ids,
    find_run_offsets,
    sum_runs,
    struct_array,
)
from picturemill.llm.corpus import materialize_and_cleanup
from picturemill.llm.logistic import fit_logistic
from picturemill.llm.substring_dedup import remove_repeated_passages
from picturemill.llm.tokens import WORDS_WITHOUT_PUNCTUATION, Tokens
from picturemill.llm.training import MAX_EXAMPLES, sample_labelled_examples
from picturemill.operators.grouping import count_by

# A word's terms are the full word and its byte prefixes, so rare inflections share statistics with their stem.
# Terms are hashed into 2**24 buckets, which bounds the model size without dropping any term.
_STEM_BYTES = (4, 6)
_TERM_BITS = 24
# Minimum number of consecutive words shared with an earlier example to count as duplicate text.
_DEDUP_WINDOW_WORDS = 5

_SEGMENTS_TYPE = "struct<n_tokens:bigint,segments:array<struct<start:bigint,end:bigint,score:double>>>"


@dataclasses.dataclass(frozen=True)
class Lexicon:
    """Toxic and clean document frequencies for the sorted ``terms``, with the total term count of each class.

    A Dirichlet prior adds ``prior`` pseudocounts to every term, split in proportion to class size. A term is
    considered toxic if its log-odds exceed ``least_odds`` by two standard errors. All other terms are pooled and
    share a slightly negative log-odds, ``drift``, which terminates segments.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: int
    clean_total: int
    prior: float
    drift: float = -0.02
    least_odds: float = math.log(2)

    def log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        toxic_fraction = (self.toxic_total + 1) / (
            self.toxic_total + self.clean_total + 2
        )
        toxic = toxic + self.prior * toxic_fraction
        clean = clean + self.prior * (1 - toxic_fraction)
        log_ratio = np.log(toxic / toxic_fraction) - np.log(
            clean / (1 - toxic_fraction)
        )
        return np.where(
            log_ratio - 2 * np.sqrt(1 / toxic + 1 / clean) > self.least_odds,
            log_ratio,
            self.drift,
        )

    def with_terms(
        self, terms: np.ndarray, toxic: np.ndarray, clean: np.ndarray
    ) -> Lexicon:
        """Return a copy with these terms and a re-estimated ``drift``. ``terms`` must include all toxic terms."""
        is_toxic = self.log_odds(toxic, clean) > 0
        toxic_remainder = 1 - toxic[is_toxic].sum() / (self.toxic_total + 1)
        clean_remainder = 1 - clean[is_toxic].sum() / (self.clean_total + 1)
        drift = min(self.drift, math.log(toxic_remainder / clean_remainder))
        return dataclasses.replace(
            self, terms=terms, toxic=toxic, clean=clean, drift=drift
        )

    def token_scores(self, tokens: Tokens, labels: np.ndarray | None) -> np.ndarray:
        """Return the maximum log-odds over each token's terms, using leave-one-out counts if ``labels`` is given."""
        scores = np.full(len(tokens.starts), self.drift)
        in_lexicon = np.zeros(1 << _TERM_BITS, bool)
        in_lexicon[self.terms] = True
        for terms in _hash_terms(tokens):
            positions = np.flatnonzero(in_lexicon[terms])
            term_indices = np.searchsorted(self.terms, terms[positions])
            toxic = self.toxic[term_indices]
            clean = self.clean[term_indices]
            if labels is not None:
                token_labels = labels[
                    np.searchsorted(tokens.offsets, positions, "right") - 1
                ]
                toxic = toxic - token_labels
                clean = clean - (1 - token_labels)
            scores[positions] = np.maximum(
                scores[positions], self.log_odds(toxic, clean)
            )
        return scores

    def segments(
        self, texts: pa.Array, labels: pa.Array | None = None
    ) -> pa.StructArray:
        """Return each text's token count and maximal-scoring segments, with start and end offsets in code points."""
        tokens = Tokens(texts, WORDS_WITHOUT_PUNCTUATION, lower=True)
        scores = self.token_scores(
            tokens, None if labels is None else labels.to_numpy()
        )
        token_segments = [
            (start + first, start + end, score)
            for start, stop in zip(
                tokens.offsets[:-1].tolist(), tokens.offsets[1:].tolist()
            )
            for first, end, score in find_maximal_segments(scores[start:stop])
        ]
        starts, ends, segment_scores = np.array(token_segments).reshape(-1, 3).T
        starts = starts.astype(np.int64)
        ends = ends.astype(np.int64)
        offsets = np.searchsorted(starts, tokens.offsets)

        continuation_offsets = np.flatnonzero(
            np.frombuffer(tokens.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                tokens.text_offsets[offsets_to_run_ids(offsets)],
                tokens.starts[starts],
                tokens.ends[ends - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        segments = struct_array(
            start=start - text_start, end=end - text_start, score=segment_scores
        )
        return struct_array(
            n_tokens=tokens.counts, segments=list_array(offsets, segments)
        )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``start, end, score`` for all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999)."""
    positive = np.flatnonzero(scores > 0)
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    # Each entry is (start, end, prefix sum before, prefix sum after, index of the nearest entry with a smaller low).
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    ):
        end, predecessor = start + 1, len(stack) - 1
        while predecessor >= 0 and stack[predecessor][2] >= low:
            predecessor = stack[predecessor][4]
        while predecessor >= 0 and stack[predecessor][3] < high:
            merge_index = predecessor
            start, _, low, _, predecessor = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, end, low, high, predecessor))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


@dataclasses.dataclass(frozen=True)
class ExtremeValueDistribution:
    """Karlin-Altschul statistics for segment scores.

    The E-value, or expected number of segments scoring above ``s`` in ``n`` clean tokens, is
    ``rate * n * exp(-decay * s)``. A segment is significant if its E-value is at most ``significance``.
    """

    rate: float
    decay: float
    significance: float

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the negative log E-value."""
        return self.decay * score - log(self.rate * greatest(n_tokens, lit(1)))

    def passages(self, segmentation: Column) -> Column:
        def add_surprise(segment: Column) -> Column:
            return segment.withField(
                "surprise", self.surprise(segment.score, segmentation.n_tokens)
            )

        return F.filter(
            transform(segmentation.segments, add_surprise),
            lambda segment: segment.surprise >= -math.log(self.significance),
        )

    def evidence(self, segmentation: Column) -> Column:
        """Return log1p of the passages' total ``surprise`` above the significance threshold, or 0 if there are none."""
        threshold = -math.log(self.significance)
        return log1p(
            aggregate(
                self.passages(segmentation),
                lit(0.0),
                lambda acc, passage: acc + passage.surprise - threshold,
            )
        )


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    extremes: ExtremeValueDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` (the probability of label 1) and the significant ``passages`` of each full text.

        Rows are scored independently without a shuffle, so duplicates get the same score and empty input returns no
        rows. A null or empty text has no passages and gets the same score as a clean text.
        """
        segmentation = col("passages")
        logit = self.intercept + self.slope * self.extremes.evidence(segmentation)
        segmented = docs.withColumn(
            "passages", batch_udf(self.lexicon.segments, _SEGMENTS_TYPE)("text")
        )
        scored = segmented.withColumn("score", 1 / (1 + exp(-logit)))
        return scored.withColumn("passages", self.extremes.passages(segmentation))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    prior: float = 4.0,
    significance: float = 0.5,
) -> ToxicityModel:
    """Fit the model to at most ``max_examples`` documents that have a ``label`` in ``labels``.

    All sampled examples are used, but text shared by toxic near-duplicates counts only once toward a word's toxicity.
    Calibration uses leave-one-out scores. Null and duplicate rows are handled as in ``sample_labelled_examples``,
    and other columns are ignored. With no training examples, every text scores below 0.5.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    lexicon = _fit_lexicon(examples, prior)
    segmentation = col("found")
    segmented = materialize_and_cleanup(
        examples.select(
            "label",
            batch_udf(lexicon.segments, _SEGMENTS_TYPE)("text", "label").alias("found"),
        )
    )

    # Fit by maximum likelihood on the clean examples, smoothed with one pseudo-segment of score 1 in 100 tokens.
    total_score = aggregate(
        segmentation.segments.score, lit(0.0), lambda acc, score: acc + score
    ).cast("decimal(20,6)")
    totals = (
        segmented.filter("label = 0")
        .agg(
            F.sum(F.size(segmentation.segments)),
            F.sum(total_score),
            F.sum(segmentation.n_tokens),
        )
        .first()
    )
    n_segments, total_score, n_tokens = (
        float(value or 0) + pseudocount
        for value, pseudocount in zip(totals, (1, 1, 100))
    )
    distribution = ExtremeValueDistribution(
        n_segments / n_tokens, n_segments / total_score, significance
    )

    # Rounding limits the log-scale evidence to a few thousand distinct values. Two synthetic examples anchor the fit.
    histogram = count_by(
        segmented, [F.round(distribution.evidence(segmentation), 2), "label"]
    ).collect()
    evidence, targets, counts = np.array(
        [(0.0, 0, 1), (4.0, 1, 1), *sorted(map(tuple, histogram))]
    ).T
    intercept, slope = fit_logistic(
        np.stack([np.ones_like(evidence), evidence], axis=1),
        targets,
        counts,
        ridge=0.01,
    )
    return ToxicityModel(lexicon, distribution, float(intercept), float(slope))


def _hash_terms(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all tokens, first for the full word and then for each prefix length."""
    yield (tokens.hashes() >> (64 - _TERM_BITS)).view(np.int64)
    for size in _STEM_BYTES:
        stem_hashes = hash_bytes(
            tokens.data, tokens.starts, np.minimum(tokens.ends, tokens.starts + size)
        )
        yield ((stem_hashes + size) * GOLDEN_RATIO >> (64 - _TERM_BITS)).view(np.int64)


def _remove_copied_text(examples: DataFrame) -> DataFrame:
    """Return each example's ``text``, removing passages seen in earlier examples if they make up over half its words.

    Without this, every rare word in a heavily duplicated toxic text would appear toxic. Text added to a shared
    template or footer still counts in full, as does a phrase that recurs in otherwise different texts.
    """
    texts = examples.selectExpr("order AS doc_id", "text")
    deduplicated = remove_repeated_passages(texts, _DEDUP_WINDOW_WORDS).filter(
        "2 * n_removed > n_words"
    )
    joined = texts.join(
        deduplicated.selectExpr("doc_id", "text AS rest"), "doc_id", "left"
    )
    return joined.selectExpr("coalesce(rest, text) AS text")


def _fit_lexicon(examples: DataFrame, prior: float) -> Lexicon:
    """Count all terms in Spark and collect only those that are toxic, or would be with one clean example left out."""
    count_cols = ("clean", "toxic_with_copies", "toxic")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, size=WIDE_BATCH_BYTES):
            tokens = Tokens(batch["text"], WORDS_WITHOUT_PUNCTUATION, lower=True)
            row_ids = offsets_to_run_ids(tokens.offsets)
            pairs = np.sort(
                np.concatenate([terms << 32 | row_ids for terms in _hash_terms(tokens)])
            )
            terms, row_ids = np.divmod(pairs[find_run_offsets(pairs)[:-1]], 1 << 32)
            offsets, kinds = find_run_offsets(terms), batch["kind"].to_numpy()[row_ids]
            counts = {
                name: sum_runs(kinds == kind, offsets)
                for kind, name in enumerate(count_cols)
            }
            yield pa.record_batch({"term": terms[offsets[:-1]], **counts})

    deduplicated_toxic = materialize_and_cleanup(
        _remove_copied_text(examples.filter("label = 1"))
    ).withColumn("kind", lit(count_cols.index("toxic")))
    texts = examples.selectExpr("text", "label AS kind").union(deduplicated_toxic)
    partial_counts = texts.mapInArrow(
        count_terms, ", ".join(f"{name} bigint" for name in ("term", *count_cols))
    )
    counts = materialize_and_cleanup(
        partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )
    totals = (
        total or 0
        for total in counts.agg(F.sum("toxic_with_copies"), F.sum("clean")).first()
    )
    empty_lexicon = Lexicon(*np.empty((3, 0), np.int64), *totals, prior)

    @arrow_udf("boolean")
    def is_candidate_term(toxic: pa.Array, clean: pa.Array) -> pa.Array:
        log_odds = (
            empty_lexicon.log_odds(
                toxic.to_numpy(), np.maximum(clean.to_numpy() - n_left_out, 0)
            )
            for n_left_out in (0, 1)
        )
        return pa.array(np.maximum(*log_odds) > 0)

    candidates = (
        counts.filter("toxic > 0")
        .filter(is_candidate_term("toxic", "clean"))
        .select("term", "toxic", "clean")
    )
    return empty_lexicon.with_terms(
        *(column.to_numpy() for column in candidates.toArrow().sort_by("term").columns)
    )
