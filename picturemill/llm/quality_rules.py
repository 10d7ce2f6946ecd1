"""Quality rules whose thresholds adapt to each language and source, in native expressions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    greatest,
    grouping_id,
    hypot,
    least,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from picturemill.llm.corpus import (
    SPACE,
    WORD,
    document_key,
    filter_kept_rows,
    bind_once,
    materialize_and_cleanup,
    text_or_empty,
)
from picturemill.operators.grouping import attach, count_by

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# No corpus makes these acceptable: fewer than ten words, or over a fifth of them in repeated windows.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# The ratio between the ends of a sketch's bucket. A quantile is off by half a percent of its value at most.
_BUCKET_GROWTH = 1.01


@dataclass(frozen=True)
class QualityRule:
    """A ratio of two counts that must stay near the median of a document's peers.

    The unit of distance is the peers' interquartile range, but at least ``least_spread``, since the range of a
    ratio that is mostly 0 says nothing. ``noise`` is the standard deviation that a single unit of the denominator
    has by chance; it gives short texts the room that they need.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    noise: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule(
        "word_length",
        "word_chars",
        "n_words",
        least_spread=0.5,
        noise=3.0,
        two_sided=True,
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.02, noise=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.05, noise=0.2),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", least_spread=0.1, noise=0.3
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", least_spread=0.05, noise=1.0
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    tolerance: float = 3.0,
    min_peers: int = 50,
) -> DataFrame:
    """For every row its ``key``, the counts of ``measure``, ``base_failed``, the ``broken_rules`` and ``kept``.

    A rule is broken if its ratio is over ``tolerance`` units from the median of the row's peers: the rows of its
    language and source that pass the base rules, or with fewer than ``min_peers`` of them, those of its language,
    or else all. Nothing is dropped just for being in a tail, so a clean group keeps all its rows.

    A null language or source is a group like any other. Null and empty texts have counts of 0 and fail the base
    rules. Repeated rows each count and each get a row. Other columns are ignored, and an empty table gives no rows.
    Texts of any length are counted whole, and only the counts are shuffled.
    """
    counts = compute_text_stats(
        docs.select(
            "doc_id",
            document_key("lang", "source").alias("key"),
            "lang",
            "source",
            "text",
        )
    )
    counts = materialize_and_cleanup(
        counts.withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
    )
    norms = compute_peer_quartiles(
        sketch_ratios(counts.filter("NOT base_failed"), rules), min_peers
    )
    broken = array_compact(
        array(*(when(_violates_rule(rule, tolerance), rule.name) for rule in rules))
    )
    judged = (
        attach(counts, norms, ["lang", "source"], "left")
        .withColumn("broken_rules", broken)
        .drop("quartiles")
    )
    return judged.withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))


def drop_by_quality_rules(docs: DataFrame, **settings) -> DataFrame:
    """The rows that ``apply_quality_rules`` keeps, with all their columns; of repeated rows, one."""
    return filter_kept_rows(
        docs, document_key("lang", "source"), apply_quality_rules(docs, **settings)
    )


def compute_text_stats(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over all of it. Other columns stay, unless a count has their name.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines with a word, and ``n_dup_lines`` those that
    equal an earlier one. ``n_repeat_words`` counts the words in windows of five that occur more than once.
    """
    text = text_or_empty()
    split = rows.select(
        struct("*").alias("row"),
        array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_capitals": col("n_capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    others = (
        col("row")[name].alias(name)
        for name in rows.columns
        if name != "text" and name not in counts
    )
    counted = split.select(
        "row", *(count.cast("bigint").alias(name) for name, count in counts.items())
    )
    return counted.select(*others, *counts)


def sketch_ratios(counts: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """A quantile sketch (DDSketch, Masson et al., 2019) for each ``lang``, ``source`` and ``rule``.

    A sketch is the number ``n`` of ratios in each ``bucket`` of a logarithmic scale, null for a ratio of 0. Sketches
    merge by adding, without further error and in any order: those of tasks, of sources, or of separate corpora.
    """
    ratios = create_map(
        *(part for rule in rules for part in (lit(rule.name), rule.ratio))
    )
    values = counts.select(
        "lang", "source", explode(ratios).alias("rule", "ratio")
    ).filter("ratio IS NOT NULL")
    return count_by(
        values,
        ["lang", "source", "rule", ceil(log(_BUCKET_GROWTH, "ratio")).alias("bucket")],
    )


def compute_peer_quartiles(sketches: DataFrame, min_peers: int) -> DataFrame:
    """For each ``lang`` and ``source``, the ``quartiles`` by rule of the narrowest group that is large enough."""
    keys = ["rule", "bucket", "lang", "source"]
    group = ["level", "lang", "source"]
    merged = sketches.groupingSets([keys, keys[:3], keys[:2]], *keys)
    merged = merged.agg(grouping_id().alias("level"), F.sum("n").alias("n"))
    sketch = Window.partitionBy(*group, "rule")
    ranked = merged.withColumn(
        "share", F.sum("n").over(sketch.orderBy("bucket")) / F.sum("n").over(sketch)
    )
    middle = zeroifnull(F.pow(_BUCKET_GROWTH, "bucket") * 2 / (1 + _BUCKET_GROWTH))
    quartiles = array(
        *(F.min(when(col("share") >= share, middle)) for share in (0.25, 0.5, 0.75))
    )
    by_rule = ranked.groupBy(*group, "rule").agg(
        F.sum("n").alias("n"), struct("rule", quartiles).alias("entry")
    )
    entries = map_from_entries(collect_list("entry"))
    levels = materialize_and_cleanup(
        by_rule.groupBy(*group).agg(F.max("n").alias("n"), entries.alias("quartiles"))
    )

    trusted = when(col("n") >= min_peers, col("quartiles"))
    groups = levels.filter("level = 0").select("lang", "source", trusted.alias("own"))
    languages = levels.filter("level = 1").select("lang", trusted.alias("of_language"))
    overall = levels.filter("level = 3").select("quartiles").scalar()
    chosen = coalesce("own", "of_language", overall).alias("quartiles")
    return materialize_and_cleanup(
        attach(groups, languages, ["lang"]).select("lang", "source", chosen)
    )


def _violates_rule(rule: QualityRule, tolerance: float) -> Column:
    low, median, high = (col("quartiles")[rule.name][index] for index in range(3))
    chance = try_divide(lit(rule.noise), sqrt(rule.denominator))
    unit = hypot(greatest(high - low, lit(rule.least_spread)), chance)
    distance = rule.ratio - median
    return (F.abs(distance) if rule.two_sided else distance) > tolerance * unit


def _count_repeated_words(words: Column) -> Column:
    """Hashes rule out the windows that cannot have a twin; the few others are compared word for word."""

    def hashed(start: Column) -> Column:
        return (
            shiftleft(F.hash(F.slice(words, start, REPEAT_WINDOW)).cast("bigint"), 32)
            + start
        )

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(fresh, lit(0), lambda total, more: total + more)

    n_windows = size(words) - (REPEAT_WINDOW - 1)
    suspects = _filter_duplicate_entries(
        transform(sequence(lit(1), n_windows), hashed),
        lambda entry: shiftright(entry, 32),
    )
    repeats = _filter_duplicate_entries(
        transform(suspects, spelled), lambda entry: entry["text"]
    )
    return when(
        n_windows > 1, bind_once(sort_array(repeats["start"]), covered)
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries of an array whose key occurs more than once."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                [key(get(ordered, i + d)) for d in (-1, 1)]
            ),
        )

    return bind_once(sort_array(entries), beside_a_twin)
