"""Reject texts that are statistical outliers for their language and source, using only DataFrame functions.

``add_text_statistics`` reads each text once, without a shuffle. ``score_quality`` uses only the resulting
statistics, so drop the text column between the two steps if it is not needed in the output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    log,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from ledgerline.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_distance,
)
from ledgerline.llm.rows import (
    bind_once,
    named,
    checkpoint_with_cleanup,
    with_struct_fields,
    with_lookup,
)
from ledgerline.operators.skew import join_lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 5
_DIMENSIONS = 6


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    A text fails the base rules if it has fewer than ``least_words`` words, or more than
    ``most_repeat_percent`` percent of its words are in repeated windows. Each group's robust estimate
    uses a fraction ``support`` of the texts that pass. ``false_alarms`` is the expected false positive
    rate on normally distributed data. Groups with fewer than ``least_group`` texts fall back to the
    next coarser group.
    """

    least_words: int = 10
    most_repeat_percent: int = 20
    support: float = 0.75
    false_alarms: float = 1e-4
    least_group: int = 50


def add_text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add word, character and line counts. All counts are 0 for null or empty text.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, of which
    ``n_letters`` are letters, ``n_capitals`` are uppercase and ``n_symbols`` are in ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words covered by a five-word window that occurs more than once in the text.
    """
    text_col = coalesce(named(text).cast("string"), lit(""))

    def count_matching_chars(pattern: str) -> Column:
        return length(text_col) - length(regexp_replace(text_col, pattern, ""))

    def compute_statistics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_letters": length(regexp_replace(text_col, r"\P{L}+", "")),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text_col, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text_col, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return with_struct_fields(
        documents,
        bind_once(
            all_words,
            lambda words: bind_once(
                non_blank_lines, lambda lines: compute_statistics(words, lines)
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_windows, index - 1)
            next_entry = get(sorted_windows, index + 1)
            return (entry["words"] == prev_entry["words"]) | (
                entry["words"] == next_entry["words"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(repeated_starts, index - 1), lit(_WINDOW_WORDS))

        return aggregate(
            transform(repeated_starts, count_newly_covered),
            lit(0),
            lambda acc, x: acc + x,
        )

    def count_from_windows(windows: Column) -> Column:
        entries = transform(
            windows, lambda window, i: struct(window.alias("words"), i.alias("start"))
        )
        n_covered = bind_once(
            bind_once(sort_array(entries), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
            n_covered
        )

    return bind_once(
        transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        ),
        count_from_windows,
    )


def _feature_vector() -> Column:
    """Build variance-stabilized features, scaled so that one unit is a negligible difference.

    Length is excluded so that long texts are not penalized. Ratios are smoothed for short texts.
    """

    def arcsine_transform(
        numerator: Column, denominator: str, smoothing: int
    ) -> Column:
        return asin(sqrt(numerator / (col(denominator) + smoothing)))

    return array(
        log((col("word_chars") + 1) / (col("n_words") + 1)) / 0.1,
        arcsine_transform(col("word_chars") - col("n_letters"), "word_chars", 20)
        / 0.05,
        arcsine_transform(col("n_capitals"), "word_chars", 20) / 0.05,
        arcsine_transform(col("n_symbols"), "word_chars", 20) / 0.04,
        arcsine_transform(col("n_dup_lines"), "n_lines", 5) / 0.12,
        arcsine_transform(col("n_repeat_words"), "n_words", 5) / 0.12,
    )


def score_quality(
    statistics: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the output of ``add_text_statistics``.

    ``distance`` is the Mahalanobis distance from the minimum covariance determinant (MCD) estimate of
    the texts that pass the base rules, grouped by the ``by`` columns. Null is a valid grouping value, and
    duplicate rows are all counted. Undersized groups are rolled up by dropping columns from the end of
    ``by``. If the whole table is too small, ``distance`` is null and only the base rules apply.
    """
    statistics = checkpoint_with_cleanup(statistics)
    base_failed = (col("n_words") < rules.least_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * col("n_words")
    )
    group_key = array(*(named(name).cast("string") for name in by)).cast(
        "array<string>"
    )
    rollup_keys = explode(
        array(*(F.slice("finest", 1, depth) for depth in range(len(by) + 1)))
    ).alias("group")

    points = statistics.filter(~base_failed).select(
        group_key.alias("finest"), _feature_vector().alias("point")
    )
    estimates = fit_robust_covariance(
        points.select(rollup_keys, "point"), _DIMENSIONS, rules.support
    )
    reliable_estimates = checkpoint_with_cleanup(
        estimates.filter(col("size") >= rules.least_group)
    )
    candidate_groups = (
        statistics.select(group_key.alias("finest"))
        .distinct()
        .select("finest", rollup_keys)
    )
    estimate_lookup = (
        join_lookup(candidate_groups, reliable_estimates, ["group"], "inner")
        .groupBy("finest")
        .agg(max_by(struct("centre", "precision"), size("group")).alias("estimate"))
    )
    threshold = chi_squared_quantile(1 - rules.false_alarms, _DIMENSIONS)

    def build_result(distance_sq: Column) -> Column:
        passed = ~base_failed & coalesce(distance_sq <= threshold, lit(True))
        return struct(
            base_failed.alias("base_failed"),
            sqrt(distance_sq).alias("distance"),
            passed.alias("kept"),
        )

    def score_row(estimate: Column) -> Column:
        centre = estimate["centre"]
        precision = estimate["precision"]
        return bind_once(
            bind_once(
                _feature_vector(),
                lambda point: squared_distance(point, centre, precision, _DIMENSIONS),
            ),
            build_result,
        )

    return with_lookup(statistics, group_key, estimate_lookup, score_row, join_lookup)
