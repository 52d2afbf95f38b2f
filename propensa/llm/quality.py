"""Document quality filtering by outlier detection within each language and source.

Two fixed rules reject documents that are too short or too repetitive. Every other document becomes
a feature vector of transformed statistics, and is rejected if its length-adjusted Mahalanobis
distance from its group's robust estimate is too large. Only built-in Spark functions are used, and
no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.llm.expressions import let, text_or_empty, total
from propensa.llm.frames import unique_column_name, with_struct_fields
from propensa.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from propensa.operators.lookup import Lookup
from propensa.session import materialize

REPEAT_WINDOW = 8

_WORD = r"[^\x20\x09-\x0D]+"

# Smoothing terms added to ratio denominators, so that one unusual token does not make a short
# text an outlier.
_SPARE_CHARS = 200
_SPARE_WORDS = 40
_SPARE_LINES = 10

# Short texts have noisier statistics. At this word count, the assumed variance is doubled.
_NOISY_WORDS = 100


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document."""

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    """The fraction of a group used to fit its estimate; the rest may be outliers."""
    quantile: float = 0.9999
    """The chi-square quantile used as the outlier threshold for squared distances."""
    min_group: int = 40
    """A group with fewer distinct vectors falls back to its parent group."""


def with_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that ``evaluate_quality`` needs. All are 0 for a null or empty text.

    ``n_words`` and ``word_chars`` use ASCII whitespace as the word delimiter. ``n_symbols`` counts
    ``#*$%&|<>``, ``n_upper`` uppercase letters and ``n_marks`` Unicode punctuation and symbols.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once in the
    text, and ``n_echoes`` the words equal to the preceding word.
    """
    text = text_or_empty(text_col)

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_upper": count_chars(r"\p{Lu}"),
            "n_marks": count_chars(r"\p{P}\p{S}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines")
    return with_struct_fields(documents, let(F.struct(words, lines), compute_counts))


def evaluate_quality(
    stats_df: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to the result of ``with_statistics``.

    Estimates are fitted on all documents that pass the fixed rules, with vectors deduplicated so
    that copies cannot dominate a group. A group that is too small falls back to successively
    shorter prefixes of ``group_cols``. If the whole corpus is too small, ``distance`` is null and
    only the fixed rules apply. Null is a valid group value. A null or empty text fails the fixed
    rules, identical rows get identical results, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    features = _build_feature_vector()
    levels = [_group_id(group_cols[:n]) for n in range(len(group_cols), -1, -1)]
    df = materialize(
        stats_df.select(
            F.struct("*").alias("row"),
            ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
            F.array(*features).alias("point"),
            F.array(*levels).alias("groups"),
        )
    )
    points_df = df.filter("NOT base_failed").select(
        F.explode("groups").alias("group"), "point"
    )
    fits_df = fit_mcd(materialize(points_df.distinct()), len(features), rules.support)
    estimates = Lookup(fits_df.filter(F.col("n_points") >= rules.min_group), ["group"])

    sq_distance = squared_distance(
        F.col("point"), F.col("center"), F.col("precision"), len(features)
    )
    sq_distance *= F.col("row.n_words") / (F.col("row.n_words") + _NOISY_WORDS)
    df = df.withColumn("squared", F.lit(None).cast("double"))
    for level in range(len(levels)):
        keyed_df = df.withColumn("group", F.col("groups")[level])
        joined_df = estimates.attach(keyed_df, "center", "precision")
        df = joined_df.withColumn("squared", F.coalesce("squared", sq_distance)).select(
            df.columns
        )

    is_inlier = F.coalesce("squared", F.lit(0.0)) <= chi_square_quantile(
        rules.quantile, len(features)
    )
    passed = ~F.col("base_failed") & is_inlier
    result = F.struct(
        "base_failed", F.sqrt("squared").alias("distance"), passed.alias("kept")
    )
    name = unique_column_name(stats_df, "verdict")
    return with_struct_fields(df.select("row.*", result.alias(name)), F.col(name)).drop(
        name
    )


def _build_feature_vector() -> list[Column]:
    """Build variance-stabilized features, each scaled by the spread allowed if it is constant."""

    def arcsine_sqrt(count_col: str, denominator: Column) -> Column:
        return F.asin(F.sqrt(F.col(count_col) / denominator))

    chars = F.col("word_chars") + _SPARE_CHARS
    words = F.col("n_words") + _SPARE_WORDS
    return [
        F.log(chars / words) / 0.08,
        arcsine_sqrt("n_symbols", chars) / 0.03,
        arcsine_sqrt("n_upper", chars) / 0.06,
        arcsine_sqrt("n_marks", chars) / 0.04,
        arcsine_sqrt("n_dup_lines", F.col("n_lines") + _SPARE_LINES) / 0.15,
        arcsine_sqrt("n_repeat_words", words) / 0.15,
        arcsine_sqrt("n_echoes", words) / 0.08,
    ]


def _group_id(columns: Sequence[str]) -> Column:
    values = [as_column(name) for name in columns]
    return F.xxhash64(F.lit(len(values)), *values, *map(F.isnull, values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and then comparing their text."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def count_exact(starts: Column) -> Column:
        ngrams = F.transform(starts, lambda start: F.array_join(get_ngram(start), " "))
        return let(
            F.sort_array(_filter_by_duplicate_key(starts, ngrams)), count_covered_words
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(_filter_by_duplicate_key(all_starts, hashes), count_exact),
        ).otherwise(0)

    all_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    all_hashes = F.transform(all_starts, lambda start: F.xxhash64(get_ngram(start)))
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(all_hashes, count_from_hashes)
    ).otherwise(0)


def _filter_by_duplicate_key(values: Column, keys: Column) -> Column:
    """Return the values whose corresponding key occurs more than once in ``keys``."""

    def select_duplicates(pairs: Column) -> Column:
        def is_duplicate(pair: Column, i: Column) -> Column:
            return pair["key"].isin(
                F.get(pairs, i - 1)["key"], F.get(pairs, i + 1)["key"]
            )

        return F.filter(pairs, is_duplicate)["value"]

    pairs = F.zip_with(
        keys, values, lambda k, v: F.struct(k.alias("key"), v.alias("value"))
    )
    return let(F.sort_array(pairs), select_duplicates)
