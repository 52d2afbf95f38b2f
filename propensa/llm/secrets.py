"""Credential detection and masking, using only built-in Spark functions and no shuffle."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column, prevent_inlining
from propensa.llm.expressions import (
    let,
    merge_overlapping_spans,
    prefix_sums,
    span,
    text_or_empty,
    replace_text_spans,
)
from propensa.llm.frames import unique_column_name


@dataclass(frozen=True)
class PatternRule:
    """A regex rule for a known secret format. The reported span covers the full match.

    ``group`` is the capture group of the value to mask. It needs at least ``min_length``
    characters and must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """A rule that flags high-entropy runs of ``alphabet`` characters.

    A run is flagged if any ``window`` of it has at least ``min_bits`` of entropy per character.
    Runs that match the ``unless`` regex are skipped, but other rules may still flag them.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    unless: str = "(?!)"


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERN_RULES = (
    PatternRule("assign", _ASSIGNMENT, group=2, min_length=6),
    PatternRule("access", "AKIA[A-Z0-9]{16,}"),
    PatternRule("hex", "[0-9a-f]{24,}"),
)

# Consonants, excluding H and Y because they often appear between consonants in real words.
_SMALL = "[b-df-gj-np-tv-xz]"
_CAPITAL = "[B-DF-GJ-NP-TV-XZ]"

# Patterns that are rare in words and identifiers: six consecutive consonants, or several unusual
# consonant pairs, capitalised segments without a vowel, or closely spaced case changes.
_NON_WORD_PATTERNS = (
    f".*(?:{_SMALL}{{6}}|{_CAPITAL}{{6}})",
    f"(?>.*?(?:[jqv]{_SMALL}|[JQV]{_CAPITAL})){{2}}",
    f"(?>.*?{_CAPITAL}{_SMALL}{{1,2}}(?![a-z])){{2}}",
    "(?>.*?[a-z][A-Z](?=[a-z]?[A-Z])){4}",
)
_WORD_LIKE = f"^(?!{'|'.join(_NON_WORD_PATTERNS)})"

# A run of fewer than 24 lowercase letters is indistinguishable from an unusual word.
_HEX_OR_WORD = (
    f"^[0-9a-fA-F]+$|^[a-z]{{1,23}}$|{_WORD_LIKE}(?:[0-9]+[^0-9]+|[^0-9]+[0-9]+)$"
)
_BASE32_OR_WORD = f"^[A-Z2-7]+$|{_HEX_OR_WORD}"
_LONG_OR_NAME = (
    f".{{24}}|^[^a-z]+$|^[^A-Z]+$|[a-z]{{4}}[^a-z].*[a-z]{{4}}|{_HEX_OR_WORD}"
)

# Random windows average 3.4 bits of entropy in hex and 4.2 bits in base64. 16-character windows
# average 3.6 bits in single case or base32, and 3.8 bits in mixed case.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    EntropyRule(
        "entropy_base64", f"{string.ascii_letters}{string.digits}+/_-", 24, min_bits=4.0
    ),
    EntropyRule(
        "entropy_base32", f"{string.ascii_uppercase}234567", 16, 3.0, _HEX_OR_WORD
    ),
    EntropyRule(
        "entropy_lower", string.ascii_lowercase + string.digits, 16, 3.1, _HEX_OR_WORD
    ),
    EntropyRule(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        16,
        3.1,
        _BASE32_OR_WORD,
    ),
    EntropyRule(
        "entropy_short", string.ascii_letters + string.digits, 16, 3.3, _LONG_OR_NAME
    ),
)

# Common false positives: words and paths, numbers, UUIDs, placeholders and alphabet sequences.
ALLOW_LIST = (
    f"{_WORD_LIKE}[^0-9]+$",
    "^[0-9]+$",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "(?i)example|placeholder|dummy",
    "(?i)abcdefgh|01234567",
)

# Fixed-point scale for entropy terms, so that rounding error does not accumulate over a long scan.
_SCALE = 10**9


def scan_secrets(
    documents: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str = "[SECRET]",
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets`` and ``masked_text``, in which ``mask`` replaces each merged secret span.

    ``secrets`` holds structs of ``kind``, ``start`` and ``end`` (code points, end exclusive),
    sorted by start and then by rule order. Each rule finds its leftmost non-overlapping matches;
    matches from different rules may overlap. A run that matches an ``allow_list`` regex is exempt
    from the entropy rules, but never from the pattern rules. The span of an assignment begins at
    its keyword, but only its value is masked.

    Null or empty text has no secrets and is returned unchanged. Each row is scanned independently
    and in full. Empty input returns no rows.
    """
    text = text_or_empty(text_col)
    spans_by_rule = [_pattern_spans(text, rule) for rule in pattern_rules]
    spans_by_rule += [_entropy_spans(text, rule, allow_list) for rule in entropy_rules]
    if not spans_by_rule:
        raise ValueError("A scan needs at least one rule")
    kinds = F.lit([rule.kind for rule in (*pattern_rules, *entropy_rules)])

    def with_rule_index(spans: Column, rule_index: Column) -> Column:
        return F.transform(
            spans, lambda s: F.array(s["start"], rule_index, s["end"], s["value_start"])
        )

    def to_secret_struct(s: Column) -> Column:
        return F.struct(
            kinds[s[1]].alias("kind"), s[0].alias("start"), s[2].alias("end")
        )

    sorted_matches = F.sort_array(
        F.flatten(F.transform(F.array(*spans_by_rule), with_rule_index))
    )
    matches_col = unique_column_name(documents, "found")
    scanned_df = documents.withColumn(matches_col, prevent_inlining(sorted_matches))
    secrets = F.transform(matches_col, to_secret_struct)
    value_spans = F.transform(matches_col, lambda s: span(s[3], s[2]))
    masked_text = replace_text_spans(
        as_column(text_col), merge_overlapping_spans(value_spans), mask
    )
    return scanned_df.withColumns(
        {"secrets": secrets, "masked_text": masked_text}
    ).drop(matches_col)


def max_window_entropy(token: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over the sliding windows of ``token``.

    ``token`` must be at least ``window`` characters long.

    A window's entropy is log2(window) minus the sum of c * log2(c) / window over its character
    counts c. As the window slides, only the counts of the entering and leaving characters change.
    """
    terms = [
        round(_SCALE * count * math.log2(max(count, 1))) for count in range(window + 1)
    ]
    term_lookup = F.lit(terms).cast("array<long>")

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(codes: Column) -> Column:
        def build_step(code: Column, i: Column) -> Column:
            leaving = F.coalesce(F.get(codes, i - window), F.lit(-1))
            return F.struct(
                code.alias("in"), leaving.alias("out"), (i >= window - 1).alias("full")
            )

        return F.transform(codes, build_step)

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        entering = step["in"]
        leaving = step["out"]
        n_in = counts[entering]
        n_out = F.coalesce(F.get(counts, leaving), F.lit(1))
        total = (
            state["total"]
            + term_lookup[n_in + 1]
            - term_lookup[n_in]
            + term_lookup[n_out - 1]
            - term_lookup[n_out]
        )
        updated_counts = F.transform(
            counts,
            lambda n, i: F.when(i == entering, n + 1)
            .when(i == leaving, n - 1)
            .otherwise(n),
        )
        min_total = F.least(state["least"], F.when(step["full"], total))
        return F.when(entering == leaving, state).otherwise(
            build_state(updated_counts, total, min_total)
        )

    codes = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    initial_state = build_state(
        F.array_repeat(F.lit(0), len(alphabet)), term_lookup[0], term_lookup[window]
    )
    min_total = F.aggregate(let(codes, build_steps), initial_state, slide_window)[
        "least"
    ]
    return (terms[window] - min_total) / (window * _SCALE)


def _pattern_spans(text: Column, rule: PatternRule) -> Column:
    matches = _find_matches(text, rule.pattern, rule.group)
    return F.filter(
        matches, lambda match: match["end"] - match["value_start"] >= rule.min_length
    )


def _entropy_spans(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in (*allow_list, rule.unless))

    def is_secret(match: Column) -> Column:
        entropy = max_window_entropy(match["value"], rule.alphabet, rule.window)
        return ~match["value"].rlike(allow_pattern) & (entropy >= rule.min_bits)

    return F.filter(
        _find_matches(text, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}"),
        is_secret,
    )


def _find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return each match's ``start`` and ``end``, and its group's ``value`` and ``value_start``.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(full_matches: Column) -> Column:
        values = (
            F.regexp_extract_all(text, F.lit(pattern), group) if group else full_matches
        )
        gaps = F.slice(F.split(text, pattern), 1, F.size(full_matches))
        segment_lengths = F.zip_with(
            gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_sums(segment_lengths), 2, F.size(full_matches))
        spans = F.zip_with(
            full_matches, ends, lambda match, end: span(end - F.length(match), end)
        )
        return F.when(
            F.size(full_matches) > 0, F.zip_with(values, spans, to_match_struct)
        ).otherwise(F.array())

    def to_match_struct(value: Column, bounds: Column) -> Column:
        start, end = (bounds[name].alias(name) for name in ("start", "end"))
        value_start = bounds["end"] - F.length(value)
        return F.struct(
            start, end, value.alias("value"), value_start.alias("value_start")
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
