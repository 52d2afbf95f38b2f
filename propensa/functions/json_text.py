"""Parse potentially malformed JSON and extract individual fields without type coercion."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from propensa.functions.cleaning import finite

# Matches through the next NaN or Infinity outside a string literal, capturing the preceding text.
_NON_FINITE_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?=[0-9]))*+)(?:NaN|-?Infinity)'
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one JSON object.

    Python serializes non-finite numbers as unquoted tokens; these are parsed as JSON nulls.
    """
    normalized_json = F.regexp_replace(text, _NON_FINITE_PATTERN, "$1null")
    # Spark ignores trailing content after the first complete value. Detect it by wrapping the
    # text in an array and in an object, since no trailing content can be valid in both.
    wrapped_in_array = F.try_parse_json(
        F.concat(F.lit("["), normalized_json, F.lit("]"))
    )
    wrapped_in_object = F.try_parse_json(
        F.concat(F.lit('{"body":'), normalized_json, F.lit("}"))
    )
    return F.when(
        text.rlike(r"\A\s*+\{") & wrapped_in_array.isNotNull(),
        F.try_variant_get(wrapped_in_object, "$.body", "variant"),
    )


def get_number_field(document: Column, *field_path: str) -> Column:
    """Return the value at ``field_path`` if it is a finite number, else null."""
    field = _get_field(document, field_path)
    is_number = F.schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, finite(field.try_cast("double")))


def get_string_field(document: Column, *field_path: str) -> Column:
    """Return the value at ``field_path`` if it is a string, else null."""
    field = _get_field(document, field_path)
    return F.when(F.schema_of_variant(field) == "STRING", field.try_cast("string"))


def _get_field(document: Column, field_path: tuple[str, ...]) -> Column:
    return F.try_variant_get(
        document, "$" + "".join(f'["{name}"]' for name in field_path), "variant"
    )
