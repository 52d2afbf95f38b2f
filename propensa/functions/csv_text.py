"""Strict parsing of CSV cells.

Spark's CSV reader silently repairs malformed quoting and requires the same header in all files.
Neither suits the source files, so lines are validated and split with regular expressions.
All quantifiers are possessive, so matching takes linear time and constant stack space regardless
of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa.functions.cleaning import finite

# Tokens that pandas parses as missing values in CSV files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_CELL = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_CELL})(?:,(?:{_CELL}))*+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

_IS_INTEGER = 1
_IS_DECIMAL = 2
_IS_BOOLEAN = 4
_IS_TEXT = 8


def split_record(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if it violates RFC 4180 quoting."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CELL}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_RECORD), F.transform(raw_cells, _unquote)
    )


def null_if_token(cell: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~cell.isin(*NULL_TOKENS), cell)


def to_number(cell: Column) -> Column:
    """Parse the cell as a finite double, else null. A plain cast would accept ``1d`` or spaces."""
    return F.when(cell.rlike(_DECIMAL), finite(cell.try_cast("double")))


def to_whole_number(number: Column) -> Column:
    """Cast a double to int, or return null if it is fractional or out of range."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def infer_column_type(cell: Column) -> Column:
    """Return an aggregate expression that infers the column's data type.

    Picks the first of bigint, double, boolean and string that fits all non-null cells. An all-null
    column is inferred as double so that it can still be used as a feature.
    """
    type_flags = F.bit_or(
        F.when(cell.isNull(), 0)
        .when(cell.rlike(_INTEGER) & cell.try_cast("bigint").isNotNull(), _IS_INTEGER)
        .when(cell.rlike(_DECIMAL), _IS_DECIMAL)
        .when(F.lower(cell).isin("true", "false"), _IS_BOOLEAN)
        .otherwise(_IS_TEXT)
    )
    return (
        F.when(type_flags == _IS_INTEGER, "bigint")
        .when(type_flags == _IS_BOOLEAN, "boolean")
        .when(type_flags > _IS_BOOLEAN, "string")
        .otherwise("double")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
