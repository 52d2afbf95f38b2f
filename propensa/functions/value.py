"""Total lifetime value (TLV) expressions used to rank customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column, finite

# Freshness weight per campaign group, and the default for unlisted or unknown groups.
FRESHNESS_WEIGHTS = {"G1": 0.066, "G2": 0.028, "G3": 0.022, "G4": 0.008}
OTHER_FRESHNESS = 0.004

# Default for customers with no value factor in the source data.
DEFAULT_VALUE_FACTOR = 1e-6


def freshness_weight(
    group: Column | str,
    weights: Mapping[str, float] = FRESHNESS_WEIGHTS,
    default_weight: float = OTHER_FRESHNESS,
) -> Column:
    """Look up a campaign group's weight. Matching is case- and whitespace-sensitive."""
    group_name = as_column(group).cast("string")
    matches = [F.when(group_name == name, weight) for name, weight in weights.items()]
    return F.coalesce(*matches, F.lit(default_weight))


def value_factor(raw_factor: Column | str) -> Column:
    """Replace a null or non-finite factor with a tiny default that ranks the customer near last."""
    return F.coalesce(finite(raw_factor), F.lit(DEFAULT_VALUE_FACTOR))


def lifetime_value(
    prob: Column | str,
    factor: Column | str,
    amount: Column | str,
    freshness: Column | str,
) -> Column:
    """Compute ``prob * factor * ln(amount + 1) * freshness``; null where the log is undefined."""
    return (
        as_column(prob)
        * as_column(factor)
        * F.ln(as_column(amount) + 1)
        * as_column(freshness)
    )
