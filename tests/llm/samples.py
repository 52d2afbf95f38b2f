"""Synthetic documents for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.session import create_small_dataframe

SYLLABLES = "an ber ción de eau ford gi ha in jo ka lu mi ñe or pa qui ra ßo tü".split()


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


# Nulls, blank and very long texts, unusual characters, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (None, generate_text(40, seed=1)),
    (None, None),
    (4, generate_text(40, seed=1)),
    (5, generate_text(60, seed=2)),
    (5, generate_text(60, seed=2)),
    (6, generate_text(30, seed=3)),
    (6, generate_text(60, seed=2) + " and more"),
    (-7, "﻿ÉCOLE İstanbul \x00 a b 😀😀 漢字 x y\x0b\x1f  it's 3×4"),
    (2**62, generate_text(30_000, seed=4)),
    (8, "z" * 20_000),
    (9, "y" + "z" * 500),
]


def table(
    spark: SparkSession, rows, *extra_columns: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` rows.

    Each extra column holds the literal "mine", for testing column name collisions.
    """
    df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        partitions
    )
    return df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))
