"""Test secret scanning against Python regexes and a naive sliding-window entropy calculation."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from propensa.llm import queries, secrets
from tests.llm.samples import EDGE_CASE_ROWS, table

# All credentials in this file are fake test values.
HEX_KEY = hashlib.sha1(b"made up").hexdigest()
RANDOM_KEY = "q7Zr2LxV9bTn4KpW8sYd3HfJ6mCg"
ACCESS_KEY = "AKIA" + "TESTONLY" * 2

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def find_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def run_secret_scan(spark, texts, **options):
    rows = secrets.scan_secrets(
        table(spark, list(enumerate(texts))), **options
    ).collect()
    return [
        ([span.kind for span in row.secrets], row.masked_text) for row in sorted(rows)
    ]


def test_secret_spans_query_matches_regex_reference(spark, medium_dir):
    corpus = dict(
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    result = queries.secret_spans(spark, medium_dir).collect()
    assert len(result) == len(corpus) and any(row.spans for row in result)
    for row in result:
        spans = find_secret_spans(corpus[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:4]) == [
            sum(s[0] == kind for s in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_span_offsets_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    parts = [
        HEX_KEY,
        ACCESS_KEY,
        "Token",
        "API_KEY'",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "abc12",
        "\n",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(parts, k=k))) for i, k in enumerate([9, 40, 5000])
    ]
    rows += [
        (30, "token=token: abcdefg"),
        (31, HEX_KEY[:23]),
        (32, f"toKen={HEX_KEY[:24]}"),
    ]
    result = secrets.scan_secrets(
        table(spark, rows, "found", "secrets"), entropy_rules=()
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert list(map(tuple, row.secrets)) == find_secret_spans(row.text)
        assert row.found == "mine" and (row.secrets or row.masked_text == row.text)


def test_assignment_span_covers_full_match_but_only_value_is_masked(spark):
    df = table(spark, [(1, "😀 Api_Key': 'abc123' password = short")])
    (row,) = secrets.scan_secrets(df, entropy_rules=()).collect()
    assert list(map(tuple, row.secrets)) == [("assign", 2, 19)]
    assert row.masked_text == "😀 Api_Key': '[SECRET]' password = short"


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    texts = ["a" * 8, "a" * 30, "abcdef01"]
    texts += [
        "".join(rng.choices("abcdef01"[:k], k=rng.randint(8, 200))) for k in range(2, 9)
    ]
    max_entropy = secrets.max_window_entropy(F.col("text"), "abcdef01", 8)
    for text, bits in (
        table(spark, list(enumerate(texts))).select("text", max_entropy).collect()
    ):
        assert bits == pytest.approx(
            max(entropy(text[i : i + 8]) for i in range(len(text) - 7))
        )


def test_entropy_detects_unknown_key_formats_and_allow_list_suppresses_false_positives(
    spark,
):
    non_secrets = [
        "9b2f6c1e-47ad-4e08-b3d5-70c8a1f25e96",
        "QuickBrownFoxJumpsOverTheLazyDog",
    ]
    non_secrets += ["31415926535897932384602", f"{RANDOM_KEY}EXAMPLE", "a1" * 11]
    texts = [
        f"é {RANDOM_KEY}.",
        "x" * 99 + RANDOM_KEY,
        f'token = "{HEX_KEY}"',
        "secret=example1",
    ]
    assert run_secret_scan(spark, texts + non_secrets) == [
        (["entropy_base64"], "é [SECRET]."),
        (["entropy_base64"], "[SECRET]"),
        (["assign", "hex", "entropy_hex"], 'token = "[SECRET]"'),
        (["assign"], "secret=[SECRET]"),
        *(([], text) for text in non_secrets),
    ]
    assert run_secret_scan(spark, [non_secrets[3]], allow_list=(), mask="") == [
        (["entropy_base64"], "")
    ]


@pytest.mark.parametrize(
    ("alphabet", "lengths", "recall"),
    [
        (ascii_lowercase + digits, (16, 24, 32), 0.95),
        (ascii_uppercase + digits, (16, 24, 32), 0.95),
        (ascii_uppercase + "234567", (16, 24, 32), 0.95),
        (ascii_letters + digits, (16, 20), 0.9),
        (ascii_letters, (32, 40), 0.85),
    ],
)
def test_random_keys_of_each_alphabet_are_masked(spark, alphabet, lengths, recall):
    rng = random.Random(0)
    # These keys are fake test values.
    keys = ["".join(rng.choices(alphabet, k=length)) for length in lengths * 200]
    assert sum(
        text == "[SECRET]" for _, text in run_secret_scan(spark, keys)
    ) >= recall * len(keys)


def test_long_words_and_identifiers_are_not_flagged(spark):
    texts = ["Geschichtsschreibung", "uncharacteristically2024", "COUNTERREVOLUTIONARY"]
    texts += [
        "Base64EncodedString",
        "XmlHttpRequestUploadFactory",
        "src/main/java/org/quick_fox",
    ]
    assert run_secret_scan(spark, texts) == [([], text) for text in texts]


def test_empty_table_has_no_secrets(spark):
    assert run_secret_scan(spark, []) == []
