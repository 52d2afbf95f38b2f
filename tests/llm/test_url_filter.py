"""Test point-in-time URL filtering with explicit cases and a per-capture replay of list history."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from propensa.llm.url_filter import ACTIONS, filter_captures, validity_intervals
from propensa.session import create_small_dataframe
from tests.comparing import collect_sorted_rows

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp_ntz"


def make_date(day):
    return date(2024, 1, 1) + timedelta(day - 1)


def get_blocked_flags(spark, captures, entries):
    rows = [
        (i, url, day and datetime(2024, 1, day, 12))
        for i, (url, day) in enumerate(captures)
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("visit", "listing", "action", "_salt")
    }
    captures_df = create_small_dataframe(spark, rows, CAPTURES_SCHEMA).withColumns(
        conflicting_columns
    )
    entries_df = create_small_dataframe(spark, entries, ENTRIES_SCHEMA)
    result = filter_captures(captures_df, entries_df).orderBy("number").collect()
    assert all(row.visit == row.listing == row["_salt"] == "mine" for row in result)
    return [row.blocked for row in result]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "HTTP://A.test:80/x/", "block", make_date(1), None),
        ("spam", "a.test/x", "remove", make_date(5), None),
        ("spam", "a.test/x", "block", make_date(8), make_date(10)),
        ("spam", "a.test/x", "block", make_date(8), make_date(12)),
        ("spam", "a.test/x", "remove", make_date(8), None),
        (None, "a.test", "Allow", make_date(2), None),
        ("spam", "b.test", "block", make_date(3), make_date(3)),
        ("spam", None, "block", make_date(1), None),
        ("spam", "c.test", "block", None, None),
        ("spam", "c.test", "ponder", make_date(1), None),
    ]
    assert collect_sorted_rows(
        validity_intervals(create_small_dataframe(spark, entries * 2, ENTRIES_SCHEMA))
    ) == [
        ("a.test", None, "allow", make_date(2), None),
        ("a.test/x", "spam", "block", make_date(1), make_date(5)),
        ("a.test/x", "spam", "block", make_date(8), make_date(12)),
    ]


def test_applies_most_specific_entry_valid_at_fetch_time(spark):
    entries = [
        ("spam", "bad.test", "block", make_date(10), make_date(20)),
        (None, "bad.test/docs", "allow", make_date(12), None),
    ]
    cases = [
        ("http://bad.test/", 9, False),
        ("http://bad.test/", 10, True),
        ("http://bad.test/", 10, True),
        ("http://bad.test/", 20, False),
        ("https://me@WWW.Bad.Test.:8080/docs/a?b#c", 11, True),
        ("https://me@WWW.Bad.Test.:8080/docs/a?b#c", 12, False),
        ("bad.test/docsets", 15, True),
        ("http://" + "a." * 3000 + "bad.test" + "/x" * 3000, 15, True),
        ("http://notbad.test/bad.test", 15, False),
        ("http://bad.test@good.test/?u=a@bad.test", 15, False),
        ("http://bad.test/", None, False),
        ("", 15, False),
        (None, 15, False),
    ]
    assert get_blocked_flags(spark, [case[:2] for case in cases], entries) == [
        case[2] for case in cases
    ]


def test_random_histories_match_reference_with_host_skew(spark, many_partitions):
    rng = random.Random(0)
    host_paths = [
        (h, p) for h in ("a.test", "x.a.test", "b.test") for p in ("", "/p", "/p/q")
    ]
    entries = [
        (
            rng.choice("lm"),
            rng.choice(host_paths),
            rng.choice(ACTIONS),
            day,
            day + rng.randint(0, 15),
        )
        for day in rng.choices(range(1, 28), k=90)
    ]
    captures = [(rng.choice(host_paths), rng.randint(1, 30)) for _ in range(300)]
    captures += [(host_paths[1], 9)] * 200

    def is_blocked(host, path, fetch_day):
        latest_actions = {}
        for name, pattern, action, start, end in sorted(
            entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4])
        ):
            if (
                start <= fetch_day
                and host.endswith(pattern[0])
                and path.startswith(pattern[1])
            ):
                latest_actions[name, pattern] = action if fetch_day < end else "remove"
        active_matches = [
            (len(p), len(h), a == "allow")
            for (_, (h, p)), a in latest_actions.items()
            if a != "remove"
        ]
        return bool(active_matches) and not max(active_matches)[2]

    entry_rows = [
        (name, "".join(pattern), action, make_date(start), make_date(end))
        for name, pattern, action, start, end in entries
    ]
    urls = [
        (f"http://{host}{path}?{i}", day)
        for i, ((host, path), day) in enumerate(captures)
    ]
    assert get_blocked_flags(spark, urls, entry_rows) == [
        is_blocked(*host_path, day) for host_path, day in captures
    ]


def test_empty_tables(spark):
    assert get_blocked_flags(spark, [("http://a.test/", 1)], []) == [False]
    assert (
        get_blocked_flags(spark, [], [("spam", "a.test", "block", make_date(1), None)])
        == []
    )
