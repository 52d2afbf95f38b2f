"""Judging captured URLs by the block and allow lists as they stood on the day of the fetch.

A list entry has a ``list_name``, a ``pattern``, an ``action`` (block, allow or remove), the date
``listed_on`` and optionally ``expires_on``. The pattern ``example.com`` covers that host and its
subdomains, and ``example.com/a/b`` only their paths that begin with those whole segments. Scheme,
user, port, query, fragment and the case of the host are ignored. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensa.functions.cleaning import as_column
from propensa.llm.frames import unique_column_name, with_struct_fields
from propensa.operators.lookup import salted_left_join
from propensa.session import materialize

# If a list says several things about a pattern on one day, the last of these wins.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USER = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL = _SCHEME_AND_USER + r"(\[[^\]]*\]|[^\s/:?#]*)[^/?#]*([^?#]*)"
_RULE_KEY_COLUMNS = ["pattern", "list_name"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``list_name``, ``action``, ``valid_from`` and ``valid_to`` of each listing.

    A listing ends when it expires or its list next mentions the pattern; ``valid_to`` is exclusive,
    and null if it has no end. Among equal entries of one day the longest lasting wins. An entry
    without a host, a date or a known action is ignored, and a null list name is a name of its own.
    """
    expiry = F.col("expires_on") if "expires_on" in entries.columns else F.lit(None)
    address = _parse_url(F.col("pattern"))
    strength = F.array_position(F.lit(list(ACTIONS)), F.lower("action")).cast("int")
    usable = entries.select(
        _build_pattern(address["labels"], address["segments"]).alias("pattern"),
        "list_name",
        F.col("listed_on").try_cast("date").alias("valid_from"),
        strength.alias("strength"),
        expiry.try_cast("date").alias("expiry"),
    ).filter("pattern RLIKE '^[^/]' AND valid_from IS NOT NULL AND strength > 0")

    # With one row per day, even the most edited pattern has a short history.
    winner = F.max(F.struct("strength", F.isnull("expiry").alias("lasting"), "expiry"))
    days = usable.groupBy(*_RULE_KEY_COLUMNS, "valid_from").agg(winner.alias("entry"))
    next_mention = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY_COLUMNS).orderBy("valid_from")
    )
    return days.select(
        *_RULE_KEY_COLUMNS,
        F.element_at(F.lit(list(ACTIONS)), F.col("entry.strength")).alias("action"),
        "valid_from",
        F.least("entry.expiry", next_mention).alias("valid_to"),
    ).filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked`` and the deciding listing's columns from ``validity_intervals``.

    Of the listings valid at the fetch, the one with the longest path decides, then that with the
    longest host; if they still tie, allow beats block and then the last list name. A capture that
    no listing covers, or that lacks a host or a time, is not blocked and has a null listing. Equal
    captures get equal verdicts, an empty list blocks nothing, and an empty table gives no rows.
    """
    intervals = materialize(validity_intervals(entries))
    listed = _parse_url(F.col("pattern"))
    depths = intervals.agg(
        F.max(F.size(listed["labels"])), F.max(F.size(listed["segments"]))
    )
    max_labels, max_segments = (depth or 0 for depth in depths.first())

    key = unique_column_name(captures, "visit")
    name = unique_column_name(captures, "listing")
    day = as_column(time_col).try_cast("date")
    rows = captures.withColumn(
        key, F.struct(as_column(url_col).alias("url"), day.alias("day"))
    )
    visits = (
        rows.select(F.col(key).alias("visit"))
        .filter("visit.day IS NOT NULL")
        .distinct()
    )
    lookups = materialize(_explode_candidate_patterns(visits, max_labels, max_segments))

    active = _as_of_join(lookups.select("pattern", "day").distinct(), intervals)
    hits = salted_left_join(lookups, active, ["pattern", "day"]).filter(
        "action IS NOT NULL"
    )
    precedence = F.struct(
        "n_segments", "n_labels", F.col("action") == "allow", "list_name"
    )
    listing = F.max_by(F.struct(*intervals.columns), precedence)
    decided = hits.groupBy("visit").agg(listing).toDF(key, name)
    judged = with_struct_fields(
        salted_left_join(rows, decided, [key]), F.col(name)
    ).drop(key, name)
    return judged.withColumn("blocked", F.col("action").eqNullSafe("block"))


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each ``pattern`` and ``day``, the listings valid then: at most one per list.

    Probes and listings are sorted into one timeline, on which a probe sees the last listing.
    """
    listings = intervals.select(
        *_RULE_KEY_COLUMNS,
        F.col("valid_from").alias("day"),
        F.struct("action", "valid_from", "valid_to").alias("listing"),
    )
    asked = probes.join(intervals.select(*_RULE_KEY_COLUMNS).distinct(), "pattern")
    timeline = listings.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*_RULE_KEY_COLUMNS).orderBy("day", F.isnull("listing"))
    seen = timeline.withColumn("last", F.last("listing", ignorenulls=True).over(so_far))
    answers = seen.filter("listing IS NULL").select(*_RULE_KEY_COLUMNS, "day", "last.*")
    return answers.filter("action IS NOT NULL AND (valid_to IS NULL OR day < valid_to)")


def _explode_candidate_patterns(
    visits: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Every host suffix with every path prefix of a visit, as deep as any listed pattern goes."""
    parsed = with_struct_fields(visits, _parse_url(F.col("visit.url")))

    def up_to(parts: str, most: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(most))))

    n_labels = F.col("n_labels")
    n_segments = F.col("n_segments")
    hosts = parsed.withColumn("n_labels", up_to("labels", max_labels)).filter(
        n_labels > 0
    )
    paths = hosts.withColumn("n_segments", up_to("segments", max_segments))
    pattern = _build_pattern(
        F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
    )
    return paths.select(
        "visit", "visit.day", n_labels, n_segments, pattern.alias("pattern")
    )


def _parse_url(url: Column) -> Column:
    """The ``labels`` of the host and the ``segments`` of the path; none for null."""
    text = F.coalesce(url, F.lit(""))
    labels = F.split(F.lower(F.regexp_extract(text, _URL, 1)), r"\.")
    segments = F.split(F.rtrim(F.regexp_extract(text, _URL, 2)), "/")
    return F.struct(
        F.array_remove(labels, "").alias("labels"),
        F.array_remove(segments, "").alias("segments"),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
