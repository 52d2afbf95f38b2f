"""Brute-force DuckDB SQL reference implementations of some of the corpus queries.

Each statement expects ``doc_id`` to be unique and not null.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERCASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORD = r"'[^\x20\x09-\x0D]+'"

REPEATED_PASSAGES = """
WITH bytes AS (
    SELECT doc_id, unnest(digits) AS byte, generate_subscripts(digits, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
), passages AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM bytes
), judged AS (
    SELECT doc_id, place, byte,
        length(passage) = 100 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM passages
), marked AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
), runs AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_BARE_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_BARE_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM items WHERE size > 0
), onward AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), phrases AS (
    SELECT doc_id, place, size, array_to_string(ahead[:size], ' ') AS phrase
    FROM onward JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# The columns of ``quality_filter_results`` that do not depend on the robust estimates.
FIXED_QUALITY_RULES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), judged AS (
    SELECT *, len(ahead) = 8 AND count(*) OVER (PARTITION BY doc_id, ahead) > 1 AS repeats
    FROM onward
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS inside
    FROM judged
), counts AS (
    SELECT doc_id, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines FROM texts
)
SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
    n_symbols, n_dup_lines, count(*) FILTER (inside) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_symbols, n_dup_lines
"""
