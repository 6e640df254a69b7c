"""DuckDB reference queries for tests, covering the corpus query results expressible in SQL."""

from __future__ import annotations

import string

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS eight
    FROM placed
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8)) AS place
    FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
)
SELECT doc_id, len(words) AS n_words,
    length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
FROM texts
"""

# DuckDB has no CRC-32 function, so a ``folds`` table must supply each document's held-out flag.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) || ['']) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(times) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    sum(log10((coalesce(times, 0) + 1) / (SELECT sum(times) + count(*) + 1 FROM counts)))
    AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]) AS shingle
    FROM texts
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle IS NOT DISTINCT FROM other.shingle
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""
