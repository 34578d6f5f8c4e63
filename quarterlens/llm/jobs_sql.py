"""DuckDB queries for the corpus jobs that can be expressed in SQL."""

# Text is processed in hex encoding, two characters per byte.
REMOVE_REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
blocks AS (
    SELECT doc_id, first, substr(digits, 2 * first + 1, 2 * (64 + 49)) AS digits
    FROM (SELECT *, unnest(range(0, strlen(digits) // 2, 64)) AS first FROM texts)
),
places AS (
    SELECT doc_id, first + step AS place, substr(digits, 2 * step + 1, 100) AS ahead
    FROM (SELECT *, unnest(range(least(strlen(digits) // 2, 64))) AS step FROM blocks)
),
seen AS (SELECT *, strlen(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM places),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM seen),
runs AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(left(ahead, 2), '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""
