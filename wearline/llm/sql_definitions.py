"""DuckDB reference queries for the corpus jobs of the same names. Tests compare job output against these."""

REPEATED_BYTES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, unnest(range(strlen(digits) // 2)) AS place, unnest(regexp_extract_all(digits, '..')) AS byte
        FROM texts)),
starts AS (
    SELECT doc_id, place, byte,
           strlen(ahead) = 200 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM bytes),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed FROM starts),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS size FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words),
starts AS (SELECT *, place + 13 <= size AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM starts)
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages),
digests AS (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ('0b' || substr(bits, 5 * n + 1, 5))::INTEGER, 1)
           FOR n IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM digests
"""
