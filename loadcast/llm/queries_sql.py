"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

BASE_QUALITY_SIGNALS = r"""
WITH parted AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parted
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS word_count
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(word_count, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parted LEFT JOIN covered USING (doc_id)
"""

REPEATED_BYTES = """
WITH spelled AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes,
           encode(coalesce(text, '')) AS content
    FROM documents
), windows AS (
    SELECT doc_id, place, content[place + 1 : place + 200] AS bytes
    FROM (SELECT doc_id, content, unnest(range(n_bytes - 199)) AS place FROM spelled)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY bytes) > 1
), gaps AS (
    SELECT doc_id, place, lag(place + 200) OVER (PARTITION BY doc_id ORDER BY place) AS reached
    FROM (SELECT * FROM repeated UNION ALL SELECT doc_id, n_bytes FROM spelled)
), parts AS (
    SELECT doc_id, n_bytes, place, coalesce(reached, 0) AS resumes,
           place < n_bytes AND coalesce(place > reached, true) AS opens_span,
           substr(digits, 2 * resumes + 1, 2 * greatest(place - resumes, 0)) AS kept
    FROM gaps JOIN spelled USING (doc_id)
)
SELECT doc_id, n_bytes, (n_bytes - sum(length(kept)) // 2)::BIGINT AS n_removed,
       count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(string_agg(kept, '' ORDER BY place))) AS kept_sha256
FROM parts GROUP BY doc_id, n_bytes
"""
