"""DuckDB reference queries for the jobs that can be expressed in plain SQL."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT part,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
           ) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
),
fates AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_filter([1, 2, 3, 4, 5], lambda s: contains(failed, filter_order[s]))[1], 6)
               AS removed_at
    FROM verdicts, steps
),
counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (removed_at = step AND is_good) AS good_lost,
           count(*) FILTER (removed_at = step AND is_toxic) AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counts
"""

INFILLING_ROUND_TRIP = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           [CAST('0x' || substr(sha256(concat('1:', doc_id)), place, 8) AS BIGINT)
               FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           '<P>' || left(body, low) AS head,
           '<M>' || substr(body, low + 1, high - low) AS middle,
           '<S>' || substr(body, high + 1) AS tail,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle
                        WHEN 'spm' THEN tail || head || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""
