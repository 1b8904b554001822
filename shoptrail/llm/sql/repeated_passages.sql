WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT number, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM places
),
judged AS (
    SELECT number, place, word, min(doc_id) OVER (PARTITION BY passage) AS first_id,
           place + 49 <= n_words AND first_id IS DISTINCT FROM doc_id AS copied
    FROM passages
),
kept AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM (FROM judged QUALIFY NOT bool_or(copied) OVER (PARTITION BY number ORDER BY place ROWS 49 PRECEDING))
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_words, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (number)
