WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words
), judged AS (
    SELECT *, coalesce(place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY row ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT split.doc_id,
       count(word) AS n_words,
       count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row)
GROUP BY row, split.doc_id
