WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT row,
           string_agg(word, ' ') OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT row, doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (row) GROUP BY row, doc_id
), overlap AS (
    SELECT a.row AS source, b.row AS target, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT source, target FROM overlap JOIN sizes a ON a.row = source JOIN sizes b ON b.row = target
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached (row, doc_id) AS (
    SELECT row, doc_id FROM sizes
    UNION
    SELECT target, doc_id FROM reached JOIN links ON source = row
)
SELECT sizes.doc_id, n_shingles, min(reached.doc_id) AS component_id, sizes.doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes JOIN reached USING (row)
GROUP BY row, sizes.doc_id, n_shingles
