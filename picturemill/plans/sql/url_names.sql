-- File name and image id of every URL in the answers or the graph. A token is one character, one escaped
-- UTF-8 sequence, or the longest start of such a sequence, which decodes to U+FFFD.
WITH urls AS (
    SELECT url FROM scan_catalog_responses UNION SELECT obj FROM graph_triples WHERE pred = 'P18'
), tokenized AS (
    SELECT url, regexp_extract_all(string_split(url, '/')[-1], replace(replace(
        '(?is)%(C[2-9A-F]|Dx)T|(%E0%[AB]x|%ED%[89]x|%E[1-9A-CEF]T)T?|(%F0%[9AB]x|%F4%8x|%F[1-3]T)T?T?|%xx|.',
        'T', '(%[89AB]x)'), 'x', '[0-9A-F]')) AS tokens
    FROM urls
    WHERE url IS NOT NULL
), decoded AS (
    SELECT url, array_to_string([''] || list_transform(tokens, lambda token:
        CASE WHEN length(token) = 1 THEN token
             ELSE coalesce(try(decode(unhex(replace(token, '%', '')))), chr(65533)) END), '') AS file_name
    FROM tokenized
)
SELECT url, file_name,
       file_name NOT IN ('', '.', '..') AND NOT regexp_matches(file_name, '[/\\\x00]')
           AND strlen(file_name) <= 250 AS is_safe,
       CASE WHEN NOT is_safe THEN NULL
            WHEN contains(ltrim(file_name, '.'), '.') THEN regexp_replace(file_name, '\.[^.]*$', '')
            ELSE file_name END AS image_id
FROM decoded
