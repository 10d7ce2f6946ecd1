WITH cleaned AS (
    SELECT *, rtrim(ltrim(regexp_replace(lower(nfc_normalize(tag)), '[ \t\r\n]+', ' ', 'g'), '# '), ' ') AS clean_tag,
           count(*) OVER (PARTITION BY tag) AS n_typed
    FROM distinct_entries
)
SELECT clean_tag, count(*) AS n_votes, count(DISTINCT image_id) AS n_images, count(DISTINCT user_id) AS n_users,
       count(DISTINCT tag) AS n_spellings, first(tag ORDER BY n_typed DESC, tag) AS top_spelling
FROM cleaned
WHERE clean_tag != ''
GROUP BY clean_tag
