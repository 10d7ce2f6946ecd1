WITH windowed AS (
    SELECT entered_at::DATE::TIMESTAMP - to_days(unnest([0, 1, 2, 3, 4, 5, 6])) AS window_start, tag
    FROM distinct_entries
    WHERE tag IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tag))::INTEGER AS rank,
       tag, count(*) AS votes
FROM windowed
GROUP BY window_start, tag
QUALIFY rank <= 10
