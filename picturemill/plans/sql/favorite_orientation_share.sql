WITH counts AS (
    SELECT user_id, orientation, count(*) AS n, (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS total
    FROM select_favorites JOIN records USING (image_id)
    GROUP BY user_id, orientation
), rounded AS (
    SELECT *, 1000 * n // total AS whole, 2 * (1000 * n % total) AS twice_rest,
           whole + (twice_rest > total OR twice_rest = total AND whole % 2 = 1)::INTEGER AS tenths
    FROM counts
)
SELECT user_id, orientation, n, 100 * n / total AS pct, upper(orientation[:1]) || lower(orientation[2:]) AS label,
       printf('%d.%d%%', tenths // 10, tenths % 10) AS pct_label
FROM rounded
