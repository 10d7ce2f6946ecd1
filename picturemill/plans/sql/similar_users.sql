WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM select_favorites)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common, n_common / (a.n + b.n - n_common) AS jaccard
FROM sized a JOIN sized b ON a.image_id = b.image_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING n_common >= 3 AND 10 * n_common >= a.n + b.n - n_common
