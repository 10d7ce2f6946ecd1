-- Per user and facet value, the favourites that have it; total counts those with a record.
SELECT user_id, facet, facet_value, count(*) AS n,
       (sum(count(*)) FILTER (facet = 'country') OVER (PARTITION BY user_id))::BIGINT AS total
FROM select_favorites JOIN record_facets USING (image_id)
GROUP BY user_id, facet, facet_value
