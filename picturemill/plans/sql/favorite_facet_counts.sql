SELECT user_id, u.facet, u.facet_value, u.n, u.n / total AS share, u.n / total / c.share AS lift
FROM user_facets u JOIN facet_counts c ON u.facet = c.facet AND u.facet_value IS NOT DISTINCT FROM c.facet_value
