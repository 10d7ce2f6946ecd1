SELECT facet, facet_value, count(*) AS n, count(*) / (SELECT count(*) FROM records) AS share
FROM record_facets
WHERE facet != 'tag'
GROUP BY facet, facet_value
