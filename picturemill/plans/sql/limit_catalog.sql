SELECT (row_number() OVER (ORDER BY item, url, country))::INTEGER AS position, *
FROM catalog_from_graph
QUALIFY position <= 10
