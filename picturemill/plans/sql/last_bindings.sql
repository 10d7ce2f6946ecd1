-- Each URL with the country of its last binding and that binding's place among all bindings.
SELECT url, country_label, row_number() OVER (ORDER BY response_id, position) AS place
FROM scan_catalog_responses
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY response_id DESC, position DESC) = 1
