WITH usable AS (
    SELECT DISTINCT response_id, received_at, try(json(json_text)) AS doc
    FROM catalog_responses
    WHERE try(json_type(json_text, '$.results.bindings')) = 'ARRAY'
)
SELECT response_id, binding.key::INTEGER AS position, received_at,
       binding.value ->> '$.patisserie.value' AS item,
       binding.value ->> '$.patisserieLabel.value' AS item_label,
       binding.value ->> '$.image.value' AS url,
       binding.value ->> '$.country.value' AS country,
       binding.value ->> '$.countryLabel.value' AS country_label
FROM usable, json_each(doc, '$.results.bindings') AS binding
