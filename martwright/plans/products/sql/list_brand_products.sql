SELECT product_id, row_number() OVER (ORDER BY product_name, product_id) AS rank_no, product_name, creator,
       brands
FROM ${product_fields}
WHERE list_contains(brands, 'Harvelo Pantry') AND product_name IS NOT NULL
