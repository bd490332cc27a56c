SELECT row_number() OVER (ORDER BY product_name NULLS FIRST, product_id)::INTEGER AS rank_no, product_id,
       product_name, brands
FROM ${product_fields}
WHERE list_has_any(brands, ['z&z''s', 'korvo', 'Korvo', 'olvio', 'glimburst'])
QUALIFY rank_no <= 5
