SELECT product_id, f.doc IS NOT NULL AS valid, len(field_names)::INTEGER AS field_count, code, product_name,
       creator, categories, brands, countries, last_modified_t
FROM food_products LEFT JOIN ${product_fields} f USING (product_id)
