SELECT count(*) AS all_products,
       count(*) FILTER (list_contains(packaging, 'Plastic')) AS plastic_products,
       (SELECT count(*) FROM ${find_products_in_category}) AS chew_products
FROM ${product_fields}
